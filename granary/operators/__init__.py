"""DataFrame-to-DataFrame operators: marts, aggregates, history, upkeep, reports, inference."""
