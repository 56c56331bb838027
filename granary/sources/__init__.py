"""Sources and sinks: stage folders, CSV / Parquet loads, in-place tables, catalog tables."""
