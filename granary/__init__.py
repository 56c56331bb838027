"""granary: warehouse-style loading and analytics on Spark.

Loads CSV and Parquet files from stage folders into typed tables (in batches
or as they land), queries files in place, builds layered order views and
aggregates, reads semi-structured JSON, keeps row history for point-in-time
reads, and runs batch text inference -- all as Spark DataFrame / SQL /
Structured Streaming jobs.
"""

__version__ = "0.1.0"
