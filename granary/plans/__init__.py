"""Jobs over named input tables: each function takes (spark, data_dir), reads
the Parquet tables it needs from ``data_dir`` and returns its result."""
