"""Silver layer: typed Parquet data with one row per customer and event time."""
