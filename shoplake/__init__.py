"""A retail customer lakehouse built on Spark.

Customer data is ingested from CSV exports and message topics, and flows through bronze (raw JSON
lines) and silver (typed, deduplicated Parquet) to gold metrics and a churn model, with data quality
checks between layers.
"""

__version__ = "0.2.0"
