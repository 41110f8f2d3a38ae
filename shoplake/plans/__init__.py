"""Multi-job pipelines with retries, resumable runs and a data quality gate."""
