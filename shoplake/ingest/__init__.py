"""The ingestion layer: CSV exports, publishing to the customers topic and topic audits."""
