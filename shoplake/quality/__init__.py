"""Declarative data quality rules, the quality gate and rule violation reports."""
