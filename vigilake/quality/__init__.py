"""Data quality checks and audits for source data and published tables."""
