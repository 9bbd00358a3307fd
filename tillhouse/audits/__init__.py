"""Data quality audits for source data and the tables built from it."""
