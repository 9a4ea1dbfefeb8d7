"""Data quality reports on the source data and validation results."""
