"""Data quality checks and missing-data imputation for the mart and its feeds."""
