"""Data quality audits of the raw inputs: missing values, key integrity, categories and volumes."""
