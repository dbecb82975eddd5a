"""Data sources: declared input tables, CSV deliveries, payment files and score requests."""
