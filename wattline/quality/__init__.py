"""Data quality checks for deliveries and tables."""
