"""Electricity-market analytics on Spark: ingestion, warehouse, data quality, analysis, forecasts."""

__version__ = "0.1.0"
