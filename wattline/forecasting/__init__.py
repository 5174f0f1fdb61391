"""Forecasting models trained on hourly time series."""
