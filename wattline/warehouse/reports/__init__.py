"""Dashboard tables. Each function maps upstream DataFrames to one report."""
