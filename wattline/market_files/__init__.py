"""Clean and merge the CSV files downloaded from the market portal."""
