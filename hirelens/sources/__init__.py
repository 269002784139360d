"""Reading the data set's tables, landing API responses and loading raw files."""
