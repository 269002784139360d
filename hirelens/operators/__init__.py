"""Generic DataFrame operators: windows, incremental maintenance, reshaping,
taxonomy matching and data-quality checks.  Each takes column names, so it
works on any table."""
