"""Table operators. Each is a lazy function of DataFrames with column names as parameters."""
