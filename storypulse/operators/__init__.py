"""DataFrame operators: each function takes DataFrames and returns a DataFrame or a small fitted value."""
