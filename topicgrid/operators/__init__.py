"""DataFrame operators: each takes DataFrames (and a grid spec) and returns a DataFrame."""
