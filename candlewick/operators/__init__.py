"""DataFrame transforms. Each takes DataFrames and returns a lazy DataFrame."""
