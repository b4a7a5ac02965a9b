"""Silver and gold table models, each defined as a function from DataFrames to a DataFrame."""
