"""Models, metrics and checks as functions from DataFrames to a DataFrame."""
