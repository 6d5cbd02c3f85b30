"""Models that are fitted to a DataFrame and then score other DataFrames."""
