"""Jobs over one data folder: each takes (spark, data folder) and returns a DataFrame."""
