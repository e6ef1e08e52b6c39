"""Jobs over a collection folder: each function takes (spark, folder) and returns a DataFrame."""
