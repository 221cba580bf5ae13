"""Jobs over the retail tables of one folder: each reads `<folder>/<table>.parquet`
and returns its result as a DataFrame."""
