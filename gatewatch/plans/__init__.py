"""Jobs over a folder of stored input tables: each takes (spark, tables_dir) and returns a DataFrame."""
