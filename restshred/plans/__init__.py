"""Jobs over the recorded tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""
