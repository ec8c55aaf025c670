"""Jobs: each reads the stored tables under a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds one
Parquet dataset per table name (reports, messages, feed_polls, region_cells,
stored_rows, export_files). Parameters default to the pipeline's settings.
"""
