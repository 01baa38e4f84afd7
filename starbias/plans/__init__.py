"""Named queries over the delivered tables and the end-to-end batch jobs.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the tables it
needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and returns a lazy result.
"""
