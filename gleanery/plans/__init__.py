"""Predefined queries over the service's tables.

Each takes a SparkSession and a directory with one ``<table>.parquet`` per table, and returns a DataFrame. The input is
never modified: a query that wraps a job writes to a new directory under ``spark.checkpoint.dir``. To keep a job's
output, call it directly from :mod:`gleanery.jobs` with your own output directory.
"""
