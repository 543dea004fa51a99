"""Incrementally update a warehouse as Parquet files land in a folder. Late-arriving rows are never dropped."""
