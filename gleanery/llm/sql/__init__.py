"""Independent DuckDB SQL reference implementations of the corpus queries, run on views named after the tables."""
