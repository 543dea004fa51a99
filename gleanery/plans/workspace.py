"""Staging warehouses for queries that run jobs and write output."""

from pyspark.sql import SparkSession

from gleanery.execution import new_staging_path
from gleanery.sources.tables import table_path
from gleanery.sources.warehouse import Warehouse


def create_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Create a warehouse in the shared staging directory, seeded with the given tables from ``data_dir``."""
    warehouse = Warehouse(spark, new_staging_path(spark, "warehouse"))
    if tables:
        warehouse.adopt(**{name: table_path(data_dir, name) for name in tables})
    return warehouse
