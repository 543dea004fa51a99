"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gleanery.plans import (
    catalog,
    cleaning,
    exploration,
    ingestion,
    modeling,
    profiling,
    retrieval,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            ingestion,
            cleaning,
            profiling,
            exploration,
            catalog,
            retrieval,
            modeling,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
