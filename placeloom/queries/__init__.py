"""Predefined jobs and reports over the landing tables.

Each query is a function `(spark, data_dir) -> DataFrame` in one of the subpackages. Queries that
write output use a new directory under `spark.checkpoint.dir`. If a query can be expressed in plain
SQL, a `<query>.sql` file next to the code provides a DuckDB reference implementation that the tests
compare its results against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all query functions and return them keyed by name."""
    queries = {}
    for package in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(package.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == package.name and not name.startswith("_"):
                queries[name] = function
    return queries


def duckdb_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for `query`, or None if it has no SQL file."""
    query_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not query_file.is_file():
        return None
    views_file = resources.files(__name__) / "shared_views.sql"
    return f"{views_file.read_text('utf-8')}SELECT * FROM (\n{query_file.read_text('utf-8')})"
