"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airtraffic.queries import (
    aircraft,
    airfields,
    charts,
    cleaning,
    estimates,
    ingestion,
    maps,
    metrics,
    monitoring,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    cleaning,
    metrics,
    upkeep,
    streams,
    monitoring,
    charts,
    maps,
    aircraft,
    airfields,
    estimates,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the query modules that take `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
