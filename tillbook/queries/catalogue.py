"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import (
    cleansing,
    duplicates,
    imputation,
    ingestion,
    layers,
    models,
    quality,
    streams,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    cleansing,
    imputation,
    duplicates,
    summaries,
    quality,
    layers,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Collect the query modules' public DataFrame-returning functions by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    }
