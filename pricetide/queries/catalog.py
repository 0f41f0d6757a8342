"""Registry of built-in queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pricetide.queries import (
    estimates,
    forecasts,
    history,
    loading,
    lookups,
    models,
    prices,
    sketches,
    streams,
    trends,
    validation,
)

_MODULES = (
    validation,
    loading,
    models,
    history,
    prices,
    lookups,
    sketches,
    estimates,
    trends,
    forecasts,
    streams,
)


class Query(NamedTuple):
    """A query function taking `(spark, data_dir)` and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def _discover_queries(module: ModuleType) -> Iterator[tuple[str, Query]]:
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_public = function.__module__ == module.__name__ and not name.startswith("_")
        if is_public and [*inspect.signature(function).parameters] == [
            "spark",
            "data_dir",
        ]:
            yield name, Query(function, getattr(module, f"{name.upper()}_SQL", None))


QUERIES = {
    name: query for module in _MODULES for name, query in _discover_queries(module)
}
