"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write use a temporary
warehouse and never modify their input. Where a query has a DuckDB SQL equivalent, it is defined next to the
function as ``<QUERY_NAME>_SQL``, and the tests compare the two results.
"""

import datetime as dt
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and inspect.signature(function).return_annotation is DataFrame
            ):
                queries[name] = function
    return dict(sorted(queries.items()))


def get_date_parameter(query: Query) -> str | None:
    """Return the name of the query's date parameter, or None if it has none."""
    parameters = inspect.signature(query).parameters.values()
    return next(
        (
            param.name
            for param in parameters
            if param.annotation in (dt.date, dt.date | None)
        ),
        None,
    )
