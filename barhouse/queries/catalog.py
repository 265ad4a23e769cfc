"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barhouse.queries import (
    archives,
    bronze,
    dashboard,
    gold,
    history,
    intraday,
    market,
    models,
    quality,
    quotes,
    rosters,
    runs,
    silver,
    streams,
)

QUERY_MODULES = (
    runs,
    archives,
    quotes,
    rosters,
    bronze,
    quality,
    silver,
    gold,
    dashboard,
    intraday,
    history,
    market,
    models,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
