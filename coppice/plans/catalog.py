"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coppice.plans import (
    deliveries,
    features,
    fits,
    inspection,
    metrics,
    profiling,
    registry,
    scoring,
    searches,
    tracker,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        deliveries,
        profiling,
        features,
        fits,
        searches,
        metrics,
        inspection,
        tracker,
        registry,
        scoring,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
