"""Discover predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from studytide.plans import (
    dashboards,
    features,
    forecasts,
    ingest,
    modelling,
    monitoring,
    profiles,
    quality,
    risk,
    streams,
)

QUERY_MODULES = (
    ingest,
    quality,
    features,
    modelling,
    risk,
    profiles,
    forecasts,
    monitoring,
    dashboards,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``QUERY_MODULES`` that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name[0] != "_"
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
