"""Registry of the predefined queries by name, used by the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from tierlake.queries import (
    estimates,
    history,
    ingestion,
    journeys,
    lake,
    layout,
    models,
    quality,
    revenue,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    lake,
    layout,
    history,
    journeys,
    quality,
    revenue,
    streams,
    estimates,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in getmembers(module, isfunction)
    if not name.startswith("_")
    and list(signature(function).parameters) == ["spark", "data_dir"]
}
