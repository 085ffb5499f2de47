"""Index of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millwright.queries import (
    anomalies,
    deliveries,
    governance,
    incremental,
    landing,
    layers,
    operations,
    predictions,
    quality,
    sensors,
    signals,
    streams,
)
from millwright.sources.snapshot import Source

Query = Callable[[SparkSession, Source], DataFrame]

_MODULES = (
    operations,
    landing,
    layers,
    governance,
    quality,
    deliveries,
    sensors,
    signals,
    anomalies,
    incremental,
    streams,
    predictions,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
