"""Row count reconciliation across layers and integrity checks on the conformed model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from millwright.functions.sql import exprs, literal, literals
from millwright.kinds import SensorKind
from millwright.operators.conform import SENSOR_KEY, attach_components
from millwright.operators.expectations import expectation_metrics
from millwright.operators.joins import union_all
from millwright.scratch import materialize

_FILE_KEYS = ("feed", "_source_file")
_COUNT_COLUMNS = (
    "raw_rows",
    "valid_rows",
    "quarantined_rows",
    "mapped_rows",
    "orphan_rows",
    "fact_rows",
)


@dataclass(frozen=True)
class Layers:
    """The DataFrames of each layer. `sensors` is the sensor mapping used to build the facts."""

    raw: Mapping[SensorKind, DataFrame]
    valid: Mapping[SensorKind, DataFrame]
    quarantined: Mapping[SensorKind, DataFrame]
    sensors: DataFrame
    dimension: DataFrame
    facts: DataFrame

    @property
    def kinds(self) -> list[SensorKind]:
        return list(self.raw)

    @cached_property
    def fact_counts(self) -> DataFrame:
        """Fact counts per file, component and measurement, materialized to scan the facts once."""
        counts = self.facts.groupBy(
            "_source_file", "component_key", "measurement"
        ).count()
        return materialize(counts)


def _map_lookup_sql(key: str, entries: Mapping[str, str | int]) -> str:
    return (
        f"map({literals(part for entry in entries.items() for part in entry)})[{key}]"
    )


def _union_with_feed_labels(layer: Mapping[SensorKind, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(
            f"{literal(kind.name)} AS kind",
            f"{literal(kind.readings.name)} AS feed",
            "sensor_id",
            "_source_file",
        )
        for kind, df in layer.items()
    )


def _count_per_file(df: DataFrame, *count_exprs: str) -> DataFrame:
    return df.groupBy(*_FILE_KEYS).agg(*exprs(*count_exprs))


def reconcile(layers: Layers) -> DataFrame:
    """Count each layer's rows per feed and source file, and flag whether they are `balanced`."""
    feed_expr = _map_lookup_sql(
        "measurement",
        {m.name: kind.readings.name for kind in layers.kinds for m in kind.measures},
    )
    max_measures = _map_lookup_sql(
        "feed", {k.readings.name: len(k.measures) for k in layers.kinds}
    )
    min_measures = _map_lookup_sql(
        "feed",
        {
            k.readings.name: sum(not m.optional for m in k.measures)
            for k in layers.kinds
        },
    )

    valid_counts = (
        _union_with_feed_labels(layers.valid).groupBy(*SENSOR_KEY, *_FILE_KEYS).count()
    )
    layer_counts = [
        _count_per_file(_union_with_feed_labels(layers.raw), "count(*) AS raw_rows"),
        _count_per_file(
            _union_with_feed_labels(layers.quarantined), "count(*) AS quarantined_rows"
        ),
        _count_per_file(
            attach_components(valid_counts, layers.sensors, "left"),
            "sum(count) AS valid_rows",
            "sum(IF(component_key IS NULL, 0, count)) AS mapped_rows",
            "sum(IF(component_key IS NULL, count, 0)) AS orphan_rows",
        ),
        _count_per_file(
            layers.fact_counts.selectExpr("*", f"{feed_expr} AS feed"),
            "sum(count) AS fact_rows",
            "count(DISTINCT component_key) AS components",
        ),
    ]
    totals = exprs(
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in (*_COUNT_COLUMNS, "components")
        )
    )
    is_balanced = (
        "raw_rows = valid_rows + quarantined_rows AND valid_rows = mapped_rows + orphan_rows "
        f"AND (fact_rows BETWEEN mapped_rows * {min_measures} AND mapped_rows * {max_measures}) IS TRUE"
    )
    return (
        union_all(layer_counts)
        .groupBy(*_FILE_KEYS)
        .agg(*totals)
        .selectExpr("*", f"{is_balanced} AS balanced")
    )


def model_checks(layers: Layers) -> DataFrame:
    """Compute expectation metrics for dimension keys and the referential integrity of the facts."""
    key_counts = layers.dimension.groupBy("component_key").agg(
        *exprs("count(*) AS dimension_rows")
    )
    fact_keys = layers.fact_counts.selectExpr("component_key", "measurement").distinct()
    known_measurements = literals(
        measure.name for kind in layers.kinds for measure in kind.measures
    )
    dimension_checks = {
        "component_key_not_null": "component_key IS NOT NULL",
        "component_key_unique": "dimension_rows = 1",
    }
    fact_checks = {
        "measurement_known": f"measurement IN ({known_measurements})",
        "component_in_dimension": "dimension_rows IS NOT NULL",
    }
    return expectation_metrics(key_counts, dimension_checks).union(
        expectation_metrics(
            fact_keys.join(key_counts, "component_key", "left"), fact_checks
        )
    )
