"""Sensor monitoring: freshness, reporting gaps, flatlines and unregistered sensors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from millwright.functions.sql import exprs, literal, quote, struct_array
from millwright.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    elapsed,
    to_micros,
    micros_between,
)
from millwright.kinds import STANDARD_KINDS, SensorKind
from millwright.operators.conform import SENSOR_KEY, attach_components
from millwright.operators.joins import union_all
from millwright.operators.series import (
    block_number,
    find_constant_runs,
    with_running_aggregates,
)
from millwright.scratch import materialize


def compute_sensor_freshness(
    dimension: DataFrame,
    readings: DataFrame,
    as_of: datetime,
    max_lag: timedelta = DAY,
    kinds: Sequence[SensorKind] = STANDARD_KINDS,
) -> DataFrame:
    """Compute each installed sensor's lag at `as_of`. A sensor with no readings is stale."""
    sensor_structs = struct_array(
        {"kind": literal(k.name), "sensor_id": f"sensor_id_{k.name}"} for k in kinds
    )
    installed_sensors = dimension.selectExpr(
        "component_key", f"inline({sensor_structs})"
    )
    last_seen = (
        readings.filter(f"event_ts <= {literal(as_of)}")
        .groupBy(*SENSOR_KEY)
        .agg(*exprs("max(event_ts) AS last_event_ts"))
    )
    return (
        installed_sensors.filter("sensor_id IS NOT NULL")
        .join(last_seen, list(SENSOR_KEY), "left")
        .selectExpr(
            "component_key",
            *SENSOR_KEY,
            "last_event_ts",
            f"{elapsed('last_event_ts', literal(as_of))} AS lag_minutes",
            f"(lag_minutes <= {literal(max_lag / MINUTE)}) IS NOT TRUE AS stale",
        )
    )


def find_reporting_gaps(
    checked_readings: DataFrame, max_gap: timedelta = DAY
) -> DataFrame:
    """Find gaps longer than `max_gap` between valid readings and count quarantined rows in each.

    `checked_readings` must have `feed`, `sensor_id`, `event_ts` and `_is_valid`. No such gap fits
    within a time bucket of length `max_gap`, so valid readings are pre-aggregated to each bucket's
    first and last timestamp before sorting.
    """
    sensor_keys = ("feed", "sensor_id")
    bucket_expr = f"{block_number('event_ts', max_gap)} AS slot"
    activity = materialize(
        checked_readings.filter("sensor_id IS NOT NULL AND event_ts IS NOT NULL")
        .groupBy(
            *exprs(
                *sensor_keys,
                bucket_expr,
                "IF(_is_valid, NULL, event_ts) AS quarantined_at",
            )
        )
        .agg(
            *exprs(
                "min(event_ts) AS first_ts",
                "max(event_ts) AS last_ts",
                "count(*) AS rows",
            )
        )
    )
    gaps = (
        activity.filter("quarantined_at IS NULL")
        .selectExpr(
            *sensor_keys,
            "lag(last_ts) OVER (PARTITION BY feed, sensor_id ORDER BY slot) AS gap_start",
            "first_ts AS gap_end",
        )
        .filter(f"{micros_between('gap_start', 'gap_end')} > {to_micros(max_gap)}")
        .selectExpr(
            *sensor_keys, "gap_start AS at", "struct(gap_start, gap_end) AS opens"
        )
    )
    quarantined = activity.filter("quarantined_at IS NOT NULL")
    timeline = union_all(
        [gaps, quarantined.selectExpr(*sensor_keys, "quarantined_at AS at", "rows")]
    )
    is_in_gap = "at > gap.gap_start AND at < gap.gap_end"
    return (
        with_running_aggregates(
            timeline, sensor_keys, "at", {"gap": ("max", "opens")}, block=HOUR
        )
        .filter("gap IS NOT NULL")
        .groupBy(*sensor_keys, "gap")
        .agg(*exprs(f"sum(IF({is_in_gap}, rows, 0)) AS quarantined_inside"))
        .selectExpr(
            *sensor_keys,
            "gap.*",
            f"{elapsed('gap.gap_start', 'gap.gap_end')} AS gap_minutes",
            "quarantined_inside",
        )
    )


def find_flatline_runs(
    readings: DataFrame,
    sensors: DataFrame,
    kinds: Sequence[SensorKind],
    min_length: int = 10,
) -> DataFrame:
    """Find runs where a mapped sensor's value is constant for at least `min_length` timestamps.

    A timestamp with conflicting values belongs to no run. Components are joined only after the
    runs are found, which keeps the shuffled rows narrow.
    """

    def unique_value_sql(column: str) -> str:
        return f"IF(min({column}) = max({column}), min({column}), NULL)"

    when_clauses = " ".join(
        f"WHEN {literal(kind.name)} THEN "
        + struct_array(
            {
                "measurement": literal(measure.name),
                "value": unique_value_sql(quote(measure.name)),
            }
            for measure in kind.measures
            if measure.numeric
        )
        for kind in kinds
    )
    points = (
        readings.groupBy(*SENSOR_KEY, "event_ts")
        .agg(*exprs(f"CASE kind {when_clauses} END AS measured"))
        .selectExpr(*SENSOR_KEY, "event_ts", "inline(measured)")
    )
    runs = find_constant_runs(
        points, ("sensor_id", "measurement", "kind"), "event_ts", "value", min_length
    )
    return attach_components(runs, sensors).selectExpr(
        "measurement",
        "sensor_id",
        "run_start",
        "run_end",
        "run_length AS time_count",
        "run_value AS stuck_value",
        "component_key",
    )


def summarize_orphans(orphans: DataFrame) -> DataFrame:
    """Return the reading count, time range and source file count for each unregistered sensor."""
    return orphans.groupBy(*SENSOR_KEY).agg(
        *exprs(
            "count(*) AS readings",
            "min(event_ts) AS first_event_ts",
            "max(event_ts) AS last_event_ts",
            "count(DISTINCT _source_file) AS file_count",
        )
    )
