"""Streaming tables of mergeable aggregates: sums, extrema and sessions.

Each function processes the new rows in its stream, updates its table, and returns the stored
result. `mapped` is a stream of valid readings with their measurement columns and `component_key`.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.sql import exprs, literal, literals
from millwright.functions.times import (
    MINUTE,
    to_micros,
    shift_time,
    utc_day,
    utc_days_between,
)
from millwright.operators.health import (
    BUCKET_KEYS,
    merge_partial_aggregates,
    to_partial_aggregates,
    mean_columns,
    with_event_day,
)
from millwright.operators.series import merge_intervals
from millwright.session import persisted
from millwright.sources.keyed import KeyedTable
from millwright.sources.lake import Lake
from millwright.streaming.runner import run_available_now, empty_batch

Transform = Callable[[DataFrame], DataFrame]


def _maintain_aggregate(
    table: KeyedTable, partials: DataFrame, merge: Transform
) -> DataFrame:
    """Apply `merge` to combine each new micro-batch of the `partials` stream into `table`."""
    run_available_now(
        partials,
        table.versions.checkpoint,
        lambda batch_df, batch_id: table.fold(batch_id, batch_df, merge),
    )
    if not table.exists:
        table.declare(merge(empty_batch(partials)))
    table.publish()
    return table.read()


def maintain_health(lake: Lake, mapped: DataFrame) -> DataFrame:
    """Maintain means per component and minute. Late readings update their event-time minute."""
    comment = "Sums and means per component and minute."
    table = lake.keyed(
        "gold", "component_health_live", comment, BUCKET_KEYS, "event_day"
    )

    def merge(partials: DataFrame) -> DataFrame:
        merged = merge_partial_aggregates(partials, (*BUCKET_KEYS, "event_day"))
        return merged.selectExpr("*", *mean_columns(merged))

    health = _maintain_aggregate(
        table, with_event_day(to_partial_aggregates(mapped)), merge
    )
    return health.drop(
        "event_day", *(c for c in health.columns if c.startswith(("sum_", "n_")))
    )


def maintain_sliding_vibration(
    lake: Lake,
    mapped: DataFrame,
    window_duration: timedelta = 15 * MINUTE,
    slide_duration: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Maintain mean, root mean square and peak velocity per component over sliding windows."""
    comment = "Vibration velocity over sliding windows."
    key = ("component_key", "window_start")
    table = lake.keyed("gold", "vibration_windows", comment, key, "event_day")

    def to_window_partials(readings: DataFrame) -> DataFrame:
        window = F.window(
            "event_ts",
            *(
                f"{to_micros(duration)} microseconds"
                for duration in (window_duration, slide_duration)
            ),
        )
        partials = readings.withColumn("window", window).selectExpr(
            "component_key",
            "window.start AS window_start",
            "1L AS readings",
            "velocity AS sum_velocity",
            "velocity * velocity AS sum_squares",
            "velocity AS max_velocity",
        )
        return with_event_day(partials, "window_start")

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*table.key).agg(
            *exprs(
                "sum(readings) AS readings",
                "sum(sum_velocity) / sum(readings) AS mean_velocity",
                "sqrt(sum(sum_squares) / sum(readings)) AS rms_velocity",
                "max(max_velocity) AS max_velocity",
                "sum(sum_velocity) AS sum_velocity",
                "sum(sum_squares) AS sum_squares",
            )
        )

    velocities = mapped.selectExpr(
        "component_key", "event_ts", "vibration_velocity AS velocity"
    )
    windows = _maintain_aggregate(
        table, to_window_partials(velocities.filter("velocity IS NOT NULL")), merge
    )
    return windows.drop("sum_velocity", "sum_squares", "event_day")


def maintain_latest_values(lake: Lake, facts: DataFrame) -> DataFrame:
    """Maintain the latest fact per component and measurement.

    Ties are broken by the highest sensor ID, then the highest value.
    """
    key = ("component_key", "measurement")
    table = lake.keyed(
        "gold", "component_status", "The latest value of every measurement.", key
    )
    order_columns = ("event_ts", "sensor_id", "value_double", "value_string", "unit")

    def merge(candidates: DataFrame) -> DataFrame:
        aggregations = (
            f"max(struct({', '.join(order_columns)})) AS newest",
            "sum(readings) AS readings",
        )
        merged = candidates.groupBy(*key).agg(*exprs(*aggregations))
        return merged.selectExpr(*key, "newest.*", "readings")

    candidates = facts.selectExpr(*key, *order_columns, "1L AS readings")
    return _maintain_aggregate(table, candidates, merge)


def maintain_quality_alerts(
    lake: Lake, checked: DataFrame, min_readings: int = 20, max_share: float = 0.1
) -> DataFrame:
    """Maintain quarantine rates per feed, sensor and ingest date, alerting above `max_share`."""
    comment = "Quarantine rates per sensor and ingest date."
    table = lake.keyed(
        "audit", "sensor_quality", comment, ("feed", "sensor_id"), "_ingest_date"
    )
    key = table.key

    def merge(counts: DataFrame) -> DataFrame:
        aggregations = exprs(
            "sum(readings) AS readings", "sum(quarantined) AS quarantined"
        )
        return (
            counts.groupBy(*key)
            .agg(*aggregations)
            .selectExpr(
                "*",
                "quarantined / readings AS quarantine_share",
                f"readings >= {min_readings} AND quarantine_share > {literal(max_share)} AS alert",
            )
        )

    counts = checked.selectExpr(
        *key, "1L AS readings", "IF(_is_valid, 0L, 1L) AS quarantined"
    )
    rates = _maintain_aggregate(table, counts, merge)
    return rates.selectExpr(
        *key, "readings", "quarantined", "quarantine_share", "alert"
    )


def maintain_sessions(
    lake: Lake, mapped: DataFrame, gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Group each component's readings into sessions, splitting on gaps longer than `gap`.

    A late reading may merge two sessions. Sessions are partitioned by end day, and a small index
    of first and last days prunes the read to partitions whose sessions overlap the batch's days.
    """
    comment = "Periods of continuous reporting."
    key = ("component_key", "session_start")
    table = lake.keyed("gold", "activity_sessions", comment, key, "end_day")
    index = lake.keyed(
        "gold", "session_days", "The days of sessions.", ("first_day", "end_day")
    )
    bounds = ("session_start", "session_end")
    aggregations = {
        "readings": "sum",
        "sum_speed": "sum",
        "n_speed": "sum",
        "max_vibration_velocity": "max",
    }

    def merge(intervals: DataFrame) -> DataFrame:
        return merge_intervals(
            intervals, ["component_key"], *bounds, gap, aggregations
        ).selectExpr(
            "*",
            "try_divide(sum_speed, n_speed) AS avg_speed_hz",
            f"{utc_day('session_end')} AS end_day",
        )

    def merge_with_existing(new_sessions: DataFrame, batch_id: int) -> None:
        day_range = utc_days_between(
            shift_time("session_start", -gap), shift_time("session_end", gap)
        )
        days = table.partitions_of(
            new_sessions.selectExpr(f"explode({day_range}) AS end_day")
        )
        overlaps_batch = f"exists(array({literals(days)}), day -> date(day) BETWEEN first_day AND end_day)"
        partitions = table.partitions_of(index.before(batch_id).filter(overlaps_batch))
        existing = table.before(
            batch_id, partitions, new_sessions.select("component_key").distinct()
        )
        table.replace(batch_id, existing, merge(existing.unionByName(new_sessions)))

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        if batch_id:
            with persisted(merge(readings)) as new_sessions:
                merge_with_existing(new_sessions, batch_id)
        else:
            table.upsert(batch_id, merge(readings))
        first_day = f"{utc_day('session_start')} AS first_day"
        index.upsert(
            batch_id,
            table.written(batch_id).selectExpr(first_day, "end_day").distinct(),
        )

    point_intervals = mapped.selectExpr(
        "component_key",
        *(f"event_ts AS {bound}" for bound in bounds),
        "1L AS readings",
        "speed_hz AS sum_speed",
        "IF(speed_hz IS NULL, 0L, 1L) AS n_speed",
        "vibration_velocity AS max_vibration_velocity",
    )
    table.declare(merge(empty_batch(point_intervals)))
    run_available_now(point_intervals, table.versions.checkpoint, process_batch)
    index.compact()
    table.publish()
    return table.read().selectExpr(
        "component_key", *bounds, "readings", "avg_speed_hz", "max_vibration_velocity"
    )
