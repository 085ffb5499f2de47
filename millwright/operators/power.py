"""Machine state over time, derived from power readings that are much sparser than other feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from millwright.functions.sql import exprs
from millwright.functions.times import (
    HOUR,
    day_start,
    elapsed,
    micros_between,
    shift_time,
    utc_days_between,
)
from millwright.operators.health import BUCKET_KEYS
from millwright.operators.joins import union_all
from millwright.operators.series import with_lag_or_lead, with_running_aggregates


def resolve_power_states(readings: DataFrame, key: str) -> DataFrame:
    """Return one `power_state` per key and `event_ts`. OFF takes precedence on conflict."""
    state_expr = "IF(bool_or(power_state = 'OFF'), 'OFF', 'ON') AS power_state"
    return (
        readings.filter("power_state IS NOT NULL")
        .groupBy(key, "event_ts")
        .agg(*exprs(state_expr))
    )


def forward_fill_power(health: DataFrame) -> DataFrame:
    """Forward-fill `power_on_ratio` per component and add the filled value's age in minutes."""
    observation = (
        "IF(power_on_ratio IS NULL, NULL, struct(time_bucket, power_on_ratio))"
    )
    ratios = health.selectExpr(*BUCKET_KEYS, "power_on_ratio")
    filled = with_running_aggregates(
        ratios, ["component_key"], "time_bucket", {"known": ("max", observation)}
    )
    return filled.selectExpr(
        *BUCKET_KEYS,
        "power_on_ratio",
        "known.power_on_ratio AS filled_power_on_ratio",
        f"bigint({elapsed('known.time_bucket', 'time_bucket')}) AS age_minutes",
    )


def attach_power_state(anomalies: DataFrame, health: DataFrame) -> DataFrame:
    """Add the last known machine state and the minutes since it was last off to each anomaly.

    The as-of join is implemented as a union followed by running maxima, which avoids a range join.
    """
    ratios = health.selectExpr(*BUCKET_KEYS, "power_on_ratio AS ratio").filter(
        "ratio IS NOT NULL"
    )
    timeline = union_all([anomalies.selectExpr(*BUCKET_KEYS, "anomaly_reason"), ratios])
    aggregations = {
        "known": ("max", "IF(ratio IS NULL, NULL, struct(time_bucket, ratio))"),
        "last_off": ("max", "IF(ratio < 1, time_bucket, NULL)"),
    }
    return (
        with_running_aggregates(
            timeline, ["component_key"], "time_bucket", aggregations
        )
        .filter("anomaly_reason IS NOT NULL")
        .selectExpr(
            *BUCKET_KEYS,
            "anomaly_reason",
            "CASE WHEN known IS NULL THEN 'UNKNOWN' WHEN known.ratio = 1 THEN 'ON' "
            "WHEN known.ratio = 0 THEN 'OFF' ELSE 'MIXED' END AS machine_state",
            "known.time_bucket AS state_minute",
            f"bigint({elapsed('last_off', 'time_bucket')}) AS minutes_since_off",
        )
    )


def daily_uptime(
    mapped_readings: DataFrame, max_state_age: timedelta = HOUR
) -> DataFrame:
    """Compute ON and OFF time per component and UTC day.

    A state lasts until the next reading, capped at `max_state_age`. Any other time is unknown.
    """
    states = resolve_power_states(mapped_readings, "component_key")
    intervals = with_lag_or_lead(
        states, ["component_key"], "event_ts", "event_ts", "next_ts", later=True
    ).selectExpr(
        "*", f"least(next_ts, {shift_time('event_ts', max_state_age)}) AS held_until"
    )
    day_overlap_micros = micros_between(
        f"greatest(event_ts, {day_start('event_day')})",
        f"least(held_until, {day_start('date_add(event_day, 1)')})",
    )
    return (
        intervals.selectExpr(
            "*", f"explode({utc_days_between('event_ts', 'held_until')}) AS event_day"
        )
        .selectExpr(
            "component_key",
            "event_day",
            "power_state",
            f"{day_overlap_micros} AS duration",
        )
        .filter("duration > 0")
        .groupBy("component_key", "event_day")
        .agg(
            *exprs(
                "sum(IF(power_state = 'ON', duration, 0)) / 1e6 AS on_seconds",
                "sum(IF(power_state = 'OFF', duration, 0)) / 1e6 AS off_seconds",
            )
        )
        .selectExpr("*", "on_seconds / (on_seconds + off_seconds) AS uptime_ratio")
    )
