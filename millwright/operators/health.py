"""Resampling of signals with different sampling rates into shared time buckets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from millwright.functions.sql import exprs, literal, struct_array
from millwright.functions.times import DAY, HOUR, MINUTE, floor_time, utc_day
from millwright.operators.ranking import top_rows

BUCKET_KEYS = ("component_key", "time_bucket")
SERIES_KEYS = ("component_key", "signal_name")

# Maps each measurement to the health column that holds its mean.
HEALTH_COLUMNS = {
    "speed_hz": "avg_speed_hz",
    "temp_c": "avg_temp_c",
    "vibration_velocity": "avg_vibration_velocity",
    "vibration_acceleration": "avg_vibration_acceleration",
    "vibration_peak_to_peak": "avg_vibration_peak_to_peak",
    "power_state": "power_on_ratio",
}
_NUMERIC_EXPRESSIONS = {
    "power_state": "CASE power_state WHEN 'ON' THEN 1D WHEN 'OFF' THEN 0D END"
}

GRAINS = {"5m": 5 * MINUTE, "1h": HOUR, "1d": DAY}


def _measurements(df: DataFrame, prefix: str = "") -> list[str]:
    return [name for name in HEALTH_COLUMNS if f"{prefix}{name}" in df.columns]


def to_partial_aggregates(
    mapped_df: DataFrame, interval: timedelta = MINUTE, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Convert each reading to partial aggregates: `readings`, plus `sum_` and `n_` per measurement.

    Unlike means, these are additive, so they can be merged across batches and into coarser buckets.
    """
    partial_exprs = []
    for name in _measurements(mapped_df):
        value = _NUMERIC_EXPRESSIONS.get(name, name)
        partial_exprs.append(f"coalesce({value}, 0D) AS sum_{name}")
        partial_exprs.append(f"IF({value} IS NULL, 0L, 1L) AS n_{name}")
    bucket_expr = f"{floor_time('event_ts', interval)} AS time_bucket"
    return mapped_df.selectExpr(
        "component_key", bucket_expr, *extra_keys, "1L AS readings", *partial_exprs
    )


def merge_partial_aggregates(
    partials_df: DataFrame,
    keys: Sequence[str] = BUCKET_KEYS,
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Sum partial aggregates by `keys`, along with any aggregate expressions in `extra_aggs`.

    Accepts the output of `to_partial_aggregates` or of a previous merge.
    """
    partial_columns = [
        f"{prefix}_{name}"
        for name in _measurements(partials_df, "sum_")
        for prefix in ("sum", "n")
    ]
    sum_aggs = (
        f"sum({column}) AS {column}" for column in ("readings", *partial_columns)
    )
    return partials_df.groupBy(*keys).agg(*exprs(*sum_aggs, *extra_aggs))


def mean_columns(sums_df: DataFrame) -> list[str]:
    """Return select expressions for the health columns. A measurement with no readings is null."""
    return [
        f"try_divide(sum_{name}, n_{name}) AS {HEALTH_COLUMNS[name]}"
        for name in _measurements(sums_df, "sum_")
    ]


def resample(
    mapped_df: DataFrame, interval: timedelta = MINUTE, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Average each measurement per component and time bucket. Empty buckets are omitted.

    `power_on_ratio` is the fraction of power readings that are ON; it is not time-weighted.
    `extra_keys` names additional grouping columns, which must be constant within a component's
    bucket. Input that is already partitioned by them is aggregated without a shuffle.
    """
    sums_df = merge_partial_aggregates(
        to_partial_aggregates(mapped_df, interval, extra_keys),
        (*BUCKET_KEYS, *extra_keys),
    )
    return sums_df.selectExpr(*BUCKET_KEYS, *mean_columns(sums_df))


def resample_grains(
    mapped_df: DataFrame, grains: Mapping[str, timedelta] = GRAINS
) -> DataFrame:
    """Resample to several time grains, rolling up the coarser grains from the finest."""
    min_interval = min(grains.values())
    if any(interval % min_interval for interval in grains.values()):
        raise ValueError("every grain must be a multiple of the narrowest")
    buckets = struct_array(
        {"grain": literal(grain), "time_bucket": floor_time("time_bucket", interval)}
        for grain, interval in grains.items()
    )
    finest_grain_df = merge_partial_aggregates(
        to_partial_aggregates(mapped_df, min_interval)
    )
    exploded_df = finest_grain_df.selectExpr(
        "* EXCEPT (time_bucket)", f"inline({buckets})"
    )
    sums_df = merge_partial_aggregates(exploded_df, ("grain", *BUCKET_KEYS))
    fact_row_count = " + ".join(f"n_{name}" for name in _measurements(mapped_df))
    return sums_df.selectExpr(
        "grain", *BUCKET_KEYS, f"{fact_row_count} AS fact_rows", *mean_columns(sums_df)
    )


def with_event_day(df: DataFrame, time_column: str = "time_bucket") -> DataFrame:
    """Add `event_day`, the UTC date used to partition time series tables."""
    return df.selectExpr("*", f"{utc_day(time_column)} AS event_day")


def unpivot_signals(health_df: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Unpivot to one row per component, signal and minute, dropping null `minute_value` rows."""
    signal_structs = struct_array(
        {"signal_name": literal(name), "minute_value": HEALTH_COLUMNS[name]}
        for name in signals
    )
    return (
        health_df.selectExpr(*BUCKET_KEYS, f"inline({signal_structs})")
        .filter("minute_value IS NOT NULL")
        .selectExpr(*SERIES_KEYS, "time_bucket", "minute_value")
    )


def latest_minutes(
    health_df: DataFrame, dimension_df: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the latest `limit` rows across all components, with machine and component names.

    Ties are broken by ascending `component_key`.
    """
    signal_columns = ("avg_speed_hz", "avg_temp_c", "avg_vibration_velocity")
    name_columns = ("uns_machine", "uns_component")
    sort_order = [desc("time_bucket"), asc("component_key")]
    latest_df = top_rows(
        health_df.select(*BUCKET_KEYS, *signal_columns), sort_order, limit
    )
    enriched_df = latest_df.join(dimension_df, "component_key", "left")
    return enriched_df.select("place", *BUCKET_KEYS, *name_columns, *signal_columns)


def daily_completeness(health_df: DataFrame) -> DataFrame:
    """Count the minutes in which each signal is non-null, per component and day."""
    complete_count = "count(avg_speed_hz, avg_temp_c, avg_vibration_velocity)"
    return (
        with_event_day(health_df)
        .groupBy("component_key", "event_day")
        .agg(
            *exprs(
                "count(*) AS active_minutes",
                "count(avg_speed_hz) AS speed_minutes",
                "count(avg_temp_c) AS temp_minutes",
                "count(avg_vibration_velocity) AS vibration_minutes",
                "count(power_on_ratio) AS power_minutes",
                f"{complete_count} AS complete_minutes",
                f"{complete_count} / count(*) AS complete_share",
            )
        )
    )


def downsample_hourly(series_df: DataFrame) -> DataFrame:
    """Downsample to hourly open, high, low and close values, preserving spikes in long-range plots."""
    group_keys = exprs(*SERIES_KEYS, f"{floor_time('time_bucket', HOUR)} AS hour_start")
    return series_df.groupBy(*group_keys).agg(
        *exprs(
            "count(*) AS minute_count",
            "min(time_bucket) AS first_minute",
            "max(time_bucket) AS last_minute",
            "min_by(minute_value, time_bucket) AS open_value",
            "max_by(minute_value, time_bucket) AS close_value",
            "min(minute_value) AS min_value",
            "max(minute_value) AS max_value",
        )
    )


def measure_quantiles(facts_df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate p50, p95 and p99 per component and measurement, with rank error 1 / `accuracy`."""
    quantiles = (
        f"percentile_approx(value_double, array(0.5D, 0.95D, 0.99D), {accuracy})"
    )
    return (
        facts_df.filter("value_double IS NOT NULL")
        .groupBy("component_key", "measurement")
        .agg(
            *exprs(
                "count(*) AS readings",
                "min(value_double) AS min_value",
                "max(value_double) AS max_value",
                *(
                    f"{quantiles}[{i}] AS {name}"
                    for i, name in enumerate(("p50", "p95", "p99"))
                ),
            )
        )
    )
