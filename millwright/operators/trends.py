"""Vibration trend analysis: smoothing, change point detection and next-day forecasts.

Smoothing and change point detection scan `health` more than once, so pass a materialized table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from millwright.functions.sql import exprs, literal, struct_array
from millwright.functions.statistics import TOLERANCE, snap_to_zero, has_variance
from millwright.functions.times import DAY, MINUTE
from millwright.operators.health import BUCKET_KEYS, with_event_day
from millwright.operators.joins import lookup_join
from millwright.operators.series import block_number, with_running_aggregates
from millwright.scratch import materialize

# Caps weights within a block at about exp(_MAX_LOG_WEIGHT), well below double overflow.
_MAX_LOG_WEIGHT = 500
# A factor below exp(-_LOG_UNDERFLOW) underflows to zero as a double.
_LOG_UNDERFLOW = 746

# A segment covers positions in (start, stop]; the totals are the running sums at those bounds.
_SEGMENT_COLUMNS = ("component_key", "start", "start_total", "stop", "stop_total")


def _select_velocities(health: DataFrame) -> DataFrame:
    non_null = health.filter("avg_vibration_velocity IS NOT NULL")
    return non_null.selectExpr(*BUCKET_KEYS, "avg_vibration_velocity AS value")


def smooth_vibration(health: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Compute the EWMA over each component's full history, one step per value.

    The recurrence is linear, so within a time block the result is `own + memory * carry`, where
    `own` is the block's contribution, `memory` is the cumulative decay and `carry` is the previous
    block's final result. Blocks compute `own` and `memory` in parallel; only their last rows, one
    per day, are then scanned to compute the carries.
    """
    if not 0 < alpha < 1:
        raise ValueError("the weight of a new value must lie between 0 and 1")
    decay = literal(1 - alpha)
    block_duration = min(DAY, MINUTE * int(_MAX_LOG_WEIGHT / -math.log(1 - alpha)))
    window = "PARTITION BY component_key, block ORDER BY time_bucket"

    # Offset values by the first value in the block so that a constant series stays exact.
    block_terms = (
        _select_velocities(health)
        .selectExpr("*", f"{block_number('time_bucket', block_duration)} AS block")
        .selectExpr(
            "*",
            f"first(value) OVER ({window}) AS level",
            f"power({decay}, row_number() OVER ({window})) AS memory",
            f"lead(value) OVER ({window}) IS NULL AS closes_block",
        )
        .selectExpr(
            "*",
            f"{literal(alpha)} * memory * sum((value - level) / memory) OVER ({window}) AS own",
        )
    )
    carries = _scan_block_carries(block_terms.filter("closes_block"), alpha)
    return block_terms.join(carries, ["component_key", "block"]).selectExpr(
        *BUCKET_KEYS,
        "value AS avg_vibration_velocity",
        "level + own + memory * carry AS ewma",
    )


def _scan_block_carries(block_ends: DataFrame, alpha: float) -> DataFrame:
    """Compute the `carry` into each block, relative to the block's level, with a prefix scan.

    Each step doubles the number of blocks covered, until the weight of all earlier blocks
    underflows to zero. All steps share one shuffle and one sort.
    """
    window = "OVER (PARTITION BY component_key ORDER BY block)"
    carries = block_ends.selectExpr(
        "component_key",
        "block",
        f"coalesce(lag(level) {window} - level + lag(own) {window}, 0) AS carry",
        f"lag(memory, 1, 0D) {window} AS factor",
    )
    for step in range(math.ceil(math.log2(_LOG_UNDERFLOW / -math.log(1 - alpha)))):
        carries = carries.selectExpr(
            "component_key",
            "block",
            f"carry + factor * lag(carry, {2**step}, 0D) {window} AS carry",
            f"factor * lag(factor, {2**step}, 0D) {window} AS factor",
        )
    return carries.drop("factor")


def segment_by_mean_shift(
    health: DataFrame, depth: int = 3, min_length: int = 15, min_gain: float = 0.05
) -> DataFrame:
    """Split each component's history at mean shifts using binary segmentation.

    Each of the `depth` passes splits every segment at the point that minimizes squared error, if
    that leaves at least `min_length` values on both sides and removes more than a `min_gain`
    fraction of the error. Running sums are computed once, so the cost of each candidate split
    can be derived from a single row.
    """
    velocities = _select_velocities(health)
    component_stats = velocities.groupBy("component_key").agg(
        *exprs("avg(value) AS centre", "count(*) AS length")
    )
    running_aggs = {"position": ("sum", "1L"), "total": ("sum", "value - centre")}
    with_stats = lookup_join(velocities, component_stats, ["component_key"])
    points = materialize(
        with_running_aggregates(
            with_stats, ["component_key"], "time_bucket", running_aggs
        )
    )

    assigned_points = points.selectExpr(
        "*", "0L AS start", "0D AS start_total", "length AS stop", "0D AS stop_total"
    )
    for _ in range(depth):
        segments = materialize(
            _split_segments(points, assigned_points, min_length, min_gain)
        )
        assigned_points = _assign_segments(points, segments)
    segment_stats = assigned_points.groupBy("component_key", "start").agg(
        *exprs(
            "min(time_bucket) AS segment_start",
            "max(time_bucket) AS segment_end",
            "count(*) AS minute_count",
            "avg(value) AS mean_velocity",
        )
    )
    return segment_stats.drop("start")


def _assign_segments(points: DataFrame, segments: DataFrame) -> DataFrame:
    joined = lookup_join(points, segments, ["component_key"])
    return joined.filter("position > start AND position <= stop")


def _split_segments(
    points: DataFrame, assigned_points: DataFrame, min_length: int, min_gain: float
) -> DataFrame:
    left_count = "(position - start)"
    right_count = "(stop - position)"
    mean_shift = (
        f"(total - start_total) / {left_count} - (stop_total - total) / {right_count}"
    )
    gain = (
        f"IF(least({left_count}, {right_count}) >= {min_length}, "
        f"power({mean_shift}, 2) * {left_count} * {right_count} / (stop - start), NULL)"
    )
    should_split = (
        f"{has_variance('spread')} AND best_gain > {literal(min_gain)} * cost"
    )
    gain_cutoff = f"best_gain - {literal(TOLERANCE)} * greatest(cost - best_gain, 0)"
    required_gains = (
        assigned_points.groupBy(*_SEGMENT_COLUMNS)
        .agg(
            *exprs(
                f"max({gain}) AS best_gain",
                "stddev_pop(value) AS spread",
                "var_pop(value) * count(*) AS cost",
            )
        )
        .selectExpr(
            *_SEGMENT_COLUMNS,
            f"IF({should_split}, {gain_cutoff}, NULL) AS required_gain",
        )
    )
    candidate = f"IF({gain} >= required_gain, position, NULL)"
    splits = (
        _assign_segments(points, required_gains)
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(
            *exprs(
                f"min({candidate}) AS cut", f"min_by(total, {candidate}) AS cut_total"
            )
        )
    )

    def build_segment(start: str, stop: str) -> dict[str, str]:
        return dict(
            zip(_SEGMENT_COLUMNS[1:], (start, f"{start}_total", stop, f"{stop}_total"))
        )

    parent = struct_array([build_segment("start", "stop")])
    children = struct_array(
        [build_segment("start", "cut"), build_segment("cut", "stop")]
    )
    return splits.selectExpr(
        "component_key", f"inline(IF(cut IS NULL, {parent}, {children}))"
    )


def forecast_next_day(
    health: DataFrame, history_days: int = 7, min_days: int = 3
) -> DataFrame:
    """Return next-day linear forecasts from the last `history_days` daily means, with actuals."""
    daily_means = (
        with_event_day(_select_velocities(health))
        .groupBy("component_key", "event_day")
        .agg(*exprs("avg(value) AS day_mean", "unix_date(event_day) AS day"))
    )
    window_prefix = "PARTITION BY component_key ORDER BY day RANGE BETWEEN"
    window = f"OVER ({window_prefix} {history_days - 1} PRECEDING AND CURRENT ROW)"
    fitted = daily_means.selectExpr(
        "*",
        f"int(count(*) {window}) AS days_used",
        f"IF(count(*) {window} >= {min_days}, regr_slope(day_mean, day) {window}, NULL) AS slope",
        f"avg(day_mean) {window} AS mean_value",
        f"avg(day) {window} AS mean_day",
        f"max(day_mean) OVER ({window_prefix} 1 FOLLOWING AND 1 FOLLOWING) AS actual",
    )
    return fitted.selectExpr(
        "component_key",
        "event_day",
        "day_mean",
        "days_used",
        f"{snap_to_zero('slope')} AS slope_per_day",
        f"{snap_to_zero('mean_value + slope * (day + 1 - mean_day)')} AS forecast",
        "actual",
    )
