"""Alternatives to the all-history mean baseline: rolling, median/MAD and sigma-clipped.

Each takes the output of `health.unpivot_signals`. The median/MAD and sigma-clipped baselines scan
their input several times, so pass them a materialized table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from millwright.functions.sql import exprs, literal, struct_array
from millwright.functions.statistics import (
    TOLERANCE,
    exceeds,
    snap_to_zero,
    has_variance,
    z_score,
)
from millwright.functions.times import DAY, to_micros
from millwright.operators.health import SERIES_KEYS
from millwright.operators.joins import lookup_join, union_all
from millwright.operators.ranking import exact_medians
from millwright.operators.series import block_number
from millwright.scratch import materialize, materialize_with_totals

# Scales the median absolute deviation (MAD) to the standard deviation of normally distributed data.
MAD_TO_STDDEV = 1.4826


def rolling_scores(series_df: DataFrame, window_duration: timedelta = DAY) -> DataFrame:
    """Compute each minute's z-score over a trailing window that excludes the minute itself.

    Spark recomputes a sliding window frame for every row. To avoid this, time is split into blocks
    of `window_duration`, so each frame is the head of the current block plus the tail of the
    previous one. Both are expanding frames, in opposite sort orders, so each row is added to them
    once regardless of the window size.
    """
    block = block_number("time_bucket", window_duration)
    block_assignments = struct_array(
        [
            {"block": block, "head": "minute_value", "tail": "double(NULL)"},
            {"block": f"{block} + 1", "head": "double(NULL)", "tail": "minute_value"},
        ]
    )
    offset = f"pmod(unix_micros(time_bucket), {to_micros(window_duration)}) AS offset"
    block_window = "PARTITION BY component_key, signal_name, block ORDER BY offset"
    frames = {
        "head": f"{block_window} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        "tail": f"{block_window} DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
    }
    moment_exprs = [
        f"coalesce({agg_func}({part}) OVER ({frame}), 0) AS {part}_{name}"
        for part, frame in frames.items()
        for name, agg_func in (("n", "count"), ("mean", "avg"), ("var", "var_pop"))
    ]
    moments_df = (
        series_df.selectExpr(
            *SERIES_KEYS, "time_bucket", offset, f"inline({block_assignments})"
        )
        .selectExpr(*SERIES_KEYS, "time_bucket", "head AS minute_value", *moment_exprs)
        .filter("minute_value IS NOT NULL")
        .selectExpr("*", "try_divide(head_n, head_n + tail_n) AS share")
    )
    pooled_variance = (
        "share * head_var + (1 - share) * tail_var "
        "+ share * (1 - share) * power(head_mean - tail_mean, 2)"
    )
    return moments_df.selectExpr(
        *SERIES_KEYS,
        "time_bucket",
        "minute_value",
        "head_n + tail_n AS baseline_minutes",
        "share * head_mean + (1 - share) * tail_mean AS rolling_mean",
        f"{snap_to_zero(f'sqrt({pooled_variance})')} AS rolling_std",
        f"{z_score('minute_value', 'rolling_mean', 'rolling_std')} AS z_score",
    )


def robust_spikes(series_df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return minutes more than `threshold` scaled MADs above the exact median of their series."""
    medians_df = materialize(
        exact_medians(series_df, SERIES_KEYS, "minute_value", "median_value")
    )
    with_median_df = lookup_join(series_df, medians_df, SERIES_KEYS)
    mad_df = exact_medians(
        with_median_df, SERIES_KEYS, "abs(minute_value - median_value)", "mad"
    )
    score = f"(minute_value - median_value) / ({literal(MAD_TO_STDDEV)} * mad)"
    return (
        lookup_join(with_median_df, mad_df.filter(has_variance("mad")), SERIES_KEYS)
        .selectExpr("*", f"{score} AS robust_score")
        .filter(exceeds("robust_score", threshold))
    )


def clipped_baselines(
    series_df: DataFrame, threshold: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute the mean and standard deviation of each series after iterative sigma clipping.

    Each iteration removes values more than `threshold` standard deviations from the mean. The
    remaining values always form an interval, so the state is one row per series and the input is
    never rewritten. A series converges, and is skipped in later iterations, once its minimum and
    maximum are within the threshold.
    """
    max_deviation = f"{literal(threshold + TOLERANCE)} * stddev_pop(minute_value)"
    lower_bound = f"avg(minute_value) - {max_deviation}"
    upper_bound = f"avg(minute_value) + {max_deviation}"
    has_outliers = (
        f"min(minute_value) < {lower_bound} OR max(minute_value) > {upper_bound}"
    )
    stats_aggs = exprs(
        "count(*) AS kept_minutes",
        "avg(minute_value) AS clipped_mean",
        f"{snap_to_zero('stddev_pop(minute_value)')} AS clipped_std",
        f"greatest(min(minute_value), {lower_bound}) AS keep_from",
        f"least(max(minute_value), {upper_bound}) AS keep_to",
        f"{has_variance('stddev_pop(minute_value)')} AND ({has_outliers}) AS unsettled",
    )

    result_dfs = []
    inliers_df, minute_count = series_df, "count(*)"
    for iteration in range(max_iterations + 1):
        progress_aggs = exprs(
            f"{minute_count} AS minute_count", f"{iteration} AS rounds"
        )
        stats_df = inliers_df.groupBy(*SERIES_KEYS).agg(*progress_aggs, *stats_aggs)
        state_df, totals = materialize_with_totals(
            stats_df, unsettled="count_if(unsettled)"
        )
        if iteration == max_iterations or not totals["unsettled"]:
            result_dfs.append(state_df)
            break
        result_dfs.append(state_df.filter("NOT unsettled"))
        bounds_df = state_df.filter("unsettled").select(
            *SERIES_KEYS, "minute_count", "keep_from", "keep_to"
        )
        with_bounds_df = lookup_join(series_df, bounds_df, SERIES_KEYS)
        inliers_df = with_bounds_df.filter("minute_value BETWEEN keep_from AND keep_to")
        minute_count = "max(minute_count)"
    return union_all(result_dfs).selectExpr(
        *SERIES_KEYS,
        "minute_count",
        "kept_minutes",
        "rounds",
        "clipped_mean",
        "clipped_std",
    )
