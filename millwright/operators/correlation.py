"""Correlation, regression and multivariate outlier detection for a component's signals.

The per-component models are closed-form functions of sums that Spark partially aggregates before
the shuffle, so fitting millions of them takes a single aggregation.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from millwright.functions.sql import exprs, literal
from millwright.functions.statistics import correlation, snap_to_zero, has_variance
from millwright.functions.times import MINUTE
from millwright.operators.joins import lookup_join
from millwright.operators.series import block_number

_SIGNAL_COLUMNS = {
    "speed": "avg_speed_hz",
    "temp": "avg_temp_c",
    "vibration": "avg_vibration_velocity",
}

MINUTES_PER_BLOCK = 1440
FIT_TOLERANCE = 1e-6
MAX_COLLINEARITY = 0.9999

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
MAHALANOBIS_LIMIT = 16.27


def correlation_statistics() -> list[str]:
    """Return aggregate expressions for the count and correlation of each pair of signals."""
    return [
        statistic
        for (x_name, x), (y_name, y) in combinations(_SIGNAL_COLUMNS.items(), 2)
        for statistic in (
            f"count({x}, {y}) AS n_{x_name}_{y_name}",
            f"{correlation(x, y)} AS corr_{x_name}_{y_name}",
        )
    ]


def pairwise_correlations(health_df: DataFrame) -> DataFrame:
    """Correlate speed, temperature and vibration per component, using pairwise-complete minutes."""
    return health_df.groupBy("component_key").agg(*exprs(*correlation_statistics()))


def lagged_correlation(health_df: DataFrame, max_lag: int = 10) -> DataFrame:
    """Cross-correlate vibration with the temperature 0 to `max_lag` clock minutes later.

    Pairs are formed after the shuffle, within one-day blocks. Only the first `max_lag` minutes
    of each block are duplicated, to complete the window frames of the previous block.
    """
    signals_df = health_df.filter(
        "coalesce(avg_vibration_velocity, avg_temp_c) IS NOT NULL"
    ).selectExpr(
        "component_key",
        f"{block_number('time_bucket', MINUTE)} AS minute",
        "avg_vibration_velocity AS vibration",
        "avg_temp_c AS temp",
    )
    current_block = f"floor(minute / {MINUTES_PER_BLOCK})"
    earliest_block = f"floor((minute - {max_lag}) / {MINUTES_PER_BLOCK})"
    lookahead_window = (
        "PARTITION BY component_key, block ORDER BY minute "
        f"RANGE BETWEEN CURRENT ROW AND {max_lag} FOLLOWING"
    )
    temperature_struct = (
        "IF(temp IS NULL, NULL, struct(minute AS later_minute, temp AS later_temp))"
    )
    pairs_df = (
        signals_df.selectExpr(
            "*", f"explode(sequence({earliest_block}, {current_block})) AS block"
        )
        .selectExpr(
            "*",
            f"collect_list({temperature_struct}) OVER ({lookahead_window}) AS partners",
        )
        .filter(f"vibration IS NOT NULL AND block = {current_block}")
        .selectExpr("component_key", "minute", "vibration", "inline(partners)")
    )
    return pairs_df.groupBy(
        *exprs("component_key", "int(later_minute - minute) AS lag_minutes")
    ).agg(
        *exprs(
            "count(*) AS pairs",
            f"{correlation('vibration', 'later_temp')} AS correlation",
        )
    )


def fit_temperature(health_df: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Fit a least-squares regression of temperature on speed and vibration for each component.

    The fit is null if it has too few samples or is ill-conditioned. RMSE is computed in a second
    pass over the residuals, because deriving it from the variances would cause catastrophic
    cancellation for a near-perfect fit.
    """
    samples_df = health_df.selectExpr(
        "component_key",
        "avg_speed_hz AS s",
        "avg_vibration_velocity AS v",
        "avg_temp_c AS t",
    ).dropna()
    moments_df = samples_df.groupBy("component_key").agg(
        *exprs(
            "count(*) AS minute_count",
            *(f"avg({x}) AS mean_{x}" for x in "svt"),
            *(
                f"covar_pop({x}, {y}) AS {x}{y}"
                for x, y in ("ss", "vv", "sv", "st", "vt")
            ),
        )
    )
    can_fit = (
        f"minute_count >= {min_minutes} AND {has_variance('sqrt(least(ss, vv))')} "
        f"AND abs(sv) <= {literal(MAX_COLLINEARITY)} * sqrt(ss * vv)"
    )
    determinant = f"IF({can_fit}, ss * vv - sv * sv, NULL)"
    models_df = moments_df.selectExpr(
        "component_key",
        f"(st * vv - vt * sv) / {determinant} AS speed_coefficient",
        f"(vt * ss - st * sv) / {determinant} AS vibration_coefficient",
        "mean_t - speed_coefficient * mean_s - vibration_coefficient * mean_v AS intercept",
    )
    residual = "t - intercept - speed_coefficient * s - vibration_coefficient * v"
    coefficients = ("intercept", "speed_coefficient", "vibration_coefficient")
    return (
        lookup_join(samples_df, models_df, ["component_key"])
        .groupBy("component_key")
        .agg(
            *exprs(
                "count(*) AS minute_count",
                *(
                    f"{snap_to_zero(f'max({name})', FIT_TOLERANCE)} AS {name}"
                    for name in coefficients
                ),
                f"{snap_to_zero(f'sqrt(avg(power({residual}, 2)))', FIT_TOLERANCE)} AS rmse",
            )
        )
    )


def vibration_outliers(
    health_df: DataFrame, threshold: float = MAHALANOBIS_LIMIT, min_minutes: int = 30
) -> DataFrame:
    """Return minutes whose squared Mahalanobis distance exceeds `threshold`.

    The distance is computed per component over the three vibration measures.
    """
    samples_df = health_df.selectExpr(
        "component_key",
        "time_bucket",
        "avg_vibration_acceleration AS a",
        "avg_vibration_velocity AS v",
        "avg_vibration_peak_to_peak AS p",
    ).dropna()
    models_df = (
        samples_df.groupBy("component_key")
        .agg(
            *exprs(
                "count(*) AS model_minutes",
                *(f"avg({x}) AS mean_{x}" for x in "avp"),
                *(f"stddev_pop({x}) AS std_{x}" for x in "avp"),
                *(
                    f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})) AS {x}{y}"
                    for x, y in combinations("avp", 2)
                ),
            )
        )
        .selectExpr(
            "*", "1 + 2 * av * ap * vp - av * av - ap * ap - vp * vp AS determinant"
        )
        .filter(f"model_minutes >= {min_minutes}")
        .filter(
            f"{has_variance('least(std_a, std_v, std_p)')} AND {has_variance('determinant')}"
        )
    )
    # z' * inverse(R) * z, with the inverse of the correlation matrix written out as cofactors.
    distance_squared = """(
        (1 - vp * vp) * z_a * z_a + (1 - ap * ap) * z_v * z_v + (1 - av * av) * z_p * z_p
        + 2 * (ap * vp - av) * z_a * z_v
        + 2 * (av * vp - ap) * z_a * z_p
        + 2 * (av * ap - vp) * z_v * z_p
    ) / determinant"""
    return (
        lookup_join(samples_df, models_df, ["component_key"])
        .selectExpr("*", *(f"({x} - mean_{x}) / std_{x} AS z_{x}" for x in "avp"))
        .selectExpr(
            "component_key",
            "time_bucket",
            f"{distance_squared} AS distance_squared",
            "model_minutes",
        )
        .filter(f"distance_squared > {literal(threshold)}")
    )
