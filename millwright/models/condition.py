"""Point-in-time correct features describing a component's condition.

Normal levels vary widely between components, so every feature is a change relative to the
component's own history: a log ratio for vibration and tens of degrees for temperature.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwright.functions.sql import exprs, literal, struct_array
from millwright.functions.times import DAY, MINUTE, shift_time
from millwright.operators.health import with_event_day
from millwright.operators.joins import lookup_join, union_all
from millwright.operators.series import with_running_aggregates

# Scaled so that 1 is a drastic change. The small offsets avoid ln(0) for zero readings.
LEVELS = {
    "acceleration": "ln(avg_vibration_acceleration + 0.01D)",
    "velocity": "ln(avg_vibration_velocity + 0.01D)",
    "displacement": "ln(avg_vibration_peak_to_peak + 0.001D)",
    "heat": "avg_temp_c / 10",
}
RISES = tuple(f"{name}_rise" for name in LEVELS)
STEPS = tuple(f"{name}_step" for name in LEVELS)

BASELINE_DAYS = 28


def _clip_change(change: str, low: float = -1.0) -> str:
    """Fill nulls with 0 and clip to [`low`, 1] so that outliers cannot dominate a linear model."""
    return f"greatest(least(coalesce({change}, 0D), 1D), {literal(low)})"


def with_feature_vector(df: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    """Add the `features` vector that MLlib expects, built from SQL expressions."""
    return df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
    )


def daily_condition(health: DataFrame, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Compute each signal's rise and step features per component and day.

    A rise is the increase over the baseline; a step is the change since the last reported day.
    Days are aggregated by median, which is robust to downtime and isolated spikes. The baseline is
    a low percentile of the preceding `baseline_days`, so it stays stable while a fault develops
    but adapts to a lasting change in operating load.
    """
    daily_medians = (
        with_event_day(health)
        .groupBy("component_key", "event_day")
        .agg(*exprs(*(f"median({level}) AS {name}" for name, level in LEVELS.items())))
    )
    window = (
        "OVER (PARTITION BY component_key ORDER BY unix_date(event_day) "
        f"RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
    )
    rises = (
        _clip_change(f"{name} - percentile({name}, 0.3D) {window}", low=0.0)
        for name in LEVELS
    )
    steps = (
        _clip_change(f"{name} - last({name}) IGNORE NULLS {window}") for name in LEVELS
    )
    features = zip((*rises, *steps), (*RISES, *STEPS))
    return daily_medians.selectExpr(
        "component_key",
        "event_day",
        *(f"{change} AS {name}" for change, name in features),
    )


def _rise_between_probes(signal: str) -> str:
    def mean_until(probe: str) -> str:
        return f"try_divide({probe}.sum_{signal}, {probe}.n_{signal})"

    def mean_since(probe: str) -> str:
        total = f"now.sum_{signal} - coalesce({probe}.sum_{signal}, 0D)"
        return f"try_divide({total}, now.n_{signal} - {probe}.n_{signal})"

    recent_mean = f"coalesce({mean_since('recent')}, {mean_since('earlier')})"
    return _clip_change(
        f"{recent_mean} - coalesce({mean_until('earlier')}, {mean_until('recent')})"
    )


def condition_before_breakdowns(
    breakdowns: DataFrame, health: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return breakdowns that have telemetry in the preceding `lookback`, with their rise features.

    A rise compares the last day's mean with the mean of all data over three days old, falling back
    to longer and more recent periods when those are empty. Period means come from differences of
    running sums, looked up at a few probe times per breakdown, which avoids a range join between
    breakdowns and minutes.
    """
    affected_health = lookup_join(
        health,
        breakdowns.select("component_key").distinct(),
        ["component_key"],
        "left_semi",
    )
    # Timestamp each minute at its end so that post-breakdown readings cannot leak into features.
    minutes = affected_health.selectExpr(
        "component_key",
        "time_bucket",
        f"{shift_time('time_bucket', MINUTE)} AS at",
        *(f"{level} AS {name}" for name, level in LEVELS.items()),
    )
    offsets = {
        "started": MINUTE - timedelta.resolution,
        "now": timedelta(0),
        "recent": -DAY,
        "earlier": -3 * DAY,
    }
    probe_times = struct_array(
        {"probe": literal(probe), "at": shift_time("opened_at", offset)}
        for probe, offset in offsets.items()
    )
    aggregates = {
        "last_minute": ("max", "time_bucket"),
        **{f"sum_{name}": ("sum", name) for name in LEVELS},
        **{f"n_{name}": ("sum", f"IF({name} IS NULL, 0L, 1L)") for name in LEVELS},
    }
    timeline = union_all(
        [minutes, breakdowns.selectExpr("*", f"inline({probe_times})")]
    )
    snapshot = f"struct({', '.join(aggregates)})"
    probed = (
        with_running_aggregates(timeline, ["component_key"], "at", aggregates)
        .filter("probe IS NOT NULL")
        .groupBy(*breakdowns.columns)
        .agg(
            *exprs(
                *(
                    f"first({snapshot}) FILTER (WHERE probe = '{p}') AS {p}"
                    for p in offsets
                )
            )
        )
    )
    rises = (
        f"{_rise_between_probes(name)} AS {column}"
        for name, column in zip(LEVELS, RISES)
    )
    with_telemetry = probed.filter(
        f"started.last_minute >= {shift_time('opened_at', -lookback)}"
    )
    return with_telemetry.selectExpr(*breakdowns.columns, *rises)
