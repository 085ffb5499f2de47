"""Tune the two anomaly thresholds by evaluating a grid in one pass over the scored minutes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from millwright.functions.sql import exprs, literal, struct_array
from millwright.functions.statistics import exceeds
from millwright.operators.anomalies import Limits
from millwright.operators.health import with_event_day
from millwright.operators.work_orders import label_days

SWEEP_LIMITS = (1, 2, 3)
CALIBRATION_LIMITS = (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0)


def threshold_sweep(
    scored: DataFrame, limits: Sequence[float] = SWEEP_LIMITS
) -> DataFrame:
    """Count the minutes and components that each pair of thresholds would flag."""
    grid = [Limits(*pair) for pair in product(limits, limits)]
    count_exprs = {
        f"{name}_{i}": f"count_if({predicate})"
        for i, thresholds in enumerate(grid)
        for name, predicate in (
            ("temp", thresholds.exceeded("temp_c")),
            ("vibration", thresholds.exceeded("vibration_velocity")),
            ("either", thresholds.any_exceeded()),
        )
    }
    component_counts = (
        scored.filter(Limits(min(limits), min(limits)).any_exceeded())
        .groupBy("component_key")
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in count_exprs.items())))
    )
    outcomes = struct_array(
        {
            "temp_limit": literal(thresholds.temp_c),
            "vibration_limit": literal(thresholds.vibration_velocity),
            "temp_minutes": f"coalesce(sum(temp_{i}), 0)",
            "vibration_minutes": f"coalesce(sum(vibration_{i}), 0)",
            "anomalies": f"coalesce(sum(either_{i}), 0)",
            "components": f"count_if(either_{i} > 0)",
        }
        for i, thresholds in enumerate(grid)
    )
    return component_counts.selectExpr(f"{outcomes} AS outcomes").selectExpr(
        "inline(outcomes)"
    )


def _level_histogram(
    scored: DataFrame, breakdowns: DataFrame, limits: Sequence[float]
) -> DataFrame:
    """Count component-days by label and by the number of thresholds each score exceeds.

    Returns a single row whose `cells` array has at most two entries per pair of levels,
    regardless of the number of days.
    """

    def count_exceeded_limits(score: str) -> str:
        return " + ".join(
            f"IF({exceeds(f'max({score})', limit)}, 1, 0)" for limit in limits
        )

    daily_levels = (
        with_event_day(scored)
        .groupBy("component_key", "event_day")
        .agg(
            *exprs(
                f"{count_exceeded_limits('z_temp')} AS temp_level",
                f"{count_exceeded_limits('z_vibration_velocity')} AS vibration_level",
            )
        )
    )
    return (
        label_days(daily_levels, breakdowns)
        .groupBy("temp_level", "vibration_level", "label")
        .count()
        .selectExpr("collect_list(struct(*)) AS cells")
    )


def calibrate_limits(
    scored: DataFrame,
    breakdowns: DataFrame,
    limits: Sequence[float] = CALIBRATION_LIMITS,
) -> DataFrame:
    """Evaluate how well component-day alerts predict breakdowns for each pair of thresholds.

    The pair with the best F1 score is marked `chosen`. Ties go to the highest thresholds.
    """
    limits = sorted(limits)
    histogram = _level_histogram(scored, breakdowns, limits)
    grid = struct_array(
        {
            "temp_limit": literal(temp_limit),
            "vibration_limit": literal(vibration_limit),
            "temp_step": literal(temp_step),
            "vibration_step": literal(vibration_step),
        }
        for (temp_step, temp_limit), (vibration_step, vibration_limit) in product(
            enumerate(limits), repeat=2
        )
    )
    is_alert = "(cell.temp_level > temp_step OR cell.vibration_level > vibration_step)"

    def count_days_where(predicate: str) -> str:
        return f"aggregate(cells, 0L, (total, cell) -> total + IF({predicate}, cell.count, 0))"

    f1 = "try_divide(2 * true_alerts, 2 * true_alerts + false_alerts + missed)"
    rank_order = "ORDER BY f1 DESC, temp_limit DESC, vibration_limit DESC"
    return (
        histogram.selectExpr("cells", f"inline({grid})")
        .selectExpr(
            "temp_limit",
            "vibration_limit",
            f"{count_days_where(f'{is_alert} AND cell.label = 1')} AS true_alerts",
            f"{count_days_where(f'{is_alert} AND cell.label = 0')} AS false_alerts",
            f"{count_days_where(f'NOT {is_alert} AND cell.label = 1')} AS missed",
        )
        .selectExpr("*", f"coalesce({f1}, 0) AS f1")
        .selectExpr("*", f"row_number() OVER ({rank_order}) = 1 AS chosen")
    )
