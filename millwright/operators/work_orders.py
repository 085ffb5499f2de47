"""Join maintenance history to telemetry to build training labels and measure work order effects."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from millwright.functions.assets import component_key
from millwright.functions.sql import exprs, literal, struct_array
from millwright.functions.statistics import snap_to_zero
from millwright.functions.times import DAY, shift_time, utc_day, utc_days_between
from millwright.operators.anomalies import DEFAULT_THRESHOLDS, SCORED_SIGNALS, Limits
from millwright.operators.health import with_event_day
from millwright.operators.joins import lookup_join

WARNING_DAYS = 2


def breakdown_orders(work_orders: DataFrame) -> DataFrame:
    """Return breakdown work orders, with the component key derived from their exact path."""
    return work_orders.filter(
        "order_type = 'breakdown' AND path IS NOT NULL"
    ).selectExpr(
        "work_order_id",
        f"{component_key('path')} AS component_key",
        "fault_cause",
        "opened_at",
    )


def label_days(
    days: DataFrame, breakdowns: DataFrame, horizon: int = WARNING_DAYS
) -> DataFrame:
    """Add `label`: 1 if the component breaks down on one of the next `horizon` days, else 0."""
    positive_labels = (
        breakdowns.selectExpr("*", f"explode(sequence(1, {horizon})) AS ahead")
        .selectExpr(
            "component_key", f"date_sub({utc_day('opened_at')}, ahead) AS event_day"
        )
        .distinct()
        .selectExpr("*", "1 AS label")
    )
    return days.join(positive_labels, ["component_key", "event_day"], "left").fillna(
        {"label": 0}
    )


def compute_work_order_effects(
    work_orders: DataFrame,
    scored: DataFrame,
    period_length: timedelta = 2 * DAY,
    thresholds: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare each signal over the `period_length` before and after each closed work order.

    The join keys are component and day, so each minute is only matched against nearby orders.
    """
    period_starts = {
        "before": shift_time("opened_at", -period_length),
        "after": "closed_at",
    }
    period_bounds = struct_array(
        {
            "side": literal(side),
            "start": start,
            "stop": shift_time(start, period_length),
        }
        for side, start in period_starts.items()
    )
    order_columns = (
        "work_order_id",
        f"{component_key('path')} AS component_key",
        "order_type",
    )
    periods = (
        work_orders.filter("closed_at >= opened_at")
        .selectExpr(*order_columns, f"inline({period_bounds})")
        .selectExpr("*", f"explode({utc_days_between('start', 'stop')}) AS event_day")
    )
    signals = struct_array(
        {
            "signal_name": literal(s),
            "value": f"avg_{s}",
            "anomalous": thresholds.exceeded(s),
        }
        for s in SCORED_SIGNALS
    )
    aggregates = {
        "minutes": "count(*)",
        "mean": "avg(value)",
        "anomalies": "count_if(anomalous)",
    }
    period_aggregates = (
        f"{aggregate} FILTER (WHERE side = '{side}') AS {name}_{side}"
        for name, aggregate in aggregates.items()
        for side in period_starts
    )
    return (
        lookup_join(with_event_day(scored), periods, ["component_key", "event_day"])
        .filter("time_bucket >= start AND time_bucket < stop")
        .selectExpr("*", f"inline({signals})")
        .filter("value IS NOT NULL")
        .groupBy("work_order_id", "signal_name", "component_key", "order_type")
        .agg(*exprs(*period_aggregates))
        .selectExpr(
            "* EXCEPT (anomalies_before, anomalies_after)",
            f"{snap_to_zero('mean_after - mean_before')} AS mean_change",
            "anomalies_before",
            "anomalies_after",
        )
    )
