"""Per-component findings for a reporting period, built from the gold tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from millwright.functions.sql import exprs, literal
from millwright.functions.times import day_start
from millwright.operators.anomalies import has_reason
from millwright.operators.correlation import correlation_statistics
from millwright.operators.ranking import exact_medians, with_row_number


def summarize_period_findings(
    health_df: DataFrame,
    anomalies_df: DataFrame,
    recommendations_df: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Summarize each component over an inclusive date range and assign its inspection `priority`.

    `health_df` must include `event_day`, which enables partition pruning. Anomalies are filtered to
    the period, whereas the recommendation is based on the component's full history.
    """
    if end_date < start_date:
        raise ValueError("the last day lies before the first")
    period_health_df = health_df.filter(
        f"event_day BETWEEN {literal(start_date)} AND {literal(end_date)}"
    )
    health_aggs = exprs(
        "count(*) AS minute_count",
        *correlation_statistics(),
        "count_if(avg_temp_c IS NULL) / count(*) AS temp_missing_share",
        "count_if(power_on_ratio IS NULL) / count(*) AS power_missing_share",
    )
    start_ts, end_ts = (
        day_start(literal(day)) for day in (start_date, end_date + timedelta(days=1))
    )
    period_anomalies_df = anomalies_df.filter(
        f"time_bucket >= {start_ts} AND time_bucket < {end_ts}"
    )
    anomaly_aggs = exprs(
        "count(*) AS anomalies",
        f"count_if({has_reason('vibration_velocity')}) AS vibration_anomalies",
        "max(time_bucket) AS latest_anomaly_time",
    )
    findings_df = period_health_df.groupBy("component_key", "path").agg(*health_aggs)
    for details_df in (
        exact_medians(
            period_health_df, ["component_key"], "avg_speed_hz", "typical_speed_hz"
        ),
        period_anomalies_df.groupBy("component_key").agg(*anomaly_aggs),
        recommendations_df.select("component_key", "recommendation"),
    ):
        findings_df = findings_df.join(details_df, "component_key", "left")
    report_df = findings_df.fillna(0, ["anomalies", "vibration_anomalies"]).select(
        "component_key",
        "path",
        "minute_count",
        "typical_speed_hz",
        "corr_speed_temp",
        "corr_speed_vibration",
        "corr_temp_vibration",
        "temp_missing_share",
        "power_missing_share",
        "anomalies",
        "vibration_anomalies",
        "latest_anomaly_time",
        "recommendation",
    )
    return with_row_number(
        report_df, [desc("anomalies"), asc("component_key")], "priority"
    )
