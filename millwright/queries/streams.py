"""Streaming queries over a snapshot's readings. Each returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.sql import literal
from millwright.kinds import POWER, SPEED, VIBRATION
from millwright.operators.health import resample
from millwright.queries.telemetry import SCORED_KINDS, Telemetry
from millwright.sources.lake import Lake
from millwright.sources.snapshot import Source
from millwright.streaming.aggregates import (
    maintain_health,
    maintain_latest_values,
    maintain_quality_alerts,
    maintain_sessions,
    maintain_sliding_vibration,
)
from millwright.streaming.alerts import AnomalyAlerts
from millwright.streaming.dedup import append_deduplicated
from millwright.streaming.transitions import PowerTransitions


def stream_health_1m(spark: SparkSession, folder: Source) -> DataFrame:
    """Maintain the per-minute health table, updating rows when late readings arrive."""
    return maintain_health(
        Lake.temporary(spark), Telemetry(spark, folder, streaming=True).mapped
    )


def stream_dedup_readings(spark: SparkSession, folder: Source) -> DataFrame:
    """Deduplicate speed readings, regardless of how often or how late they are resent."""
    valid_df = Telemetry(spark, folder, [SPEED], streaming=True).valid[SPEED]
    return append_deduplicated(Lake.temporary(spark), SPEED.readings, valid_df)


def stream_anomaly_alerts(
    spark: SparkSession, folder: Source, frozen_until: str = "20250331"
) -> DataFrame:
    """Freeze a baseline on readings ingested through `frozen_until` and alert on later ones."""
    baseline_filter = f"_ingest_date <= {literal(frozen_until)}"
    alerts = AnomalyAlerts(Lake.temporary(spark))
    alerts.freeze(
        resample(Telemetry(spark, folder, SCORED_KINDS).mapped.filter(baseline_filter))
    )
    stream_df = Telemetry(spark, folder, SCORED_KINDS, streaming=True).mapped
    return alerts.run(stream_df.filter(f"NOT {baseline_filter}"))


def stream_quality_alerts(spark: SparkSession, folder: Source) -> DataFrame:
    """Track quarantine rates per sensor and ingest date, flagging sensors with high rates."""
    telemetry = Telemetry(spark, folder, streaming=True)
    checked_df = telemetry.all_feeds("sensor_id", "_ingest_date", "_is_valid")
    return maintain_quality_alerts(Lake.temporary(spark), checked_df)


def stream_latest_values(spark: SparkSession, folder: Source) -> DataFrame:
    """Maintain the latest value per component and measurement, for a status dashboard."""
    facts_df = Telemetry(spark, folder, streaming=True).facts
    return maintain_latest_values(Lake.temporary(spark), facts_df)


def stream_power_transitions(spark: SparkSession, folder: Source) -> DataFrame:
    """Emit start and stop events per power sensor, with the duration of the previous state."""
    readings_df = Telemetry(spark, folder, [POWER], streaming=True).readings
    return PowerTransitions(Lake.temporary(spark)).run(readings_df)


def stream_activity_sessions(spark: SparkSession, folder: Source) -> DataFrame:
    """Sessionize each component's readings into production runs of continuous reporting."""
    return maintain_sessions(
        Lake.temporary(spark), Telemetry(spark, folder, streaming=True).mapped
    )


def stream_sliding_vibration(spark: SparkSession, folder: Source) -> DataFrame:
    """Aggregate each component's vibration over 15-minute sliding windows."""
    mapped_df = Telemetry(spark, folder, [VIBRATION], streaming=True).mapped
    return maintain_sliding_vibration(Lake.temporary(spark), mapped_df)
