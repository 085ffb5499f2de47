"""Queries on sensor health and installation history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from millwright.operators.installations import (
    find_conflicts,
    installation_intervals,
    with_path_as_of_reading,
    replacement_shifts,
)
from millwright.operators.sensors import (
    find_flatline_runs,
    find_reporting_gaps,
    compute_sensor_freshness,
    summarize_orphans,
)
from millwright.plans.silver import build_orphans
from millwright.queries.telemetry import NUMERIC_KINDS, Telemetry
from millwright.sources.lake import Lake
from millwright.sources.snapshot import Source


def sensor_freshness(
    spark: SparkSession,
    folder: Source,
    as_of: datetime = datetime(2025, 4, 7, tzinfo=timezone.utc),
) -> DataFrame:
    """Report which installed sensors are stale, even if their feed is still receiving data."""
    telemetry = Telemetry(spark, folder)
    return compute_sensor_freshness(telemetry.dimension, telemetry.readings, as_of)


def reporting_gaps(spark: SparkSession, folder: Source) -> DataFrame:
    """Find periods longer than a day in which a sensor sent no valid readings."""
    checked_df = Telemetry(spark, folder).all_feeds(
        "sensor_id", "event_ts", "_is_valid"
    )
    return find_reporting_gaps(checked_df)


def stuck_sensor_runs(spark: SparkSession, folder: Source) -> DataFrame:
    """Find runs of constant sensor values, which pass range checks but flatten baselines."""
    telemetry = Telemetry(spark, folder, NUMERIC_KINDS)
    return find_flatline_runs(telemetry.readings, telemetry.sensors, telemetry.kinds)


def orphan_readings(spark: SparkSession, folder: Source) -> DataFrame:
    """Store valid readings from unregistered sensors and summarize them per sensor."""
    telemetry = Telemetry(spark, folder, streaming=True)
    lake = Lake.temporary(spark)
    build_orphans(lake, telemetry.readings, telemetry.registry)
    return summarize_orphans(lake.orphans.read())


def registry_conflicts(spark: SparkSession, folder: Source) -> DataFrame:
    """Find registry entries that would cause fan-out in a naive join."""
    return find_conflicts(Telemetry(spark, folder).registry)


def sensor_installation_history(spark: SparkSession, folder: Source) -> DataFrame:
    """Return each sensor's installation intervals, with its location and replacement time."""
    return installation_intervals(Telemetry(spark, folder).registry)


def readings_point_in_time(spark: SparkSession, folder: Source) -> DataFrame:
    """Join each reading to its sensor's component as of event time and to its current component."""
    telemetry = Telemetry(spark, folder)
    return with_path_as_of_reading(telemetry.readings, telemetry.registry)


def sensor_replacement_shift(spark: SparkSession, folder: Source) -> DataFrame:
    """Measure the level shift in a component's readings when its sensor is replaced."""
    telemetry = Telemetry(spark, folder, NUMERIC_KINDS)
    return replacement_shifts(telemetry.readings, telemetry.sensors, telemetry.kinds)
