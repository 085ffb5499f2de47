"""Queries that monitor feed completeness, freshness and format drift."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from millwright.contracts import LINEAGE
from millwright.functions.sql import literal
from millwright.kinds import STANDARD_KINDS
from millwright.operators.deliveries import (
    arrival_delays,
    distinct_estimates,
    ingest_freshness,
    missed_deliveries,
    time_form_drift,
)
from millwright.operators.joins import union_all
from millwright.queries.telemetry import Telemetry
from millwright.sources.snapshot import Snapshot, Source


def feed_freshness(
    spark: SparkSession,
    folder: Source,
    as_of: datetime = datetime(2025, 4, 8, tzinfo=timezone.utc),
) -> DataFrame:
    """Check each feed's freshness against the maximum ingest lag in its contract."""
    snapshot = Snapshot(spark, folder)
    feeds = (
        replace(feed, freshness_column="_ingest_ts")
        for feed in snapshot.contracts.values()
    )
    return union_all(
        ingest_freshness(snapshot.raw_or_empty(feed), feed, as_of) for feed in feeds
    )


def missing_deliveries(
    spark: SparkSession,
    folder: Source,
    first_day: date = date(2025, 3, 25),
    last_day: date = date(2025, 4, 7),
) -> DataFrame:
    """List the expected daily deliveries that are missing, per feed and gateway."""
    snapshot = Snapshot(spark, folder)
    deliveries = union_all(
        snapshot.raw(feed).selectExpr(f"{literal(feed.name)} AS feed", *LINEAGE)
        for feed in (kind.readings for kind in STANDARD_KINDS)
    )
    return missed_deliveries(deliveries, first_day, last_day)


def late_arrival_report(spark: SparkSession, folder: Source) -> DataFrame:
    """Report the arrival delay of each day's readings, to size the reprocessing lookback window."""
    columns = ("event_ts", "_ingest_ts", "_ingest_date", "_is_valid")
    return arrival_delays(
        Telemetry(spark, folder).all_feeds(*columns).filter("_is_valid")
    )


def event_time_format_drift(spark: SparkSession, folder: Source) -> DataFrame:
    """Report timestamp formats per feed and day, and how many sensors start using a new one."""
    columns = ("sensor_id", "_ingest_date", "event_time", "event_ts")
    return time_form_drift(Telemetry(spark, folder).all_feeds(*columns))


def approx_distinct_daily(spark: SparkSession, folder: Source) -> DataFrame:
    """Estimate distinct records and active sensors per feed, by day and trailing week."""
    columns = ("event_ts", "uid", "sensor_id", "_is_valid")
    return distinct_estimates(
        Telemetry(spark, folder).all_feeds(*columns).filter("_is_valid")
    )
