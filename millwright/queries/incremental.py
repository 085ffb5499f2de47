"""Queries that replay a snapshot through the incremental merge jobs, one ingest date at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.sql import literal
from millwright.kinds import VIBRATION
from millwright.operators.joins import union_all
from millwright.plans.incremental_gold import IncrementalGold
from millwright.plans.upserts import (
    EarlyArrivingFacts,
    TrackedDimension,
    DeduplicatedReadings,
)
from millwright.queries.telemetry import Telemetry
from millwright.scratch import materialize
from millwright.sources.lake import Lake
from millwright.sources.snapshot import Source

_INGEST_DATE_PARTITIONING = ("_ingest_date",)

# Placeholder date merged when the input is empty, so the output tables are still created.
_SENTINEL_DATE = "00000000"


def _split_by_ingest_date(df: DataFrame, *other_dfs: DataFrame) -> dict[str, DataFrame]:
    """Split `df` by ingest date, with an entry for every date in `df` or `other_dfs`."""
    dates_df = union_all(
        frame.select(*_INGEST_DATE_PARTITIONING) for frame in (df, *other_dfs)
    )
    dates = sorted(date for (date,) in dates_df.distinct().collect()) or [
        _SENTINEL_DATE
    ]
    return {date: df.filter(f"_ingest_date = {literal(date)}") for date in dates}


def readings_upsert_by_uid(spark: SparkSession, folder: Source) -> DataFrame:
    """Upsert vibration readings by uid, deduplicating resends and applying corrections."""
    feed = VIBRATION.readings
    columns = (*feed.parsed_names(feed.column_names), "_ingest_ts")
    valid_df = Telemetry(spark, folder, [VIBRATION]).valid[VIBRATION]
    deduplicated = DeduplicatedReadings(Lake.temporary(spark), feed)
    deduplicated.merge(
        _split_by_ingest_date(
            materialize(
                valid_df.selectExpr(*columns, *_INGEST_DATE_PARTITIONING),
                _INGEST_DATE_PARTITIONING,
            )
        )
    )
    return deduplicated.read().selectExpr(*columns, "first_ingest_ts", "deliveries")


def dim_component_upsert(spark: SparkSession, folder: Source) -> DataFrame:
    """Upsert each day's registry rows into the dimension, tracking when each component changed."""
    dimension = TrackedDimension(Lake.temporary(spark))
    dimension.merge(
        _split_by_ingest_date(materialize(Telemetry(spark, folder).registry))
    )
    return dimension.read()


def gold_incremental_merge(spark: SparkSession, folder: Source) -> DataFrame:
    """Report inserted and updated minutes and the new baseline, per ingest date and component."""
    mapped = Telemetry(spark, folder).mapped.drop(
        "kind", "uid", "sensor_id", "_source_file"
    )
    gold = IncrementalGold(Lake.temporary(spark))
    gold.merge(_split_by_ingest_date(materialize(mapped, _INGEST_DATE_PARTITIONING)))
    return gold.history.read().selectExpr("_ingest_date", "* EXCEPT (_ingest_date)")


def late_registration_repair(spark: SparkSession, folder: Source) -> DataFrame:
    """Return the readings held until their sensor was registered, with their release dates."""
    telemetry = Telemetry(spark, folder)
    readings = materialize(telemetry.readings, _INGEST_DATE_PARTITIONING)
    registry = materialize(telemetry.registry)
    facts = EarlyArrivingFacts(Lake.temporary(spark))
    facts.merge(_split_by_ingest_date(readings, registry), registry)
    return facts.released().selectExpr(
        "kind",
        "uid",
        "sensor_id",
        "event_ts",
        "_ingest_date",
        "released_on",
        "component_key",
    )
