"""Data quality queries: expectations, key violations, quarantine and reconciliation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from millwright.contracts import Contract
from millwright.functions.sql import literal
from millwright.kinds import STANDARD_FEEDS, STANDARD_KINDS, SensorKind
from millwright.operators.expectations import (
    REGISTRY_EXPECTATIONS,
    expectation_metrics,
    reading_expectations,
)
from millwright.operators.joins import union_all
from millwright.operators.keys import (
    find_duplicate_records,
    find_duplicate_natural_keys,
)
from millwright.operators.quarantine import reason_summary, review_sample
from millwright.plans.audit import audit_layers, expectation_totals, read_layers
from millwright.plans.bronze import (
    build_readings,
    release_repaired,
    released_readings,
    run_bronze,
)
from millwright.plans.gold import refresh_health
from millwright.plans.silver import build_facts, run_silver, store_dimension
from millwright.queries.telemetry import Telemetry
from millwright.session import map_concurrently
from millwright.sources.catalog import store
from millwright.sources.lake import Lake
from millwright.sources.snapshot import Snapshot, Source


def bronze_expectation_metrics(spark: SparkSession, folder: Source) -> DataFrame:
    """Count passes and failures for each bronze expectation, before rows are quarantined."""
    telemetry = Telemetry(spark, folder)

    def feed_metrics(
        feed: Contract, df: DataFrame, expectations: Mapping[str, str]
    ) -> DataFrame:
        counts_df = expectation_metrics(df, expectations)
        return counts_df.selectExpr(f"{literal(feed.name)} AS feed", "*")

    reading_metrics = [
        feed_metrics(kind.readings, df, reading_expectations(kind.readings))
        for kind, df in telemetry.checked.items()
    ]
    registry_metrics = [
        feed_metrics(kind.registry, df, REGISTRY_EXPECTATIONS)
        for kind, df in telemetry.registries.items()
    ]
    table = Lake.temporary(spark).table(
        "audit", "feed_expectations", "Pass and fail counts over each whole raw table."
    )
    return store(table, union_all([*reading_metrics, *registry_metrics]))


def model_expectation_metrics(spark: SparkSession, folder: Source) -> DataFrame:
    """Build the dimension, fact and per-minute tables and return their pass and fail counts."""
    lake = Lake.temporary(spark)
    telemetry = Telemetry(spark, folder, streaming=True)
    store_dimension(lake, telemetry.registry)
    build_facts(lake, telemetry.readings, telemetry.registry)
    refresh_health(lake)
    return expectation_totals(lake)


def primary_key_violations(
    spark: SparkSession, folder: Source, feeds: Sequence[Contract] = STANDARD_FEEDS
) -> DataFrame:
    """Find duplicate primary keys, distinguishing resent records from conflicting versions."""
    dfs_by_key = defaultdict(list)
    for feed, raw_df in Snapshot(spark, folder).raw_as_stored(feeds):
        dfs_by_key[feed.primary_key].append(
            raw_df.selectExpr(f"{literal(feed.name)} AS feed", "*")
        )
    return union_all(
        find_duplicate_records(union_all(dfs), ("feed", *key))
        for key, dfs in dfs_by_key.items()
        if key
    )


def natural_key_violations(spark: SparkSession, folder: Source) -> DataFrame:
    """Find readings with the same sensor and event timestamp."""
    checked = Telemetry(spark, folder).checked
    return union_all(
        find_duplicate_natural_keys(df, kind.readings) for kind, df in checked.items()
    )


def layer_reconciliation(spark: SparkSession, folder: Source) -> DataFrame:
    """Reconcile row counts per source file across layers, logging mismatches and model violations.

    If the source is a snapshot, the bronze and silver layers are built first.
    """
    snapshot = Snapshot(spark, folder)
    temp_lake = Lake.temporary(spark)
    if not snapshot.lake:
        run_bronze(temp_lake, read_raw=snapshot.stream)
        run_silver(temp_lake)
    layers = read_layers(snapshot.lake or temp_lake, read_raw=snapshot.raw)
    return audit_layers(temp_lake, layers).drop("balanced")


def quarantine_reason_summary(spark: SparkSession, folder: Source) -> DataFrame:
    """Summarize quarantine reasons per feed and ingest date, and what each fix would release."""
    columns = ("_ingest_date", "sensor_id", "_quarantine_reason")
    return reason_summary(Telemetry(spark, folder).all_feeds(*columns))


def quarantine_review_sample(
    spark: SparkSession, folder: Source, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of quarantined readings, stratified by feed and first reason."""
    columns = (
        "uid",
        "sensor_id",
        "event_time",
        "_source_file",
        "_quarantine_reason",
        "_is_valid",
    )
    return review_sample(Telemetry(spark, folder).all_feeds(*columns), size, seed)


def quarantine_repair(spark: SparkSession, folder: Source) -> DataFrame:
    """Build bronze, repair malformed codes and decimal commas, and return the released readings."""
    snapshot = Snapshot(spark, folder)
    lake = Lake.temporary(spark)

    def repair_feed(kind: SensorKind) -> DataFrame:
        feed = kind.readings
        build_readings(lake, feed, snapshot.stream(feed))
        release_repaired(lake, feed)
        return released_readings(lake, feed).selectExpr(
            f"{literal(feed.name)} AS feed", "*"
        )

    return union_all(map_concurrently(spark, repair_feed, STANDARD_KINDS)).selectExpr(
        "feed",
        "uid",
        "sensor_id",
        "event_ts",
        "status",
        "hertz",
        "degrees",
        "unit",
        "acceleration",
        "velocity",
        "peak_to_peak",
        "_source_file",
    )
