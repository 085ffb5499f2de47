"""Queries that ingest and validate landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.contracts import Contract
from millwright.kinds import STANDARD_KINDS, VIBRATION, SensorKind
from millwright.operators.conform import combine_readings, combine_registries
from millwright.operators.drift import (
    added_column_fill,
    header_drift,
    loaded_files,
    rescued_values,
)
from millwright.operators.joins import union_all
from millwright.plans.bronze import run_bronze
from millwright.plans.ingest import added_columns, import_history, run_ingest
from millwright.plans.promotion import promote_landing
from millwright.plans.silver import build_facts
from millwright.session import map_concurrently
from millwright.sources.archive import first_lines
from millwright.sources.lake import Lake
from millwright.sources.landing import ALL_DATES
from millwright.sources.snapshot import Snapshot, Source
from millwright.sources.table import BATCH_COLUMN


def ingest_landing_to_raw(spark: SparkSession, folder: Source) -> DataFrame:
    """Load each contract's landing files into its raw table and return a per-file summary."""
    snapshot = Snapshot(spark, folder)
    lake = Lake.temporary(spark)
    run_ingest(lake, snapshot.restored_feeds().values(), ALL_DATES)
    contracts = snapshot.contracts.values()
    return union_all(
        loaded_files(lake.raw(contract).read(), contract) for contract in contracts
    )


def ingest_one_day(
    spark: SparkSession,
    folder: Source,
    ingest_date: str | None = "20250409",
    feed: str = VIBRATION.readings.name,
) -> DataFrame:
    """Ingest one daily folder for all feeds and return the rows loaded for `feed`."""
    snapshot = Snapshot(spark, folder)
    lake = Lake.temporary(spark)
    run_ingest(lake, snapshot.restored_feeds().values(), ingest_date)
    contract = snapshot.contracts[feed]
    return (
        lake.raw(contract)
        .read()
        .select(*contract.column_names, "_ingest_date", "_source_file")
    )


def raw_schema_evolution(spark: SparkSession, folder: Source) -> DataFrame:
    """Append landing folders to the raw readings in order and report new columns' completeness."""
    snapshot = Snapshot(spark, folder)
    lake = Lake.temporary(spark)
    feeds_by_name = snapshot.restored_feeds()
    feeds = [feeds_by_name[kind.readings.name] for kind in STANDARD_KINDS]
    contracts = [feed.contract for feed in feeds]
    map_concurrently(
        spark, lambda feed: import_history(lake, feed, snapshot.raw(feed)), contracts
    )
    for ingest_date in feeds[0].folders():
        run_ingest(lake, feeds, ingest_date)

    def profile_added_columns(contract: Contract) -> DataFrame:
        raw_table = lake.raw(contract)
        return added_column_fill(
            raw_table.read(), contract, added_columns(raw_table, contract)
        )

    return union_all(map(profile_added_columns, contracts))


def rescued_fields(spark: SparkSession, folder: Source) -> DataFrame:
    """Return every landing value that did not match its schema, with the original text."""
    feeds = Snapshot(spark, folder).restored_feeds().values()
    return union_all(
        map_concurrently(
            spark,
            lambda feed: rescued_values(feed.read(ALL_DATES), feed.contract),
            feeds,
        )
    )


def header_drift_report(spark: SparkSession, folder: Source) -> DataFrame:
    """Compare landing file headers with their contracts to detect drift and unexpected files."""
    snapshot = Snapshot(spark, folder)
    return header_drift(
        first_lines(snapshot.landing_archive()), snapshot.contracts.values()
    )


def enforce_contract_columns(
    spark: SparkSession, folder: Source, fail_on_missing_column: bool = False
) -> DataFrame:
    """Promote the landing rows that have all required values and return each row's outcome."""
    feeds = Snapshot(spark, folder).restored_feeds().values()
    return promote_landing(
        Lake.temporary(spark), feeds, ALL_DATES, fail_on_missing_column
    )


def onboard_sensor_kind(
    spark: SparkSession, folder: Source, name: str = "pressure"
) -> DataFrame:
    """Build numeric facts for a sensor kind defined only by its readings and registry contracts."""
    snapshot = Snapshot(spark, folder)
    lake = Lake.temporary(spark)
    kind = SensorKind.from_contracts(name, snapshot.contracts)
    feeds = snapshot.restored_feeds()
    run_ingest(lake, [feeds[kind.readings.name], feeds[kind.registry.name]], ALL_DATES)
    run_bronze(lake, [kind])
    readings = combine_readings({kind: lake.bronze(kind.readings).stream()})
    registry = combine_registries({kind: lake.bronze(kind.registry).read()})
    build_facts(lake, readings, registry, [kind])
    return lake.facts.read().drop("value_string", "event_day", BATCH_COLUMN)
