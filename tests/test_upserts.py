"""Tests for incremental merges with replayed, out-of-order or interrupted ingest dates."""

from __future__ import annotations

import pytest

from millwright.kinds import VIBRATION
from millwright.operators.anomalies import component_baselines
from millwright.operators.conform import orphaned_readings
from millwright.plans.incremental_gold import IncrementalGold
from millwright.plans.upserts import (
    EarlyArrivingFacts,
    TrackedDimension,
    DeduplicatedReadings,
)
from millwright.queries.sql import duckdb_sql
from millwright.queries.telemetry import Telemetry
from millwright.scratch import materialize
from tests.compare import assert_matches_sql, assert_rows, run_duckdb
from tests.helpers import crash_after_writing
from tests.odd_snapshot import INGEST_DATES

FIRST, SECOND, THIRD, FOURTH = INGEST_DATES


@pytest.fixture(scope="module")
def telemetry(spark, odd_snapshot):
    return Telemetry(spark, str(odd_snapshot))


def split_by_ingest_date(df):
    materialized_df = materialize(df)
    return {
        date: materialized_df.filter(f"_ingest_date = '{date}'")
        for date in INGEST_DATES
    }


def select_ingest_dates(batches, *dates):
    return {date: batches[date] for date in dates}


def test_deduplicated_readings(lake, telemetry, odd_snapshot):
    deduplicated = DeduplicatedReadings(lake, VIBRATION.readings)
    batches = split_by_ingest_date(telemetry.valid[VIBRATION])
    deduplicated.merge(select_ingest_dates(batches, THIRD))
    with crash_after_writing(deduplicated.versions, lose_rows=True):
        deduplicated.merge(select_ingest_dates(batches, SECOND))
    deduplicated.merge(select_ingest_dates(batches, FOURTH, FIRST, SECOND, THIRD))
    columns, expected = run_duckdb(duckdb_sql("readings_upsert_by_uid"), odd_snapshot)
    assert_rows(deduplicated.read().select(columns), expected)

    with crash_after_writing(deduplicated.versions, lose_rows=True):
        deduplicated.compact()
    deduplicated.merge(batches)
    view_df = lake.spark.table(
        f"{lake.schema_name('silver')}.vibration_readings_unique"
    )
    for df in (view_df, deduplicated.versions.read()):
        assert_rows(df.select(columns), expected)


def test_tracked_dimension(lake, telemetry, odd_snapshot, monkeypatch):
    monkeypatch.setattr("millwright.sources.keyed.COMPACT_AT", 2)
    dimension = TrackedDimension(lake)
    batches = split_by_ingest_date(telemetry.registry)
    dimension.merge(select_ingest_dates(batches, FIRST))
    with crash_after_writing(dimension.table.versions, lose_rows=True):
        dimension.merge(batches)
    with crash_after_writing(dimension.table.versions):
        dimension.merge(batches)
    dimension.merge(select_ingest_dates(batches, FIRST))
    dimension.merge(batches)
    dimension.merge(select_ingest_dates(batches, SECOND))
    assert_matches_sql(
        dimension.read(), duckdb_sql("dim_component_upsert"), odd_snapshot
    )


def test_redelivered_registry_rows_write_no_new_dimension_versions(lake, telemetry):
    dimension = TrackedDimension(lake)
    dimension.merge({FIRST: telemetry.registry, SECOND: telemetry.registry})
    assert dimension.table.versions.read().count() == telemetry.dimension.count()


def test_every_reading_is_loaded_exactly_once_or_stays_pending(lake, telemetry):
    fact_loader = EarlyArrivingFacts(lake)
    batches = split_by_ingest_date(telemetry.readings)
    fact_loader.merge(select_ingest_dates(batches, FIRST), telemetry.registry)
    for table in (fact_loader.facts, fact_loader.held, fact_loader.releases):
        with crash_after_writing(table, lose_rows=True):
            fact_loader.merge(batches, telemetry.registry)
    fact_loader.merge(batches, telemetry.registry)
    fact_loader.merge(select_ingest_dates(batches, SECOND), telemetry.registry)
    facts_df = telemetry.facts.drop("component_key")
    assert_rows(fact_loader.facts.read().select(facts_df.columns), facts_df)
    orphans_df = orphaned_readings(telemetry.readings, telemetry.sensors)
    assert_rows(fact_loader.waiting().select(orphans_df.columns), orphans_df)
    assert not fact_loader.released().isEmpty()


def test_incremental_gold_matches_full_rebuild(lake, telemetry, odd_snapshot):
    gold = IncrementalGold(lake)
    batches = split_by_ingest_date(telemetry.mapped)
    gold.merge(select_ingest_dates(batches, FIRST))
    for table in (
        gold.minutes.versions,
        gold.days,
        gold.history,
        gold.baselines.versions,
    ):
        with crash_after_writing(table, lose_rows=True):
            gold.merge(batches)
    gold.merge(batches)
    gold.merge(select_ingest_dates(batches, SECOND))

    assert_rows(
        gold.minutes.read().select(telemetry.minutes.columns), telemetry.minutes
    )
    baselines_df = component_baselines(telemetry.minutes)
    assert_rows(gold.baselines.read().select(baselines_df.columns), baselines_df)
    columns, expected = run_duckdb(duckdb_sql("gold_incremental_merge"), odd_snapshot)
    assert_rows(gold.history.read().select(columns), expected)
    gold.merge(
        {"20990101": telemetry.mapped.orderBy("event_ts", "component_key").limit(1)}
    )
    assert [
        table.written("20990101").count() for table in (gold.minutes, gold.baselines)
    ] == [1, 1]
    with pytest.raises(ValueError, match="later date"):
        gold.merge({"20250101": batches[FIRST]})
