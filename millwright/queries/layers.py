"""Queries that build individual bronze, silver and gold tables and reports from a snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.assets import LEVEL_COLUMNS
from millwright.functions.sql import literal
from millwright.kinds import POWER, SPEED, STANDARD_KINDS, TEMP, VIBRATION, SensorKind
from millwright.operators.anomalies import (
    DEFAULT_ADVICE,
    DEFAULT_THRESHOLDS,
    Advice,
    Limits,
    component_baselines,
    flag_anomalies,
    recommend,
    score_minutes,
    top_components,
)
from millwright.operators.conform import DESCRIPTIVE_COLUMNS, with_component_attributes
from millwright.operators.findings import summarize_period_findings
from millwright.operators.health import HEALTH_COLUMNS, latest_minutes
from millwright.operators.joins import union_all
from millwright.operators.validation import reading_checks
from millwright.plans.bronze import build_readings, build_registry
from millwright.plans.gold import store_findings, store_health
from millwright.plans.silver import build_facts, store_dimension
from millwright.queries.telemetry import SCORED_KINDS, Telemetry
from millwright.session import map_concurrently
from millwright.sources.catalog import store
from millwright.sources.lake import Lake
from millwright.sources.snapshot import Snapshot, Source
from millwright.sources.table import BATCH_COLUMN

_LINEAGE_COLUMNS = ("_ingest_date", "_source_file")


def bronze_components(spark: SparkSession, folder: Source) -> DataFrame:
    """Build the four bronze registries with parsed installation dates and asset path levels."""
    snapshot = Snapshot(spark, folder)
    lake = Lake.temporary(spark)

    def build_bronze_registry(kind: SensorKind) -> DataFrame:
        feed = kind.registry
        build_registry(lake, feed, snapshot.stream(feed))
        columns = (
            f"{literal(kind.name)} AS kind",
            *feed.column_names,
            *LEVEL_COLUMNS,
            *_LINEAGE_COLUMNS,
        )
        return lake.bronze(feed).read().selectExpr(*columns)

    return union_all(map_concurrently(spark, build_bronze_registry, STANDARD_KINDS))


def _route_readings(spark: SparkSession, folder: Source, kind: SensorKind) -> DataFrame:
    """Stream one feed into its bronze and quarantine tables and return their union."""
    lake, feed = Lake.temporary(spark), kind.readings
    build_readings(lake, feed, Snapshot(spark, folder).stream(feed))
    columns = (
        *feed.parsed_names(feed.column_names),
        *(column.name for column in feed.computed),
        *(check.flag for check in reading_checks(feed)),
        "_quarantine_reason",
    )
    return union_all(
        table.read().selectExpr(
            *columns, f"{literal(is_valid)} AS _is_valid", *_LINEAGE_COLUMNS
        )
        for table, is_valid in (
            (lake.bronze(feed), True),
            (lake.quarantine(feed), False),
        )
    )


def bronze_power_readings(spark: SparkSession, folder: Source) -> DataFrame:
    """Return valid and quarantined power readings with validation flags and reasons."""
    return _route_readings(spark, folder, POWER)


def bronze_speed_readings(spark: SparkSession, folder: Source) -> DataFrame:
    """Return valid and quarantined speed readings with validation flags and reasons."""
    return _route_readings(spark, folder, SPEED)


def bronze_temp_readings(spark: SparkSession, folder: Source) -> DataFrame:
    """Return all temperature readings with derived Celsius values, validation flags and reasons."""
    return _route_readings(spark, folder, TEMP)


def bronze_vibration_readings(spark: SparkSession, folder: Source) -> DataFrame:
    """Return valid and quarantined vibration readings with validation flags and reasons."""
    return _route_readings(spark, folder, VIBRATION)


def dim_component(spark: SparkSession, folder: Source) -> DataFrame:
    """Return one row per physical component, with a stable key and its current sensor per kind."""
    return store_dimension(Lake.temporary(spark), Telemetry(spark, folder).registry)


def fact_measurement_long(spark: SparkSession, folder: Source) -> DataFrame:
    """Unpivot the four reading streams to one row per valid, mapped reading and measurement."""
    telemetry = Telemetry(spark, folder, streaming=True)
    lake = Lake.temporary(spark)
    build_facts(lake, telemetry.readings, telemetry.registry)
    return lake.facts.read().drop("event_day", BATCH_COLUMN)


def component_health_1m(spark: SparkSession, folder: Source) -> DataFrame:
    """Aggregate speed, temperature, vibration and power to one row per component and minute."""
    telemetry = Telemetry(spark, folder)
    return store_health(Lake.temporary(spark), telemetry.mapped, telemetry.dimension)


def component_stats(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute each component's all-time mean and stddev of speed, temperature and vibration."""
    baselines = component_baselines(Telemetry(spark, folder).minutes)
    return store(Lake.temporary(spark).baselines, baselines)


def component_anomalies(
    spark: SparkSession, folder: Source, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find minutes where temperature or vibration is high relative to the component's baseline."""
    telemetry = Telemetry(spark, folder)
    minutes = telemetry.stored_minutes(*HEALTH_COLUMNS.values())
    anomalies = flag_anomalies(
        score_minutes(minutes, component_baselines(minutes)), limits
    )
    columns = dict.fromkeys(
        (*minutes.columns, *DESCRIPTIVE_COLUMNS, *anomalies.columns)
    )
    enriched = with_component_attributes(anomalies, telemetry.dimension).selectExpr(
        *columns
    )
    return store(Lake.temporary(spark).anomalies, enriched)


def _build_recommendations(
    spark: SparkSession, folder: Source, limits: Limits, advice: Sequence[Advice]
) -> DataFrame:
    anomalies = flag_anomalies(
        Telemetry(spark, folder, SCORED_KINDS).scored_minutes(), limits
    )
    return recommend(anomalies, Telemetry(spark, folder).dimension, advice)


def maintenance_recommendations(
    spark: SparkSession,
    folder: Source,
    limits: Limits = DEFAULT_THRESHOLDS,
    advice: Sequence[Advice] = DEFAULT_ADVICE,
) -> DataFrame:
    """Return the anomaly count, reasons and recommended action for each anomalous component."""
    recommendations = _build_recommendations(spark, folder, limits, advice)
    return store(Lake.temporary(spark).recommendations, recommendations)


def top_components_report(
    spark: SparkSession, folder: Source, count: int = 20
) -> DataFrame:
    """Return the components with the highest inspection priority, with reasons."""
    return top_components(
        _build_recommendations(spark, folder, DEFAULT_THRESHOLDS, DEFAULT_ADVICE), count
    )


def latest_health_report(
    spark: SparkSession, folder: Source, count: int = 50
) -> DataFrame:
    """Return the latest per-minute speed, temperature and vibration metrics in wide format."""
    telemetry = Telemetry(spark, folder)
    return latest_minutes(telemetry.minutes, telemetry.dimension, count)


def lake_findings_report(
    spark: SparkSession,
    folder: Source,
    first_day: date = date(2025, 3, 31),
    last_day: date = date(2025, 4, 6),
) -> DataFrame:
    """Summarize a period's health, anomalies, advice and inspection priority per component.

    The report reads only persisted gold tables. Given a snapshot, it builds those tables first.
    """
    telemetry = Telemetry(spark, folder)
    if not (lake := telemetry.snapshot.lake):
        lake = Lake.temporary(spark)
        dimension = store_dimension(lake, telemetry.registry)
        store_findings(lake, store_health(lake, telemetry.mapped, dimension))
    gold_dfs = (
        table.read() for table in (lake.health, lake.anomalies, lake.recommendations)
    )
    return summarize_period_findings(*gold_dfs, first_day, last_day)
