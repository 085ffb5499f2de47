"""Queries that apply the rules, expressions and tags declared in the source contracts."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millwright.operators.expectations import rule_results
from millwright.operators.governance import profile_tagged_columns, retention_status
from millwright.operators.standardize import derived_values, to_canonical
from millwright.plans.tags import apply_tags
from millwright.queries.telemetry import Telemetry, for_each_contracted_table
from millwright.sources.lake import Lake
from millwright.sources.snapshot import Snapshot, Source


def apply_governance_tags(spark: SparkSession, folder: Source) -> DataFrame:
    """Set up the five layers and publish their schema, table and column tags."""
    return apply_tags(
        Lake.temporary(spark), Snapshot(spark, folder).contract_documents()
    )


def contract_rule_results(spark: SparkSession, folder: Source) -> DataFrame:
    """Count the raw rows and files that fail each contract rule."""
    return for_each_contracted_table(spark, folder, rule_results)


def contract_derived_columns(spark: SparkSession, folder: Source) -> DataFrame:
    """Evaluate each contract's derived column expressions on every raw row."""
    return for_each_contracted_table(spark, folder, derived_values)


def canonical_records(spark: SparkSession, folder: Source) -> DataFrame:
    """Convert the valid readings and registry rows of all feeds to the canonical schema."""
    telemetry = Telemetry(spark, folder)
    return to_canonical(telemetry.valid, telemetry.registries)


def retention_report(
    spark: SparkSession, folder: Source, as_of: date = date(2026, 4, 1)
) -> DataFrame:
    """Report which ingest dates are past their table's tagged retention period."""
    return for_each_contracted_table(
        spark, folder, partial(retention_status, as_of=as_of)
    )


def tagged_column_profile(
    spark: SparkSession, folder: Source, classification: str = "telemetry"
) -> DataFrame:
    """Profile drift and missing values per ingest date for numeric columns with the given tag."""
    profile = partial(profile_tagged_columns, tags={"classification": classification})
    return for_each_contracted_table(spark, folder, profile)
