"""Enforce contract schemas on landing files."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from millwright.contracts import LINEAGE, Contract, ContractError
from millwright.functions.sql import literal
from millwright.operators.joins import union_all
from millwright.operators.standardize import enforce_contract
from millwright.session import map_concurrently, persisted, run_concurrently
from millwright.sources.catalog import store
from millwright.sources.lake import Lake
from millwright.sources.landing import ALL_DATES, LandingFeed


def promote_landing(
    lake: Lake,
    feeds: Iterable[LandingFeed],
    ingest_date: str | None = ALL_DATES,
    fail_on_missing_column: bool = False,
) -> DataFrame:
    """Rebuild `<feed>_promoted` and its quarantine table, and return each input row's outcome.

    Promoted rows keep only their typed declared columns and lineage, which includes the names of
    any dropped columns. Quarantined rows keep their raw values. With `fail_on_missing_column`, a
    file that lacks a required column fails its feed before any write.
    """

    def promote_feed(feed: LandingFeed) -> DataFrame:
        with persisted(
            enforce_contract(feed.read(ingest_date), feed.contract)
        ) as checked:
            if fail_on_missing_column:
                _raise_on_missing_columns(checked)
            return _store_outcomes(lake, feed.contract, checked)

    return union_all(map_concurrently(lake.spark, promote_feed, feeds))


def _raise_on_missing_columns(checked: DataFrame) -> None:
    if row := checked.filter("outcome = 'missing_column'").first():
        raise ContractError(
            f"{row['_source_file']} lacks the columns {row['_missing_columns']}"
        )


def _store_outcomes(lake: Lake, contract: Contract, checked: DataFrame) -> DataFrame:
    name = f"{contract.name}_promoted"
    promoted_table = lake.table("bronze", name, "Rows that have the declared shape.")
    quarantine = lake.table(
        "bronze", f"{name}_quarantine", "Rows that lack a required value."
    )
    rows = checked.withColumnRenamed("_added_columns", "_dropped_columns")
    valid = rows.filter("outcome = 'promoted'").select(
        "typed.*", *LINEAGE, "_dropped_columns"
    )
    invalid = rows.filter("outcome != 'promoted'").drop("typed")
    promoted, rejected = run_concurrently(
        lake.spark,
        partial(store, promoted_table, valid),
        partial(store, quarantine, invalid),
    )
    id_columns = (f"{literal(contract.name)} AS feed", "_source_file", "uid")
    dropped_columns = "_dropped_columns AS dropped_columns"
    return rejected.selectExpr(
        *id_columns, "outcome", "failed_columns", dropped_columns
    ).union(promoted.selectExpr(*id_columns, "'promoted'", "array()", dropped_columns))
