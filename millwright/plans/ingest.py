"""Ingest landing files into raw tables, capturing all data and tolerating schema drift."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from millwright.contracts import LINEAGE, Contract
from millwright.functions.sql import literal, literals
from millwright.scratch import materialize_with_totals
from millwright.session import map_concurrently, setting
from millwright.sources.catalog import publish
from millwright.sources.lake import Lake
from millwright.sources.landing import ALL_DATES, LandingFeed, resolve_ingest_date
from millwright.sources.table import BATCH_COLUMN, Table, with_batch_id
from millwright.streaming.runner import run_available_now

HISTORY_BATCH = "history"
RELOAD_BATCH = "reload"

# Prevents small input files, such as registry updates, from each producing a small raw file.
MIN_BYTES_PER_TASK = 4 * 2**20
# Estimated cost of opening a file. Without it, one task could get any number of small files.
FILE_OPEN_COST_BYTES = 8 * 2**10

_HEADER_NAME_KEY = "header_name"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def added_columns(raw: Table, contract: Contract) -> dict[str, str]:
    """Map source header names to column names for the raw table's undeclared columns."""
    known_columns = {*contract.column_names, *LINEAGE, BATCH_COLUMN}
    return {
        field.metadata.get(_HEADER_NAME_KEY, field.name): field.name
        for field in raw.stored_schema() or ()
        if field.name not in known_columns
    }


def _unique_column_name(header_name: str, existing_names: Iterable[str]) -> str:
    """Sanitize a header name into a unique column name.

    Names are compared case-insensitively, as in Spark. Leading underscores are stripped because
    they mark lineage columns.
    """
    sanitized = (
        re.sub(r"\W", "_", header_name, flags=re.ASCII).lstrip("_")[:120] or "column"
    )
    used_names = {name.lower() for name in existing_names}
    candidates = (sanitized if n == 1 else f"{sanitized}_{n}" for n in count(1))
    return next(name for name in candidates if name.lower() not in used_names)


def _evolve_schema(
    raw: Table, contract: Contract, header_names: Iterable[str] = ()
) -> StructType:
    """Add any missing declared columns to the raw table, plus a string column per new header."""
    fields = list(raw.stored_schema() or ())
    expected = contract.raw_schema.add(BATCH_COLUMN, StringType())
    fields += [
        field
        for field in expected
        if field.name not in {known.name for known in fields}
    ]
    for name in sorted(set(header_names) - set(added_columns(raw, contract))):
        column = _unique_column_name(name, (field.name for field in fields))
        fields.append(
            StructField(column, StringType(), metadata={_HEADER_NAME_KEY: name})
        )
    schema = StructType(fields)
    raw.declare(schema)
    return schema


def breaking_files_table(raw: Table) -> Table:
    """Return the table of loaded files that lack required columns, with their `missing_columns`."""
    return raw.companion(
        "_breaking_files", "Files that lack a required column.", (BATCH_COLUMN,)
    )


def _prepare_raw_rows(
    raw: Table,
    feed: LandingFeed,
    lines: DataFrame,
    headers: DataFrame,
    batch: int | str,
) -> DataFrame:
    """Evolve the raw schema for the files in `headers`, record breaking changes, and parse rows."""
    required = literals(
        column.name for column in feed.contract.columns if column.required
    )
    missing_required = f"array_intersect(missing_columns, array({required}))"
    should_capture = feed.contract.on_unexpected_columns == "capture"
    headers, file_stats = materialize_with_totals(
        headers,
        added_names=f"flatten(collect_set(IF({literal(should_capture)}, added_columns, NULL)))",
        size=f"coalesce(sum(_source_file_size + {FILE_OPEN_COST_BYTES}), 0)",
        breaking=f"count_if(size({missing_required}) > 0)",
    )
    if file_stats["breaking"]:
        missing_by_file = headers.selectExpr(
            "_source_file", f"{missing_required} AS missing_columns"
        )
        breaking_files_table(raw).append(
            missing_by_file.filter("size(missing_columns) > 0"), batch
        )
    schema = _evolve_schema(raw, feed.contract, file_stats["added_names"])
    max_tasks = 1 + file_stats["size"] // MIN_BYTES_PER_TASK
    rows = feed.parse(lines, headers, added_columns(raw, feed.contract), max_tasks)
    return rows.to(schema).drop(BATCH_COLUMN)


def ingest_feed(raw: Table, feed: LandingFeed, ingest_date: str | None = None) -> None:
    """Append the feed's new files to the raw table, loading each exactly once.

    `ingest_date` is a single date folder, `ALL_DATES`, or empty for today.
    """

    def load_batch(lines: DataFrame, batch: int) -> None:
        headers = feed.headers(lines)
        if raw.edition:
            reloaded = (
                raw.read()
                .filter(f"{BATCH_COLUMN} = '{RELOAD_BATCH}'")
                .select("_source_file")
            )
            headers = headers.join(reloaded.distinct(), "_source_file", "left_anti")
        raw.append(_prepare_raw_rows(raw, feed, lines, headers, batch), batch)

    _evolve_schema(raw, feed.contract)
    run_available_now(feed.stream_lines(ingest_date), raw.checkpoint, load_batch)
    publish(raw)


def run_ingest(
    lake: Lake, feeds: Iterable[LandingFeed], ingest_date: str | None = None
) -> None:
    """Ingest all feeds concurrently, each with its own checkpoint, and wait for them to finish."""
    spark = lake.spark
    folder = resolve_ingest_date(ingest_date)
    # By default Spark lists each file of a batch in a separate task, which for small files
    # takes longer than loading them.
    with setting(
        spark, _LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism
    ):
        map_concurrently(
            spark,
            lambda feed: ingest_feed(lake.raw(feed.contract), feed, folder),
            feeds,
        )


def reload_date(lake: Lake, feeds: Iterable[LandingFeed], ingest_date: str) -> None:
    """Overwrite one ingest date's raw partition from the files currently in its landing folder.

    Other dates are unaffected. Later ingest runs skip the reloaded files, and downstream layers
    are rebuilt on their next run.
    """
    if not ingest_date or resolve_ingest_date(ingest_date) == ALL_DATES:
        raise ValueError("a reload needs one ingest date")

    def reload_feed(feed: LandingFeed) -> None:
        if ingest_date not in feed.folders():
            raise FileNotFoundError(
                f"no landing folder {ingest_date} to reload the rows from"
            )
        raw = lake.raw(feed.contract)
        lines = feed.read_lines(ingest_date)
        rows = _prepare_raw_rows(
            raw, feed, lines, feed.headers(lines), f"{RELOAD_BATCH}-{raw.edition}"
        )
        raw.start_edition(f"reload of {ingest_date}")
        raw.replace_partition(ingest_date, with_batch_id(rows, RELOAD_BATCH))
        publish(raw)

    map_concurrently(lake.spark, reload_feed, feeds)


def import_history(lake: Lake, contract: Contract, history: DataFrame) -> None:
    """Import raw rows that were ingested elsewhere, preserving their lineage columns."""
    raw = lake.raw(contract)
    schema = _evolve_schema(raw, contract)
    raw.append(history.to(schema).drop(BATCH_COLUMN), HISTORY_BATCH)
