"""Streaming deduplication of readings, regardless of how late the duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwright.contracts import Contract
from millwright.functions.sql import exprs, quote
from millwright.operators.health import with_event_day
from millwright.sources.catalog import publish
from millwright.sources.lake import Lake
from millwright.sources.table import BATCH_COLUMN, with_batch_id
from millwright.streaming.runner import run_available_now


def append_deduplicated(
    lake: Lake, contract: Contract, valid_stream: DataFrame
) -> DataFrame:
    """Append previously unseen readings from `valid_stream` and return all stored readings.

    The deduplication key is the contract's declared columns, with time compared as a parsed
    timestamp. Duplicates share an event day, so only the batch's day partitions are scanned.
    The table itself is the only deduplication state.
    """
    table = lake.table(
        "silver",
        f"{contract.name}_distinct",
        "Each reading once.",
        ("event_day", BATCH_COLUMN),
    )
    dedup_keys = [quote(name) for name in contract.parsed_names(contract.column_names)]
    readings = with_event_day(valid_stream.selectExpr(*dedup_keys), "event_ts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = table.partitions_of(batch_df) if batch_id else []
        existing = (
            table.read(days)
            .filter(f"{BATCH_COLUMN} != '{batch_id}'")
            .drop(BATCH_COLUMN)
        )
        combined = batch_df.selectExpr("*", "false AS seen").union(
            existing.selectExpr("*", "true")
        )
        deduplicated = combined.groupBy(*dedup_keys, "event_day").agg(
            *exprs("bool_or(seen) AS seen")
        )
        table.append(deduplicated.filter("NOT seen").drop("seen"), batch_id)

    table.declare(with_batch_id(readings, 0).schema)
    run_available_now(readings, table.checkpoint, process_batch)
    publish(table)
    return table.read().selectExpr(*dedup_keys)
