"""Duplicate key reports. Uniqueness is monitored but not enforced, so no rows are removed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millwright.contracts import Contract
from millwright.functions.sql import exprs, literal, quote
from millwright.operators.joins import lookup_join


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], extra_aggs: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate keys with `row_count` and `extra_aggs`, ignoring keys that contain a null.

    Spark shuffles distinct counts by both the key and the counted value, so even a hot key is
    spread across all tasks.
    """
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    return grouped.agg(*exprs("count(*) AS row_count", *extra_aggs)).filter(
        "row_count > 1"
    )


def find_duplicate_records(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find duplicate record IDs. `versions` is 1 for exact duplicates, more if the payloads differ.

    Nearly all IDs are unique, so a first pass counts only their hashes, and full rows are compared
    only for duplicate hashes. A collision just adds a candidate that is then counted exactly.
    """
    hashed = raw.dropna(subset=list(keys)).selectExpr(
        "*", f"xxhash64({', '.join(keys)}) AS _hash"
    )
    duplicate_hashes = find_duplicate_keys(hashed, ["_hash"]).select("_hash")
    candidates = lookup_join(hashed, duplicate_hashes, ["_hash"], "left_semi")
    payload_cols = ", ".join(
        quote(name) for name in raw.columns if not name.startswith("_")
    )
    extra_aggs = (
        f"count(DISTINCT struct({payload_cols})) AS versions",
        "count(DISTINCT _source_file) AS file_count",
        "min(_ingest_date) AS first_ingest_date",
        "max(_ingest_date) AS last_ingest_date",
    )
    return find_duplicate_keys(candidates, keys, extra_aggs)


def find_duplicate_natural_keys(readings: DataFrame, contract: Contract) -> DataFrame:
    """Find duplicates of the contract's natural key, regardless of the source timestamp format."""
    extra_aggs = (
        "count(DISTINCT uid) AS distinct_uids",
        "count(DISTINCT _source_file) AS file_count",
    )
    duplicates = find_duplicate_keys(
        readings, contract.parsed_names(contract.natural_key), extra_aggs
    )
    return duplicates.selectExpr(f"{literal(contract.name)} AS feed", "*")
