"""Join and union helpers that tolerate data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.sql import unique_name
from millwright.scratch import materialize

MIN_SALTS = 4
MAX_SALTS = 32
_SMALL_INPUT_BYTES = 64 * 2**20
# Hash tables cannot spill to disk, so cap the build side per reducer.
MAX_HASHED_ROWS = 1_000_000
_MAX_HASH_TABLE_BYTES = 96 * 2**20
_TIME_COLUMNS = ("event_ts", "time_bucket")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _salt_count(df: DataFrame, lookup_bytes: int) -> int:
    if df.isStreaming or lookup_bytes * MAX_SALTS <= _SMALL_INPUT_BYTES:
        return MAX_SALTS
    return max(MIN_SALTS, min(MAX_SALTS, estimated_bytes(df) // lookup_bytes))


def _max_lookup_replicas(lookup: DataFrame, lookup_bytes: int) -> int:
    """Return how many replicas of `lookup` fit in the hash tables of all reducers combined."""
    num_reducers = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicas_per_reducer = min(
        MAX_HASHED_ROWS / max(lookup.count(), 1),
        _MAX_HASH_TABLE_BYTES / max(lookup_bytes, 1),
    )
    return int(num_reducers * replicas_per_reducer)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large batch or streaming `df` to a `lookup` with one or a few rows per key.

    A lookup within `spark.sql.autoBroadcastJoinThreshold` is broadcast, so `df` is not shuffled.
    Without the hint, Spark would broadcast `df` whenever its files are the smaller side.

    Spark greatly overestimates the size of aggregates, so a lookup estimated above the threshold is
    first materialized and measured. If it is still too large, salting spreads each key over up to
    `MAX_SALTS` reducers, or fewer if the replicated lookup would be larger than `df`. Salting also
    gives each side its own shuffle, which adaptive query execution needs in order to split a
    partition that is still skewed. A shuffle hash join builds on the lookup and streams `df`, so
    reducer memory does not grow with `df`. Sort-merge is used only if the build side is too large.

    The salt is a hash of the row's timestamp, which preserves predicate pushdown. Without a time
    column, the input partition ID is used instead. Neither depends on row order, so a recomputed
    task assigns every row to the same partition as before.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    threshold = broadcast_limit(lookup.sparkSession)
    lookup_bytes = estimated_bytes(lookup)
    if lookup_bytes > threshold:
        lookup = materialize(lookup)
        lookup_bytes = estimated_bytes(lookup)
    if lookup_bytes <= threshold:
        return df.join(lookup.hint("broadcast"), list(keys), how)
    num_salts = _salt_count(df, lookup_bytes)
    join_hint = None
    if (max_replicas := _max_lookup_replicas(lookup, lookup_bytes)) >= MIN_SALTS:
        num_salts = min(num_salts, max_replicas)
        join_hint = "shuffle_hash"
    salt_col = unique_name([*df.columns, *lookup.columns], "_salt")
    time_cols = [
        name for name in _TIME_COLUMNS if name in df.columns and name not in keys
    ]
    salt_source = f"xxhash64({time_cols[0]})" if time_cols else "spark_partition_id()"
    salted = df.selectExpr("*", f"int(pmod({salt_source}, {num_salts})) AS {salt_col}")
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS {salt_col}"
    )
    return salted.join(
        replicated.hint(join_hint) if join_hint else replicated, [*keys, salt_col], how
    ).drop(salt_col)
