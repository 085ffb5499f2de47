"""Merge-on-read tables with one current row per key, since Parquet has no in-place updates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from millwright.functions.sql import exprs, quote
from millwright.operators.joins import broadcast_limit
from millwright.session import persisted, shared_settings
from millwright.sources.catalog import publish, publish_view
from millwright.sources.merge import Step, recover_rewrite, rewrite
from millwright.sources.table import BATCH_COLUMN, Table, with_batch_id

# Compact a partition once it has this many batches, to bound read amplification.
COMPACT_AT = 24

_BYTES_PER_HASH = 16
_IS_INCOMING = "_arrives"
_TOMBSTONE = "_withdrawn"
_IS_CURRENT = f"_age = 1 AND NOT {_TOMBSTONE}"
_VISIBLE_COLUMNS = f"* EXCEPT (_age, {_TOMBSTONE}, {BATCH_COLUMN})"

# Without this, a cached plan keeps one task per shuffle partition, however few rows it has.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def _sortable_batch_id(step: Step) -> str:
    """Zero-pad a batch number or ingest date so that it sorts correctly as a string."""
    return str(step).zfill(12)


@contextmanager
def _persisted_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `persisted`, but cache on disk only to save executor memory."""
    with shared_settings(rows.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class KeyedTable:
    """A table that appends each step's changes to `versions` and reads the latest row per key.

    Steps run in ascending order. A step that reads stored state only through `before` is safe to
    retry after a crash, since it overwrites its own batch. The key includes the partition column,
    if there is one.
    """

    name: str
    key: tuple[str, ...]
    versions: Table

    @property
    def exists(self) -> bool:
        return self.versions.stored_schema() is not None

    @property
    def _partition(self) -> tuple[str, ...]:
        return self.versions.partition_by[:-1]

    @property
    def _newest_first(self) -> str:
        return f"PARTITION BY {', '.join(self.key)} ORDER BY {BATCH_COLUMN} DESC"

    @property
    def _age(self) -> str:
        return f"row_number() OVER ({self._newest_first}) _age"

    def declare(self, df: DataFrame) -> None:
        """Create the table with the schema of `df` if it does not exist."""
        if not self.exists:
            self.versions.declare(
                with_batch_id(df.withColumn(_TOMBSTONE, lit(False)), 0).schema
            )

    def partitions_of(self, rows: DataFrame) -> list[str] | None:
        return self.versions.partitions_of(rows) if self._partition else None

    def read(self) -> DataFrame:
        return self._current(self.versions.read())

    def before(
        self,
        step: Step,
        partitions: Collection[str] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows current before `step` in `partitions`, semi-joined to `among`."""
        recover_rewrite(self.versions)
        prior_df = self.versions.read(partitions).filter(
            f"{BATCH_COLUMN} < '{_sortable_batch_id(step)}'"
        )
        return self._current(prior_df, among)

    def after(
        self, step: Step, partitions: Collection[str], among: DataFrame
    ) -> DataFrame:
        """Like `before`, but include the changes made by `step`."""
        versions_df = self.versions.read(partitions).filter(
            f"{BATCH_COLUMN} <= '{_sortable_batch_id(step)}'"
        )
        return self._current(versions_df, among)

    def around(
        self, step: Step, incoming_df: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Union `incoming_df` with the rows of its groups that were current before `step`.

        Rows of other groups may be included too. `by` is a subset of the key columns and includes
        the partition column. Each group is complete and co-located in one task. `_arrives` flags
        every row whose key appears in `incoming_df`.
        """
        prior_df = self._candidates(incoming_df.select(*by)).filter(
            f"{BATCH_COLUMN} < '{_sortable_batch_id(step)}'"
        )
        repartitioned_df = prior_df.unionByName(
            incoming_df, allowMissingColumns=True
        ).repartition(*by)
        is_incoming = f"{BATCH_COLUMN} IS NULL"
        # Use the same ordering as `_age` so that both windows share one sort.
        key_window = f"{self._newest_first} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        flagged_df = repartitioned_df.selectExpr(
            "*", f"bool_or({is_incoming}) OVER ({key_window}) AS {_IS_INCOMING}"
        )
        return self._current(flagged_df, also=is_incoming).select(
            *incoming_df.columns, _IS_INCOMING
        )

    def _candidates(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored versions that may match `keys_df`, without shuffling them.

        A few late-arriving keys can touch many large partitions, so these are filtered by key hash
        during the scan. If the hashes exceed the broadcast limit, the partitions with the most
        keys are read unfiltered.
        """
        if not self._partition:
            return self.versions.read()
        partition_col = col(self._partition[0]).cast("string")
        types = {field.name: field.dataType for field in self.versions.stored_schema()}
        key_hash = xxhash64(*(col(name).cast(types[name]) for name in keys_df.columns))
        hashed_df = keys_df.select(*self._partition, key_hash.alias("_hash"))
        if len(keys_df.columns) < len(self.key):
            hashed_df = hashed_df.distinct()
        key_counts = dict(hashed_df.groupBy(partition_col).count().collect())
        partitions = sorted(key_counts, key=key_counts.get)
        max_hashes = broadcast_limit(keys_df.sparkSession) // _BYTES_PER_HASH
        num_sparse = sum(
            total <= max_hashes for total in accumulate(map(key_counts.get, partitions))
        )
        dense_df = self.versions.read(partitions[num_sparse:])
        if not num_sparse:
            return dense_df
        sparse_hashes_df = hashed_df.filter(
            partition_col.isin(partitions[:num_sparse])
        ).select("_hash")
        sparse_df = self.versions.read(partitions[:num_sparse])
        return sparse_df.join(
            broadcast(sparse_hashes_df), key_hash == col("_hash"), "left_semi"
        ).union(dense_df)

    def written(self, step: Step) -> DataFrame:
        """Return the rows that `step` inserted or updated."""
        batch_df = self.versions.read_batch(_sortable_batch_id(step))
        return batch_df.filter(f"NOT {_TOMBSTONE}").drop(_TOMBSTONE, BATCH_COLUMN)

    def _current(
        self,
        versions_df: DataFrame,
        among: DataFrame | None = None,
        also: str = "false",
    ) -> DataFrame:
        if among is not None:
            keys_df = among.toDF(*(f"_wanted_{name}" for name in among.columns))
            join_condition = " AND ".join(
                f"{name} <=> _wanted_{name}" for name in among.columns
            )
            versions_df = versions_df.join(keys_df, expr(join_condition), "left_semi")
        ranked_df = versions_df.selectExpr("*", self._age)
        return ranked_df.filter(f"({_IS_CURRENT}) OR {also}").selectExpr(
            _VISIBLE_COLUMNS
        )

    def upsert(self, step: Step, rows: DataFrame) -> None:
        """Insert or update `rows` by key."""
        self._append(step, rows.withColumn(_TOMBSTONE, lit(False)))

    def replace(self, step: Step, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the current rows `old_df` with `new_df`, writing only changes and tombstones."""
        value_cols = ", ".join(
            quote(name) for name in new_df.columns if name not in self.key
        )
        union_df = old_df.selectExpr(
            *self.key, f"struct({value_cols}) AS old", "NULL AS new"
        ).union(new_df.selectExpr(*self.key, "NULL", f"struct({value_cols})"))
        paired_df = union_df.groupBy(*self.key).agg(
            *exprs("max(old) AS old", "max(new) AS new")
        )
        changes_df = paired_df.filter("NOT old <=> new").selectExpr(
            "*", "nvl(new, old) AS row"
        )
        self._append(
            step,
            changes_df.selectExpr(*self.key, "row.*", f"new IS NULL AS {_TOMBSTONE}"),
        )

    def fold(
        self,
        step: Step,
        incoming_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        summarize: Callable[[DataFrame], None] | None = None,
        by: Sequence[str] = (),
    ) -> None:
        """Upsert `incoming_df`, using `combine` to reduce stored and incoming rows to one per key.

        `combine` receives the columns of `incoming_df` and must return at least those. `summarize`
        receives the merged state of the groups selected by `around`, reusing the same scan.
        """
        if not self.exists:
            self.upsert(step, combine(incoming_df))
            if summarize:
                summarize(self.written(step))
            return
        recover_rewrite(self.versions)
        with persisted(combine(incoming_df)) as reduced_df:
            if summarize:
                with _persisted_on_disk(
                    self.around(step, reduced_df.select(incoming_df.columns), by)
                ) as groups_df:
                    # Summarize first: writing to a table invalidates any data cached from it.
                    summarize(combine(groups_df.drop(_IS_INCOMING)))
                    self.upsert(
                        step, combine(groups_df.filter(_IS_INCOMING).drop(_IS_INCOMING))
                    )
                return
            keys_df = reduced_df.select(*self.key)
            prior_df = self._candidates(keys_df).filter(
                f"{BATCH_COLUMN} < '{_sortable_batch_id(step)}'"
            )
            stored_df = self._current(prior_df, keys_df)
            self.upsert(
                step,
                combine(stored_df.unionByName(reduced_df).select(incoming_df.columns)),
            )

    def _append(self, step: Step, changes_df: DataFrame) -> None:
        if schema := self.versions.stored_schema():
            changes_df = changes_df.select(schema.names[:-1])
        self.versions.append(
            changes_df.hint("rebalance", *self._partition), _sortable_batch_id(step)
        )

    def compact(
        self, least_batches: int = COMPACT_AT, done_through: Step | None = None
    ) -> None:
        """Rewrite partitions with at least `least_batches` batches, keeping only current rows.

        Compacted steps cannot be retried, so compaction is skipped while any step after
        `done_through` has rows.
        """
        recover_rewrite(self.versions)
        folders = [
            [unquote(part.partition("=")[2]) for part in folder.split("/")]
            for folder in self.versions.leaf_folders()
        ]
        latest_batch = max((folder[-1] for folder in folders), default="")
        if done_through is not None and latest_batch > _sortable_batch_id(done_through):
            return
        batch_counts = Counter(tuple(folder[:-1]) for folder in folders)
        if to_compact := [
            partition
            for partition, count in batch_counts.items()
            if count >= least_batches
        ]:
            partitions = [value for (value,) in to_compact] if self._partition else None
            current_df = self._current(self.versions.read(partitions))
            current_df = current_df.withColumn(_TOMBSTONE, lit(False))
            rewrite(self.versions, with_batch_id(current_df, latest_batch), partitions)

    def publish(self, done_through: Step | None = None) -> None:
        """Compact partitions as needed and register a catalog view of the current rows."""
        self.compact(COMPACT_AT, done_through)
        publish(self.versions)
        ranked_sql = f"SELECT *, {self._age} FROM {self.versions.catalog_name}"
        publish_view(
            self.versions,
            self.name,
            f"SELECT {_VISIBLE_COLUMNS} FROM ({ranked_sql}) WHERE {_IS_CURRENT}",
        )
