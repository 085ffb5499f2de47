"""Cached row counts that stay valid as long as the underlying files exist."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation

from millwright.functions.sql import exprs, quote
from millwright.sources.table import Listing, Table


class RowCounts:
    """In-memory cache of row counts by feed or measurement, keyed by table and file listing.

    Spark never modifies a file or reuses its name, so any overwrite or delete changes the table's
    listing and invalidates the affected counts.
    """

    def __init__(self) -> None:
        self._by_table: dict[str, dict[Listing, Counter[str]]] = defaultdict(dict)

    def note(self, table: Table, files: Listing, counts: Mapping[str, int]) -> None:
        """Cache the row counts for a set of the table's files that has not been counted yet."""
        self._by_table[table.catalog_name][files] = Counter(counts)

    @contextmanager
    def writing(
        self, table: Table, df: DataFrame, batch_id: int, predicates: Mapping[str, str]
    ) -> Iterator[DataFrame]:
        """Yield `df` to be written once as `batch_id`, then cache the row count per predicate."""
        observation = Observation()
        old_files = table.listing(str(batch_id))
        # Spark evaluates observations in interpreted mode, where `count_if` takes 50% longer.
        aggs = (
            f"count(IF({sql}, 1, NULL)) AS {quote(label)}"
            for label, sql in predicates.items()
        )
        yield df.observe(observation, *exprs(*aggs))
        if (new_files := table.listing(str(batch_id)) - old_files) and (
            counts := observation.get
        ):
            self.note(table, new_files, counts)

    def recall(self, table: Table) -> tuple[Counter[str], Listing]:
        """Evict stale entries and return the table's total cached counts and uncounted files."""
        current_files = table.listing()
        cache = self._by_table[table.catalog_name]
        for stale_files in [files for files in cache if not files <= current_files]:
            del cache[stale_files]
        return sum(cache.values(), Counter()), current_files.difference(*cache)
