"""Exact top-k inner-product search using the no-random-access (NRA) algorithm over sorted lists.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware".
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.sql import quote
from millwright.scratch import materialize_with_totals

# Fractions of each list to scan before checking the score bounds, which tighten most near the end.
_SCAN_DEPTHS = (0.5, 0.8, 0.95, 1.0)
# Number of (query, row) pairs whose bounds are held in memory at once.
_PAIR_BATCH_SIZE = 2**19
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(
    df: DataFrame,
    scale: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return `vec_id` and `vector`, quantized to integers as floor(scale * x) for exact scoring.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    vectors = df.selectExpr(
        f"bigint({quote(id_column)}) AS vec_id",
        f"CAST({quote(vector_column)} AS array<double>) AS vector",
    )
    valid = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return valid.selectExpr(
        "vec_id", f"transform(vector, x -> floor({scale} * x)) AS vector"
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    query_block_size: int = 2048,
    candidate_block_size: int = 16384,
) -> DataFrame:
    """Return each query's top `k` matches by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs come from `quantize`; other columns are ignored. A query never matches its own id,
    and gets all candidates if there are fewer than `k`. Ties go to the smaller id. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the greatest vector. If either input is
    empty, the result is empty. Raises `ValueError` if a score could overflow.

    Both inputs are hash-partitioned by id into blocks of roughly the given sizes, so identical
    vectors do not cause skew. Each pair of blocks is searched independently and emits only its top
    matches per query.
    """
    queries, query_blocks = _assign_blocks(queries, "query_block", query_block_size)
    candidates, candidate_blocks = _assign_blocks(
        candidates, "candidate_block", candidate_block_size
    )
    tiled_queries = queries.selectExpr(
        "*", f"explode({candidate_blocks}) AS candidate_block"
    )
    tiled_candidates = candidates.selectExpr(
        "*", f"explode({query_blocks}) AS query_block"
    )
    tile_keys = ("query_block", "candidate_block")
    tiles = tiled_queries.groupBy(*tile_keys).cogroup(
        tiled_candidates.groupBy(*tile_keys)
    )
    matches = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _assign_blocks(
    vectors: DataFrame, block_column: str, block_size: int
) -> tuple[DataFrame, str]:
    """Return one row per id with its block number, and SQL for the array of all block numbers."""
    deduplicated = vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    materialized, totals = materialize_with_totals(deduplicated, vectors="count(*)")
    num_blocks = max(1, ceil(totals["vectors"] / block_size))
    assigned = materialized.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {num_blocks})) AS {block_column}"
    )
    return assigned, f"sequence(0, {num_blocks - 1})"


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _MATCHES_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    stacked = _to_matrix(
        pa.chunked_array(queries["vector"].chunks + candidates["vector"].chunks)
    )
    weights, vectors = _downcast(stacked[: len(queries)], stacked[len(queries) :])
    match_batches = []
    # Fetch k + 1 rows because one of them may be a self-match.
    for query_idx, row_idx in find_top_k_rows(
        weights, SortedLists(vectors), min(k + 1, len(candidate_ids))
    ):
        scores = np.einsum("ij,ij->i", weights[query_idx], vectors[row_idx]).astype(
            np.int64
        )
        matches = pa.table(
            [query_ids[query_idx], candidate_ids[row_idx], scores],
            schema=_MATCHES_SCHEMA,
        )
        match_batches.append(
            matches.filter(query_ids[query_idx] != candidate_ids[row_idx])
        )
    return pa.concat_tables(match_batches)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _downcast(
    weights: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both arrays to the fastest dtype that represents every score and bound exactly."""
    max_abs_score = (
        np.abs(weights, dtype=float) @ np.abs(vectors, dtype=float).max(axis=0)
    ).max()
    for dtype, limit in ((np.float32, 2**23), (np.float64, 2**52), (np.int64, 2**62)):
        if max_abs_score <= limit:
            return weights.astype(dtype), vectors.astype(dtype)
    raise ValueError("scores might not fit 64 bits; quantize with a smaller scale")


class SortedLists:
    """Per-dimension (row, value) lists, sorted by descending magnitude and read sequentially."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._rows = np.argsort(-np.abs(vectors.T), axis=1)
        self._values = np.take_along_axis(vectors.T, self._rows, axis=1)
        self.length = len(vectors)
        self.depth = 0
        self.seen = np.zeros(self._values.shape, vectors.dtype)
        self._unseen = np.ones(self._values.shape, bool)

    def read_to(self, depth: int) -> None:
        row_idx = self._rows[:, self.depth : depth]
        np.put_along_axis(
            self.seen, row_idx, self._values[:, self.depth : depth], axis=1
        )
        np.put_along_axis(self._unseen, row_idx, False, axis=1)
        self.depth = depth

    def doubt(self) -> np.ndarray:
        """Return an upper bound on each unread value's magnitude, from its list's next entry."""
        if self.depth == self.length:
            return np.zeros_like(self.seen)
        return self._unseen * np.abs(self._values[:, [self.depth]])


def find_top_k_rows(
    weights: np.ndarray, lists: SortedLists, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, row) indices for each query's top `k`; ties go to the earlier row.

    All queries share a single scan of the lists. A query is resolved once every row outside its
    top `k` has an upper bound below the k-th highest lower bound. The scan stops early when all
    queries are resolved.
    """
    pending = np.arange(len(weights))
    batch_size = max(1, _PAIR_BATCH_SIZE // lists.length)
    for fraction in _SCAN_DEPTHS:
        lists.read_to(ceil(fraction * lists.length))
        unread_bounds = lists.doubt()
        scores_exact = not unread_bounds.any()
        unresolved = []
        for batch in np.split(pending, range(batch_size, len(pending), batch_size)):
            partial_scores = weights[batch] @ lists.seen
            max_error = np.abs(weights[batch]) @ unread_bounds
            lower = partial_scores - max_error
            upper = partial_scores + max_error
            is_candidate = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
            is_resolved = (is_candidate.sum(axis=1) == k) | scores_exact
            query_idx, row_idx = np.divmod(
                np.flatnonzero(is_candidate & is_resolved[:, None]), lists.length
            )
            order = np.lexsort((row_idx, -lower[query_idx, row_idx], query_idx))
            top_idx = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            yield batch[query_idx[top_idx]], row_idx[top_idx]
            unresolved.append(batch[~is_resolved])
        pending = np.concatenate(unresolved)
        if not len(pending):
            return
