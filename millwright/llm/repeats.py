"""Remove passages that occur earlier in the corpus, using fixed-size blocks as anchors.

Texts are split into blocks of half a window, so the first occurrence of any window contains a full
block. Documents are partitioned into shards, with Spark shuffles between the steps:

1. Each shard emits its blocks, plus its rolling windows of the same width as probes.
2. Each hash bucket indexes the earliest block per hash and looks up the probes.
3. The passages around matched blocks are sent to the shards that matched them.
4. Each hit is extended word by word in both directions. Adjacent hits merge into maximal repeats.
5. A window near a hit may duplicate a position other than the block's earliest occurrence, so
   windows not confirmed by extension are compared with each other by 128-bit fingerprint.

A shard emits each distinct hash, request and window once, and each hit is compared with only one
reference. The work is therefore linear in the text size, even when one passage makes up a third of
it. Rows that share an id are partitioned by text, and exact duplicate rows never enter a shard.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, sha2

from millwright.functions.sql import literal, quote
from millwright.llm.arrays import (
    HASH_MULTIPLIERS,
    TokenizedTexts,
    lengths_to_offsets,
    find_in_sorted,
    to_list_array,
    concat_ranges,
    to_struct_array,
    run_start_mask,
    sorted_distinct,
    window_hashes,
)
from millwright.llm.frames import WHITESPACE_PATTERN, WORD_PATTERN
from millwright.operators.joins import lookup_join
from millwright.scratch import materialize

_SHARDS_PER_BUCKET = 4
# Blocks per shuffled reference segment. Segments include enough context to extend every block.
_SEGMENT_BLOCKS = 10
_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)

_KEYS_SCHEMA = (
    "bucket int, shard int, probes array<int>, "
    "blocks array<int>, docs array<long>, segments array<int>"
)
_REQUESTS_SCHEMA = "shard int, source int, segment int"
_PASSAGES_SCHEMA = "source int, segment int, doc long, lead int, text string"
_SPANS_SCHEMA = "shard int, doc long, start int, stop int, high long, low long"
_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: int, end: int>>"
)


def remove_repeats(
    docs: DataFrame,
    window: int = 20,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier.

    Earlier means in a document with a smaller integer id, or at a lower offset in the same one.
    Sequences are matched against the original input. Words are split on ASCII whitespace, compared
    exactly, and removed with their trailing whitespace. Replaces the text and adds `n_words`
    (before removal), `n_removed` and `removed` (maximal spans as word offsets, end exclusive).

    Null, empty and short texts are unchanged. Rows that share an id are ordered by the MD5 digest
    of "<id> <text>", and the second of two duplicate rows counts as a repeat. Rows with a null id
    cannot be ordered, so they are unchanged and never matched against. Empty input returns no rows.
    """
    added_cols = ["n_words", "n_removed", "removed"]
    input_cols = [name for name in docs.columns if name.lower() not in added_cols]
    other_cols = [
        quote(name) for name in input_cols if name.lower() != text_column.lower()
    ]
    rows = docs.selectExpr(
        f"bigint({quote(id_column)}) AS doc",
        f"make_valid_utf8(CAST({quote(text_column)} AS string)) AS text",
        f"struct({', '.join(other_cols)}) AS others",
    )
    rows = rows.withColumn(
        "others", rows.others.cast(rows.schema.toNullable()["others"].dataType)
    )
    unique_rows, duplicates = _split_exact_duplicates(rows.filter("doc IS NOT NULL"))
    skipped = _handle_skipped_rows(duplicates.union(rows.filter("doc IS NULL")), window)
    cleaned = _deduplicate_passages(unique_rows, window, shard_bytes).union(skipped)
    projection = (
        f"others.{name}" if name in other_cols else "text"
        for name in map(quote, input_cols)
    )
    return cleaned.selectExpr(*projection, *added_cols).toDF(*input_cols, *added_cols)


def _split_exact_duplicates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into one row per (id, text) and the remaining duplicates.

    Only rows that share an id are materialized.
    """
    shared_ids = materialize(
        rows.groupBy("doc").count().filter("count > 1").select("doc")
    )
    if shared_ids.isEmpty():
        return rows, rows.filter("false")
    candidates = lookup_join(rows, shared_ids, ["doc"], "left_semi")
    candidates = materialize(
        candidates.withColumn("serial", monotonically_increasing_id())
    )
    first_id = expr("min_by(serial, to_json(others)) AS serial")
    first_ids = materialize(
        candidates.groupBy("doc", sha2("text", 256)).agg(first_id).select("serial")
    )
    unique_rows, duplicates = (
        candidates.join(first_ids, "serial", how).drop("serial")
        for how in ("left_semi", "left_anti")
    )
    return (
        lookup_join(rows, shared_ids, ["doc"], "left_anti").union(unique_rows),
        duplicates,
    )


def _handle_skipped_rows(rows: DataFrame, window: int) -> DataFrame:
    """Keep null-id rows intact, and remove all words from duplicates of at least `window` words."""
    n_words = f"bigint(regexp_count(nvl(text, ''), {literal(WORD_PATTERN)})) AS n_words"
    is_repeat = f"doc IS NOT NULL AND n_words >= {window}"
    return rows.selectExpr("*", n_words).selectExpr(
        f"IF({is_repeat}, regexp_extract(text, {literal(f'^{WHITESPACE_PATTERN}')}, 0), text) AS text",
        "others",
        "n_words",
        f"IF({is_repeat}, n_words, 0) AS n_removed",
        f"IF({is_repeat}, array(struct(0 AS start, int(n_words) AS `end`)), array()) AS removed",
    )


def _deal(rows: DataFrame, shards: int) -> DataFrame:
    """Add `turn`, a sort key for rows that share an id, and `shard`, a range partition of it."""
    sort_key = "bigint(conv(left(md5(concat_ws(' ', doc, text)), 15), 16, 10)) AS turn"
    shard = f"int(turn div {16**15 // shards + 1}) AS shard"
    return rows.selectExpr("*", sort_key).selectExpr("*", shard)


def _deduplicate_passages(rows: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    total_bytes = rows.selectExpr(
        "nvl(sum(nvl(octet_length(text), 0) + 64), 0)"
    ).first()[0]
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(n_partitions, ceil(total_bytes / shard_bytes))
    anchors = _Anchors(window, buckets=max(n_partitions, shards // _SHARDS_PER_BUCKET))
    # Every step reuses this single shuffle of the texts.
    texts = _deal(rows, shards).groupBy("shard")

    keys = texts.applyInArrow(lambda shard: anchors.list_keys(shard), _KEYS_SCHEMA)
    requests = (
        keys.groupBy("bucket")
        .applyInArrow(_find_segment_requests, _REQUESTS_SCHEMA)
        .distinct()
    )
    requested_segments = (
        requests.select("source", "segment").distinct().groupBy("source")
    )
    passages = texts.cogroup(requested_segments).applyInArrow(
        lambda shard, segments: anchors.cut_passages(shard, segments), _PASSAGES_SCHEMA
    )
    shard_passages = requests.join(
        passages.hint("merge"), ["source", "segment"]
    ).groupBy("shard")
    spans = texts.cogroup(shard_passages).applyInArrow(
        lambda shard, references: anchors.extend(shard, references), _SPANS_SCHEMA
    )
    # Confirmed spans have no fingerprint; they are partitioned by shard and always pass the filter.
    rank_expr = "row_number() OVER (PARTITION BY nvl(high, shard), low ORDER BY doc, shard, start) AS nth"
    repeats = spans.selectExpr("*", rank_expr).filter("high IS NULL OR nth > 1")
    return texts.cogroup(
        repeats.select("shard", "start", "stop").groupBy("shard")
    ).applyInArrow(
        _remove_spans,
        f"{rows.drop('doc').schema.toNullable().toDDL()}, {_ADDED_COLUMNS_SCHEMA}",
    )


class _WordLayout:
    """Concatenated texts indexed by word position. The same input yields the same positions."""

    def __init__(self, rows: pa.Table) -> None:
        self.words = TokenizedTexts.split(rows["text"].fill_null("").combine_chunks())
        counts = self.words.counts
        bounds = self.words.bounds.astype(np.int32)
        self.ids = rows["doc"].to_numpy()
        self.row = np.repeat(np.arange(len(rows), dtype=np.int32), counts)
        positions = np.arange(bounds[-1], dtype=np.int32)
        # Word counts within the same text: before each position, and from it (inclusive) onward.
        self.behind = positions - bounds[self.row]
        self.ahead = bounds[1:][self.row] - positions


def _sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by([(name, "ascending") for name in ("doc", "turn", "text")])


@dataclass(frozen=True)
class _Anchors:
    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def segment(self) -> int:
        return self.block * _SEGMENT_BLOCKS

    def _keys(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return a key per position: the bucket in the high 32 bits and a hash in the low 32.

        Hash collisions do not affect correctness.
        """
        hashes = window_hashes(word_hashes, self.block)
        return (hashes % np.uint64(self.buckets << 32)).view(np.int64)

    def list_keys(self, shard: pa.Table) -> pa.Table:
        """Return a row per bucket with the shard's first block per hash and the rest as probes."""
        layout = _WordLayout(_sort_shard(shard))
        keys = self._keys(layout.words.hashes())
        is_probe = layout.ahead >= self.block
        aligned = np.flatnonzero(is_probe & (layout.behind % self.block == 0))
        blocks, first_idx = np.unique(keys[aligned], return_index=True)
        positions = aligned[first_idx].astype(np.int32)
        is_probe[positions] = False
        probes = sorted_distinct(keys[is_probe])
        buckets = sorted_distinct(np.concatenate([probes, blocks]) >> 32)
        edges = np.append(buckets, self.buckets) << 32
        bounds = np.searchsorted(blocks, edges)
        columns = {
            "bucket": buckets.astype(np.int32),
            "shard": pa.repeat(shard["shard"][0], len(buckets)),
            "probes": to_list_array(
                probes.astype(np.int32), np.searchsorted(probes, edges)
            ),
            "blocks": to_list_array(blocks.astype(np.int32), bounds),
            "docs": to_list_array(layout.ids[layout.row[positions]], bounds),
            "segments": to_list_array(
                positions - layout.behind[positions] % self.segment, bounds
            ),
        }
        return pa.table(columns)

    def cut_passages(self, shard: pa.Table, requests: pa.Table) -> pa.Table:
        """Extract each requested segment, with `lead` words of context before it and more after."""
        layout = _WordLayout(_sort_shard(shard))
        starts = requests["segment"].to_numpy()
        lead = np.minimum(layout.behind[starts], self.block - 1)
        lengths = lead + np.minimum(
            layout.ahead[starts], self.segment - self.block + self.window
        )
        words = layout.words.vocabulary.take(
            layout.words.codes[concat_ranges(starts - lead, lengths)]
        )
        columns = {
            "source": requests["source"],
            "segment": starts,
            "doc": layout.ids[layout.row[starts]],
            "lead": lead,
            "text": pc.binary_join(
                to_list_array(words, lengths_to_offsets(lengths)),
                pa.scalar(" ", words.type),
            ),
        }
        return pa.table(columns)

    def extend(self, shard: pa.Table, passages: pa.Table) -> pa.Table:
        """Return the shard's confirmed repeats, plus its unconfirmed windows with fingerprints."""
        tables = [
            rows.select(["doc", "text"]) for rows in (_sort_shard(shard), passages)
        ]
        layout = _WordLayout(pa.concat_tables(tables, promote_options="default"))
        hashes = layout.words.hashes()
        codes = layout.words.codes
        hits, anchors = self._hits(
            shard["shard"][0].as_py(), layout, self._keys(hashes), passages
        )

        max_left = np.minimum(layout.behind[hits], self.block - 1)
        left = _match_lengths(
            codes, hits - 1, anchors - 1, -1, max_left.clip(max=layout.behind[anchors])
        )
        max_right = np.minimum(layout.ahead[hits], layout.ahead[anchors]).clip(
            max=self.window
        )
        right = _match_lengths(codes, hits, anchors, 1, max_right)
        # These masks mark window start positions.
        confirmed = _coverage_mask(
            hits - left, hits + right - self.window + 1, len(codes)
        )
        near_hit = _coverage_mask(hits - max_left, hits + 1, len(codes)) & (
            layout.ahead >= self.window
        )

        unconfirmed = np.flatnonzero(near_hit & ~confirmed)
        fingerprints = np.zeros((2, len(unconfirmed)), np.uint64)
        for offset in range(self.window):
            fingerprints = (
                fingerprints * HASH_MULTIPLIERS[:2, None] + hashes[unconfirmed + offset]
            )
        order = np.lexsort(fingerprints)
        unconfirmed, (high, low) = (
            unconfirmed[order],
            fingerprints.view(np.int64)[:, order],
        )
        is_first = run_start_mask(high) | run_start_mask(low)
        confirmed[unconfirmed[~is_first]] = True

        run_start, run_stop = _find_runs(confirmed)
        starts = np.concatenate([run_start, unconfirmed[is_first]])
        stops = np.concatenate([run_stop - 1, unconfirmed[is_first]]) + self.window
        null_fingerprints = pa.nulls(len(run_start), pa.int64())
        columns = {
            "shard": pa.repeat(shard["shard"][0], len(starts)),
            "doc": layout.ids[layout.row[starts]],
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
            "high": pa.concat_arrays([null_fingerprints, pa.array(high[is_first])]),
            "low": pa.concat_arrays([null_fingerprints, pa.array(low[is_first])]),
        }
        return pa.table(columns)

    def _hits(
        self, shard: int, layout: _WordLayout, keys: np.ndarray, passages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shard positions matching an earlier block's hash, and the earliest such blocks."""
        n_local_rows = len(layout.ids) - len(passages)
        n_local_words = layout.words.bounds[n_local_rows]
        passage_idx = layout.row[n_local_words:] - n_local_rows
        offsets = (
            layout.behind[n_local_words:] - passages["lead"].to_numpy()[passage_idx]
        )
        in_bounds = (offsets < self.segment) & (
            layout.ahead[n_local_words:] >= self.block
        )
        blocks = np.flatnonzero(in_bounds & (offsets % self.block == 0))
        # For the same id, positions in lower-numbered shards sort before those in this shard.
        shift = (passages["source"].to_numpy().astype(np.int64) - shard) << 32
        source_pos = (shift + passages["segment"].to_numpy())[
            passage_idx[blocks]
        ] + offsets[blocks]
        blocks += n_local_words
        block_docs = layout.ids[layout.row[blocks]]
        order = np.lexsort((source_pos, block_docs, keys[blocks]))
        earliest = order[run_start_mask(keys[blocks[order]])]

        hits, matches = find_in_sorted(keys[blocks[earliest]], keys[:n_local_words])
        matches = earliest[matches]
        hit_docs = layout.ids[layout.row[hits]]
        is_later = np.where(
            hit_docs == block_docs[matches],
            hits > source_pos[matches],
            hit_docs > block_docs[matches],
        )
        is_later &= layout.ahead[hits] >= self.block
        return hits[is_later], blocks[matches[is_later]]


def _find_segment_requests(bucket: pa.Table) -> pa.Table:
    """Return the segments each shard needs: those with the earliest block of each of its hashes."""
    shards = bucket["shard"].to_numpy()
    probes, blocks, docs, segments = (
        pc.list_flatten(bucket[name]).to_numpy()
        for name in ("probes", "blocks", "docs", "segments")
    )
    probe_shards, block_shards = (
        np.repeat(shards, pc.list_value_length(bucket[name]))
        for name in ("probes", "blocks")
    )
    order = np.lexsort((block_shards, docs, blocks))
    is_first = run_start_mask(blocks[order])
    earliest = order[is_first]
    later = order[~is_first]
    hits, matches = find_in_sorted(
        blocks[earliest], np.concatenate([probes, blocks[later]])
    )
    columns = {
        "shard": np.concatenate([probe_shards, block_shards[later]])[hits],
        "source": block_shards[earliest[matches]],
        "segment": segments[earliest[matches]],
    }
    return pa.table(columns)


def _remove_spans(shard: pa.Table, spans: pa.Table) -> pa.Table:
    rows = _sort_shard(shard)
    bounds = TokenizedTexts.split(rows["text"].fill_null("").combine_chunks()).bounds
    removed = _coverage_mask(
        spans["start"].to_numpy(), spans["stop"].to_numpy(), bounds[-1]
    )
    counts = np.diff(lengths_to_offsets(removed)[bounds])
    texts = rows["text"].to_pylist()
    row_spans = [np.empty((2, 0), int)] * len(rows)
    for row in np.flatnonzero(counts):
        is_removed = removed[bounds[row] : bounds[row + 1]]
        words = np.array(_WORD_AND_SPACE.findall(texts[row]), object)
        indent = texts[row][: re.search(WORD_PATTERN, texts[row]).start()]
        texts[row], row_spans[row] = indent + "".join(words[~is_removed]), _find_runs(
            is_removed
        )
    start, end = np.concatenate(row_spans, axis=1).astype(np.int32)
    columns = {
        "text": pa.array(texts, rows["text"].type),
        "others": rows["others"],
        "n_words": np.diff(bounds),
        "n_removed": counts,
        "removed": to_list_array(
            to_struct_array(start=start, end=end),
            lengths_to_offsets([s.shape[1] for s in row_spans]),
        ),
    }
    return pa.table(columns)


def _match_lengths(
    codes: np.ndarray,
    pos_a: np.ndarray,
    pos_b: np.ndarray,
    direction: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words in `direction` for each position pair, up to its limit."""
    lengths = np.zeros(len(pos_a), int)
    active = np.flatnonzero(limits > 0)
    while len(active):
        shift = direction * lengths[active]
        active = active[codes[pos_a[active] + shift] == codes[pos_b[active] + shift]]
        lengths[active] += 1
        active = active[lengths[active] < limits[active]]
    return lengths


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any range [start, stop)."""
    nonempty = starts < stops
    opened, closed = (
        np.bincount(ends[nonempty], minlength=size + 1) for ends in (starts, stops)
    )
    return np.cumsum(opened - closed)[:size] > 0


def _find_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and stop indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
