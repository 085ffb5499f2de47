"""Tests for near-duplicate grouping (against brute force), MinHash and connected components."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random
from unittest import mock

import pyarrow as pa
import pytest

from millwright.llm import near_duplicates as grouping
from millwright.llm.components import connected_components
from millwright.llm.minhash import MinHash
from millwright.llm.queries import near_duplicates
from millwright.llm.sql import read_reference_sql
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.helpers import make_df
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    make_documents,
    random_text,
    with_clashing_columns,
    words_of,
)


def brute_force_groups(texts):
    shingles = [
        set(zip(*(words_of(text)[offset:] for offset in range(5)))) for text in texts
    ]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if group_ids[a] != group_ids[b] and 4 * overlap >= 3 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingles[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = rng.choice(["", "the", f"new{seed}"])
    return " ".join(words)


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    assert_matches_sql(
        near_duplicates(spark, str(dataset_dir)),
        read_reference_sql("near_duplicates"),
        dataset_dir,
    )


def test_groups_dense_clusters_chains_and_threshold_pairs(spark, monkeypatch):
    monkeypatch.setattr(grouping, "_TILE_SIDE", 9)
    cluster = [
        apply_random_edits(random_text(0, 100), seed, seed % 6) for seed in range(250)
    ]
    variants = [
        apply_random_edits(text, seed, 1)
        for seed, text in enumerate(cluster[5::6], 1000)
    ]
    with_footer = [
        f"{random_text(seed, 3 + seed % 25)} {random_text(1, 60)}"
        for seed in range(100, 250)
    ]
    chain = [
        " ".join(random_text(2, 500).split()[start : start + 74])
        for start in range(0, 400, 10)
    ]
    at_threshold = [
        random_text(seed, length)
        for seed in range(3, 60)
        for length in (34, 44 + seed % 2)
    ]
    texts = cluster + variants + with_footer + chain + at_threshold
    Random(0).shuffle(texts)
    result_df = grouping.group_near_duplicates(make_documents(spark, texts))
    assert_rows(result_df, brute_force_groups(texts))


def test_rows_with_same_id_are_not_paired(spark):
    text = random_text(0, 104)
    rows = [(1, text), (2, f"{text} more")] * 300
    rows += [(n, random_text(seed, 100 + n)) for n in (4, 5) for seed in range(1, 101)]
    docs = make_df(spark, "doc_id long, text string", rows)
    with mock.patch.object(
        grouping, "_links_to_centres", wraps=grouping._links_to_centres
    ) as links_spy:
        result_df = grouping.group_near_duplicates(docs)
    expected = [(1, 100, 1, True), (2, 101, 1, False)] * 300
    assert_rows(result_df, expected + [(4, 100, 4, True), (5, 101, 4, False)] * 100)
    assert grouping._links_to_centres(*links_spy.call_args.args).count() == 101


@pytest.mark.parametrize("bits", [1, 4])
def test_minhash_estimates_correct_for_random_collisions(spark, bits):
    minhash, rows = MinHash(bits=bits), []
    for seed in range(1, 101):
        texts = [
            random_text(seed, 104),
            random_text(seed, 54),
            random_text(seed + 1000, 104),
        ]
        full_sig, half_sig, unrelated_sig = (
            minhash.sketches(pa.array(texts)).field("signature").to_pylist()
        )
        rows += [
            (1.0, full_sig, full_sig),
            (0.5, full_sig, half_sig),
            (0.0, full_sig, unrelated_sig),
        ]
    assert len(full_sig) == 4 * bits
    pairs = make_df(spark, "similarity double, a array<long>, b array<long>", rows)
    estimates = pairs.selectExpr(
        "similarity", f"{minhash.estimate('a', 'b')} AS estimate"
    )
    for similarity, mean in collect_rows(
        estimates.groupBy("similarity").avg("estimate")
    ):
        assert mean == pytest.approx(similarity, abs=0.02)


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = Random(0).sample(range(200), 200)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (500, 999),
    ]
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]
    assert_rows(connected_components(make_df(spark, "a long, b long", edges)), expected)


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 100_000)
    retained_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "Two words"),
        (7, "words two"),
        (8, "É"),
    ]
    retained_rows += [(9, "é"), (None, "two words"), (-3, long_text), (20, "again")]
    duplicate_rows = [(6, "two\nWORDS "), (10, f"{long_text} more"), (20, "again")]
    docs = make_df(spark, "doc_id long, text string", retained_rows + duplicate_rows)
    deduped_df = grouping.drop_near_duplicates(
        with_clashing_columns(docs, "kept", "component_id")
    )
    assert_rows(deduped_df.select("doc_id", "text"), retained_rows)
    assert_clashing_columns_intact(deduped_df)


def test_empty_input_returns_no_groups(spark):
    assert grouping.group_near_duplicates(make_documents(spark, [])).isEmpty()
