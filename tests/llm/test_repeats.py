"""Tests for repeated-passage removal against a brute-force sliding-window reference."""

from __future__ import annotations

from hashlib import md5
from random import Random
from unittest import mock

import pytest

from millwright.llm import repeats
from millwright.llm.queries import repeated_passages
from millwright.llm.repeats import remove_repeats
from millwright.llm.sql import read_reference_sql
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    make_documents,
    random_text,
    with_clashing_columns,
    words_of,
)


def brute_force_deduplicate(texts, window):
    seen = set()
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        yield [word for pos, word in enumerate(words) if pos not in removed_positions]


def assert_matches_brute_force(spark, texts, window):
    cleaned_df = remove_repeats(make_documents(spark, texts), window, shard_bytes=2**15)
    actual = sorted(
        collect_rows(cleaned_df.selectExpr("doc_id", "text", "n_words - n_removed"))
    )
    expected = [(words, len(words)) for words in brute_force_deduplicate(texts, window)]
    assert [
        (words_of(text), n_remaining) for _, text, n_remaining in actual
    ] == expected


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    result_df = repeated_passages(spark, str(dataset_dir))
    assert_matches_sql(result_df, read_reference_sql("repeated_passages"), dataset_dir)


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(20, 2), (7, 4), (4, 12), (1, 5000)]
)
def test_handles_blocks_repeated_in_many_contexts(spark, window, vocabulary):
    texts = [random_text(seed, 3 * seed, vocabulary) for seed in range(150)]
    assert_matches_brute_force(spark, texts, window)


def test_handles_excerpts_of_varying_length_and_alignment(spark):
    rng = Random(0)
    source_words = random_text(0, 400).split()
    texts = []
    for seed in range(1, 400):
        start = rng.randrange(380)
        excerpt = source_words[
            start : start + rng.choice([12, 19, 20, 21, 29, 30, 31, 130])
        ]
        texts.append(
            " ".join(
                [
                    random_text(seed, rng.randrange(12)),
                    *excerpt,
                    random_text(-seed, seed % 3),
                ]
            )
        )
    assert_matches_brute_force(
        spark, [*texts, "spam " * 100_000, random_text(7, 60_000) * 2], 20
    )


def test_removes_maximal_spans_and_preserves_other_whitespace(spark):
    texts = ["a b c d e f", "\tx\n\nb c d e f y\n z a b c"]
    cleaned_df = remove_repeats(make_documents(spark, texts), window=3)
    expected = [(0, texts[0], 6, 0, []), (1, "\tx\n\ny\n z ", 11, 8, [(1, 6), (8, 11)])]
    assert_rows(cleaned_df, expected)


def test_rows_with_same_id_are_ordered_and_sharded_without_skew(spark):
    rows = [(seed % 3 and seed, random_text(seed, 30, 4)) for seed in range(600)]
    rows += [(0, f"\n {random_text(1000, 30, 4)}"), (0, "too short"), (0, None)] * 200
    rows.sort(key=lambda row: (row[0], md5(f"{row[0]} {row[1]}".encode()).digest()))
    docs = make_df(
        spark, "doc_id long, text string", rows + [(None, "no id")] * 600
    ).repartition(5)
    with mock.patch.object(repeats, "_deal", wraps=repeats._deal) as sharding_spy:
        cleaned_df = remove_repeats(docs, window=7).filter("doc_id IS NOT NULL")
    actual = collect_rows(
        cleaned_df.selectExpr("doc_id", "text", "n_words - n_removed")
    )
    ids, texts = zip(*rows)
    expected = [
        (n, words, len(words))
        for n, words in zip(ids, brute_force_deduplicate(texts, 7))
    ]
    assert sorted(
        (n, words_of(text), n_remaining) for n, text, n_remaining in actual
    ) == sorted(expected)
    shard_counts = repeats._deal(*sharding_spy.call_args.args).groupBy("shard").count()
    assert max(size for _, size in collect_rows(shard_counts)) < 120


def test_handles_edge_case_rows(spark):
    text = random_text(0, 25)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (None, text),
        (-5, text),
    ]
    docs = make_df(
        spark, "doc_id long, text string", [*unchanged_rows, (-5, text), (2**62, text)]
    )
    cleaned_df = remove_repeats(with_clashing_columns(docs, "N_WORDS", "removed"))
    assert_rows(
        cleaned_df.select("doc_id", "text"), [*unchanged_rows, (-5, ""), (2**62, "")]
    )
    assert_clashing_columns_intact(cleaned_df)
    assert remove_repeats(make_documents(spark, [])).isEmpty()
