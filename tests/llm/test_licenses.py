"""Tests for license detection. The misspelled notices are synthetic test data."""

from __future__ import annotations

import re
from random import Random

import pytest

from millwright.llm.licenses import NAME_NOTICES, NOTICES, NoticeSearch, find_licenses
from millwright.llm.queries import license_labels
from tests.compare import assert_rows
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    make_documents,
    write_table,
    with_clashing_columns,
)

FRAGMENTS = [
    "MIT",
    "Apache",
    "license",
    "general public",
    "under the",
    *" \n-_   é\xa0",
]


def reference_license_matches(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (start, notice.label)
        for notice in NAME_NOTICES
        for phrase in [notice.phrase.encode().split()]
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_names_match_python_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "mit license mit license, submit license, MIT licensed",
        "filler " * 100_000 + "Apache License\n" * 3000,
        *("".join(Random(seed).choices(FRAGMENTS, k=150)) for seed in range(400)),
    ]
    result_df = license_labels(
        spark, write_table(make_documents(spark, texts), tmp_path)
    )
    expected = [(n, *reference_license_matches(text)) for n, text in enumerate(texts)]
    assert_rows(result_df.drop("labels", "score"), expected)
    has_missing_labels = (
        "size(array_except(split(base_labels, ','), split(labels, ','))) > 0"
    )
    assert result_df.filter(
        f"n_base > 0 AND ({has_missing_labels} OR score != 1)"
    ).isEmpty()


@pytest.mark.parametrize(
    "notice", [n for n in NOTICES if n.max_edits and not n.name], ids=lambda n: n.phrase
)
def test_seeded_search_finds_mentions_within_max_edits(notice):
    search, rng = NoticeSearch([notice]), Random(0)
    for _ in range(40):
        chars = list(notice.phrase)
        for pos in rng.sample(range(len(chars)), notice.max_edits):
            if notice.phrase[max(pos - 1, 0) : pos + 2].isalpha():
                chars[pos] = rng.choice(["", "q", f"{chars[pos]}q"])
        mentions = search.scan(f"Before that: {''.join(chars)}; after it.")["notices"]
        assert [(label, word_index) for label, _, word_index, *_ in mentions] == [
            (notice.label, 2)
        ]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT Licence.", {"mit"}),
        ("Released under the MPL License.", set()),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}),
        ("Licenced under CC BY 4.0.", {"cc-by"}),
        ("The GNU Lesser Genral Public License", {"lgpl"}),
        ("All rigths reservd", set()),
        ("small rights reserved for the miller", set()),
    ],
)
def test_distinguishes_similar_notices(text, labels):
    assert {
        label for label, *_ in NoticeSearch(NOTICES).scan(text)["notices"]
    } == labels


def test_span_offsets_and_edge_case_rows(spark):
    text = "😀 é -- (ALL  rights\nreservd)"
    docs = make_df(
        spark, "doc_id long, text string", [(None, text), (None, text), (1, None)]
    )
    result_df = find_licenses(with_clashing_columns(docs, "notices", "n_words"))
    mention = ("proprietary", "all rights reserved", 2, 8, 27, 1)
    assert_rows(
        result_df.select("n_words", "notices"),
        [(5, [mention]), (5, [mention]), (0, [])],
    )
    assert_clashing_columns_intact(result_df)
    assert find_licenses(make_documents(spark, [])).isEmpty()
