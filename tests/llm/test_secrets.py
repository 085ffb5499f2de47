"""Tests for secret detection and redaction. All credentials are synthetic test data."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

from millwright.llm.queries import secret_spans
from millwright.llm.secrets import (
    ENCODINGS,
    find_secrets,
    randomness_test,
    redact_secrets,
)
from tests.compare import assert_rows, collect_rows
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    assert_no_python_udfs,
    make_documents,
    write_table,
    with_clashing_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
FRAGMENTS = [
    *"\"' :=\n😀é",
    "token",
    "Api_Key",
    "paſſword",
    "AKIA",
    "EXAMPLE0",
    "0a" * 8,
    "short",
]


def make_fake_token(seed, encoding, length):
    return "".join(Random(f"{seed} {encoding}").choices(ENCODINGS[encoding], k=length))


def reference_secret_spans(text):
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_known_patterns_match_python_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefghij",
        f"😀 SECRET = '{'ab' * 16}' passwd=AKIA{'X' * 12}",
        "é password=12345678\n" * 20_000,
        *("".join(Random(seed).choices(FRAGMENTS, k=80)) for seed in range(400)),
    ]
    result_df = secret_spans(spark, write_table(make_documents(spark, texts), tmp_path))
    assert_no_python_udfs(result_df)
    for doc_id, *counts, digest, spans in collect_rows(result_df):
        expected = reference_secret_spans(texts[doc_id])
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert [
            s for s in spans.split(",") if s and not s.startswith("random")
        ] == expected


def test_reports_full_assignment_but_redacts_only_value(spark, tmp_path):
    docs = make_documents(spark, ['é Token = "abcdefgh" secret=short'])
    result_df = secret_spans(spark, write_table(docs, tmp_path)).select(
        "spans", "base_sha256"
    )
    assert_rows(result_df, [("assign:2:19", sha256(b"assign:2:19").hexdigest())])
    assert_rows(find_secrets(docs).selectExpr("inline(secrets)"), [("assign", 11, 19)])
    assert_rows(
        redact_secrets(docs, "#").select("text"), [('é Token = "#" secret=short',)]
    )


def test_p_values_of_random_tokens_are_calibrated(spark):
    tokens = [
        (make_fake_token(seed, encoding, length), encoding, length)
        for encoding in ENCODINGS
        for length in (24, 64)
        for seed in range(400)
    ]
    scored_df = make_df(
        spark, "token string, made string, length int", tokens
    ).selectExpr("made", "length", f"inline(array({randomness_test('token')}))")
    significance_df = scored_df.selectExpr(
        "made", "length", "int(p_value < 0.05) AS low"
    )
    assert (
        max(
            rate
            for *_, rate in collect_rows(
                significance_df.groupBy("made", "length").avg("low")
            )
        )
        < 0.08
    )
    assert scored_df.filter(
        "length = 64 AND made = encoding"
    ).count() > 0.95 * 400 * len(ENCODINGS)


def test_detects_random_tokens_and_ignores_structured_tokens(spark):
    structured_tokens = [
        "0123456789abcdef0123456789abcdef",
        "1f1f1f1f1f1f1f1f1f1f1f1f1f",
        "08192a3b4c5d6e7f1829304b5c6d7e",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "the-history-of-water-mills-since-1850",
        "docs/reference/configuration/version2",
        "convertUtf8StringToNormalisedIdentifier",
        "pneumonoultramicroscopicsilicovolcanoconiosis",
        "31415926535897932384626433832795",
        "a" * 100_000 + "1",
    ]
    random_tokens = [
        make_fake_token(seed, encoding, 44)
        for encoding in ENCODINGS
        for seed in range(50)
    ]
    result_df = find_secrets(
        make_documents(
            spark, (f"é {token}." for token in structured_tokens + random_tokens)
        )
    )
    spans = result_df.selectExpr("doc_id", "inline(secrets)").filter("kind = 'random'")
    assert spans.filter(f"doc_id < {len(structured_tokens)}").isEmpty()
    assert spans.filter("start = 2 AND end = 46").count() >= 0.98 * len(random_tokens)


def test_redaction_handles_edge_case_rows(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    hex_key = "0f" * 20
    cases = [
        *((text, text) for text in EDGE_CASE_TEXTS),
        *[(hex_key, "#")] * 2,
        (f'{bom}😀 token="x{hex_key}y" {hex_key}{bom}', f'{bom}😀 token="#" #{bom}'),
        ("é secret=12345678 " * 20_000, "é secret=# " * 20_000),
    ]
    docs = with_clashing_columns(
        make_df(spark, "text string, wanted string", cases), "secrets"
    )
    redacted_df = redact_secrets(docs, "#")
    assert redacted_df.columns == docs.columns
    assert_rows(
        redacted_df.select("text", "wanted"),
        [(expected, expected) for _, expected in cases],
    )
    assert_clashing_columns_intact(redacted_df)
    assert_clashing_columns_intact(find_secrets(docs))
    assert redact_secrets(make_documents(spark, [])).isEmpty()
