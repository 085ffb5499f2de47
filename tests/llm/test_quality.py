"""Tests for quality metrics, individual filter rules and rule evaluation order."""

from __future__ import annotations

from collections import Counter

from millwright.llm.quality import evaluate_quality, profile_rules
from millwright.llm.queries import quality_verdicts
from tests.compare import assert_rows, collect_rows
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    assert_no_python_udfs,
    make_documents,
    random_text,
    write_table,
    with_clashing_columns,
    words_of,
)

CLEAN_TEXT = (
    "The old mill by the river still grinds corn for three villages every autumn."
)


def measures(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_python_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (5, 6, 100_000)),
        "x\nx\r\n \n \nx\n<#>|x\n",
        random_text(0, 100_000),
        *(random_text(seed, seed, 3).replace(" w0 ", "\nw0 ") for seed in range(80)),
    ]
    result_df = quality_verdicts(
        spark, write_table(make_documents(spark, texts), tmp_path)
    )
    assert_rows(
        result_df.drop("kept"), [(n, *measures(text)) for n, text in enumerate(texts)]
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    assert_no_python_udfs(result_df)


def test_each_rule_rejects_matching_document(spark):
    cases = {
        None: CLEAN_TEXT,
        "too_short": "Only nine words stand in this very short text.",
        "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "symbols": CLEAN_TEXT.replace(" ", " | "),
        "repeated_lines": CLEAN_TEXT + "\nAgain" * 4,
        "shouting": CLEAN_TEXT.upper(),
        "numbers": " ".join(map(str, range(1000, 1012))),
        "teasers": CLEAN_TEXT.replace(" ", "...\n"),
        "placeholder": f"{CLEAN_TEXT} Lorem ipsum.",
    }
    result_df = evaluate_quality(make_documents(spark, cases.values()))
    expected = [(rule, text, rule is None) for rule, text in cases.items()]
    assert_rows(result_df.select("rejected_by", "text", "kept"), expected)


def test_filter_results_agree_with_held_out_labels(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    labels = spark.read.parquet(f"{dataset_dir}/labels.parquet")
    result_df = (
        quality_verdicts(spark, dataset_dir)
        .join(labels, "doc_id")
        .filter("NOT base_failed")
    )
    pass_rates = dict(
        collect_rows(
            result_df.selectExpr("quality", "int(kept)").groupBy("quality").avg("kept")
        )
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.2


def test_rules_are_ordered_by_cost_and_selectivity(spark):
    rules = {
        "slow": "sha2(repeat(text, 5000), 256) = '' OR length(text) % 2 = 0",
        "rare": "sha2(repeat(text, 5000), 256) = ''",
        "quick": "length(text) % 2 = 0",
    }
    profiles = profile_rules(
        make_documents(spark, ("x" * n for n in range(100, 300))), rules
    )
    assert [(p.name, p.selectivity) for p in profiles] == [
        ("quick", 0.5),
        ("slow", 0.5),
        ("rare", 0.5 / 200),
    ]


def test_rule_evaluation_short_circuits_on_rejected_rows(spark):
    rules = {
        "trap": "IF(text = 'x', raise_error('reached'), NULL) IS NOT NULL",
        "all": "true",
    }
    docs = make_documents(spark, ["x", *map(str, range(5000))])
    result_df = evaluate_quality(docs, rules, sample_size=500)
    assert_rows(result_df.select("rejected_by").distinct(), [("all",)])


def test_handles_edge_case_rows(spark):
    rows = [(None, CLEAN_TEXT), (1, None), (2, CLEAN_TEXT), (2, CLEAN_TEXT)]
    docs = with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows), "kept", "n_words"
    )
    result_df = evaluate_quality(docs, report=["n_words"])
    expected = [(None, 14, True), (1, 0, False), (2, 14, True), (2, 14, True)]
    assert_rows(result_df.select("doc_id", "n_words", "kept"), expected)
    assert_clashing_columns_intact(result_df)
    assert evaluate_quality(make_documents(spark, [])).isEmpty()
