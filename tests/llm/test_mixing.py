"""Tests for source mixing: target sizes and the sampling distribution."""

from __future__ import annotations

from collections import Counter

import pytest

from millwright.llm.mixing import cyclic_weights, fixed_weights, mix_sources, plan_mix
from millwright.llm.queries import MIX_OPTIONS, source_mix
from millwright.session import setting
from tests.compare import assert_rows, collect_rows
from tests.helpers import make_df
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    assert_no_python_udfs,
    with_clashing_columns,
    words_of,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        remaining = budget - sum(targets.values())
        allocations = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2.0 * sizes[name]
            del weights[name]


def test_redistributes_excess_budget_from_capped_sources(spark):
    rows = [
        (1, "w " * 10, "B"),
        (2, "w " * 60, "a"),
        (3, "w " * 30, "é"),
        (4, None, None),
    ]
    plan = plan_mix(make_df(spark, SOURCE_DOCUMENTS_SCHEMA, rows), **MIX_OPTIONS)
    expected = [("B", 10, 20.0), ("a", 60, 260 / 3), ("é", 30, 130 / 3), (None, 0, 0.0)]
    assert_rows(plan.select("source", "source_size", "target"), expected)
    assert_no_python_udfs(plan)


def test_query_matches_python_reference(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{dataset_dir}/documents.parquet").collect()
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(words_of(doc.text))
    targets = reference_targets(sizes)
    mix_df = source_mix(spark, dataset_dir)
    expected = [
        (d.doc_id, len(words_of(d.text)), sizes[d.source], targets[d.source])
        for d in docs
    ]
    assert_rows(mix_df.select("doc_id", "size", "source_size", "target"), expected)
    assert mix_df.filter(
        "abs(copies - target / source_size) >= 1 OR taken > 2 * size"
    ).isEmpty()


def test_plans_many_sources_across_partitions_with_salted_join(spark):
    rows = [(n, "w " * (1 + n % 7), f"s{n}" if n % 3 else None) for n in range(300)]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        plan = plan_mix(
            with_clashing_columns(make_df(spark, SOURCE_DOCUMENTS_SCHEMA, rows)),
            **MIX_OPTIONS,
        )
        assert_rows(
            plan.select("source", "target").distinct(), reference_targets(sizes).items()
        )
        assert_clashing_columns_intact(plan)


def test_sampling_matches_target_rates_regardless_of_partitioning(spark):
    docs = make_df(
        spark,
        SOURCE_DOCUMENTS_SCHEMA,
        [(n, "same text", "abc"[n % 3]) for n in range(9000)],
    )
    weights = fixed_weights({"a": 1.7, "b": 0.4})
    mixed_df = mix_sources(docs, weights, total=0.7)
    source_counts = dict(collect_rows(mixed_df.groupBy("source").count()))
    assert source_counts == pytest.approx({"a": 5100, "b": 1200}, abs=100)
    assert_rows(mix_sources(docs.repartition(5), weights, total=0.7), mixed_df)
    assert collect_rows(mix_sources(docs, weights, total=0.7, seed=1)) != collect_rows(
        mixed_df
    )


def test_upsampling_preserves_edge_case_rows(spark):
    rows = [
        (None, "a b", None),
        (1, None, "s"),
        (2, "w " * 200_000, "s"),
        *[(3, "x", "s")] * 2,
    ]
    docs = with_clashing_columns(
        make_df(spark, SOURCE_DOCUMENTS_SCHEMA, rows), "size", "copies", "target"
    )
    assert_rows(mix_sources(docs, cyclic_weights(1), total=2.0), docs.union(docs))


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(
        make_df(spark, SOURCE_DOCUMENTS_SCHEMA, []), **MIX_OPTIONS
    ).isEmpty()
