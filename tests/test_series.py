"""Test skew-resistant operators against plain Python, with block sizes that create many boundaries."""

from __future__ import annotations

import random
import statistics
from itertools import accumulate, groupby

import pytest

from millwright.functions.times import DAY, MINUTE
from millwright.operators.joins import lookup_join
from millwright.operators.ranking import exact_medians
from millwright.operators.series import (
    merge_intervals,
    find_constant_runs,
    with_lag_or_lead,
    with_running_aggregates,
)
from millwright.session import setting
from tests.compare import assert_rows
from tests.helpers import make_df, minute

parametrize_block_sizes = pytest.mark.parametrize(
    "block", [MINUTE, 7 * MINUTE, DAY], ids=str
)


@pytest.fixture(scope="module")
def series():
    rng = random.Random(1)
    return {
        key: [
            (minute(offset), rng.choice((1, 1, 1, 1, 2, None)))
            for offset in sorted(rng.sample(range(-150, 150), size))
        ]
        for key, size in (("dense", 200), ("sparse", 20), ("single", 1))
    }


@pytest.fixture(scope="module")
def points(spark, series):
    rows = [(key, *point) for key, key_points in series.items() for point in key_points]
    return make_df(spark, "key string, at timestamp, value bigint", rows)


@parametrize_block_sizes
def test_running_totals(points, series, block):
    expected = [
        (key, *point, total)
        for key, key_points in series.items()
        for point, total in zip(
            key_points, accumulate(value or 0 for _, value in key_points)
        )
    ]
    aggregations = {"total": ("sum", "coalesce(value, 0)")}
    assert_rows(
        with_running_aggregates(points, ["key"], "at", aggregations, block), expected
    )


@parametrize_block_sizes
@pytest.mark.parametrize("later", [False, True])
def test_lag_and_lead(points, series, block, later):
    expected = []
    for key, key_points in series.items():
        padded_values = [None, *(value for _, value in key_points), None]
        expected += [
            (key, *point, shifted)
            for point, shifted in zip(key_points, padded_values[2 * later :])
        ]
    assert_rows(
        with_lag_or_lead(points, ["key"], "at", "value", "other", later, block),
        expected,
    )


@parametrize_block_sizes
def test_find_constant_runs(points, series, block):
    expected = []
    for key, key_points in series.items():
        for value, run in groupby(key_points, lambda point: point[1]):
            times = [ts for ts, _ in run]
            if value is not None and len(times) >= 3:
                expected.append((key, times[0], times[-1], len(times), value))
    assert_rows(find_constant_runs(points, ["key"], "at", "value", 3, block), expected)


@parametrize_block_sizes
def test_merge_intervals(spark, block):
    rng = random.Random(2)
    starts = sorted(rng.choices(range(-300, 300), k=90))
    intervals = [(start, start + rng.choice((0, 0, 0, 1, 2, 25))) for start in starts]
    merged = []
    for start, end in intervals:
        if merged and start <= merged[-1][1] + 3:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end), merged[-1][2] + 1)
        else:
            merged.append((start, end, 1))
    schema = "key string, start timestamp, stop timestamp, n bigint"
    intervals_df = make_df(
        spark,
        schema,
        [("k", minute(start), minute(end), 1) for start, end in intervals],
    )
    actual_df = merge_intervals(
        intervals_df, ["key"], "start", "stop", 3 * MINUTE, {"n": "sum"}, block
    )
    assert_rows(
        actual_df, [("k", minute(start), minute(end), n) for start, end, n in merged]
    )


@pytest.mark.parametrize("accuracy", [20, 5_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(3)
    sizes = (1, 2, 5, 4000, 4001)
    groups = {size: [rng.lognormvariate(0, 3) for _ in range(size)] for size in sizes}
    groups[0] = [1.0] * 500 + [2.0] * 500
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    values_df = make_df(spark, "key int, value double", rows).repartition(5)
    medians_df = exact_medians(values_df, ["key"], "value", "median", accuracy)
    assert_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    skewed_key = "IF(id % 3 = 0, 0, nullif(id, 7)) AS key"
    skewed_df = spark.range(0, 300, numPartitions=6).selectExpr(skewed_key)
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS value")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert_rows(
            lookup_join(skewed_df, lookup_df, ["key"], how),
            skewed_df.join(lookup_df, "key", how),
        )


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    skewed_df = spark.range(0, 3200, numPartitions=32).selectExpr("id div 3200 AS key")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        joined_df = lookup_join(skewed_df, spark.range(5).toDF("key"), ["key"])
        partition_sizes = (
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 1000
