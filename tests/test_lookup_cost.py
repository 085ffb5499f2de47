"""Tests that lookup joins hold the lookup table in memory, never the probe side."""

from __future__ import annotations

from unittest import mock

import pytest

from millwright.operators.joins import lookup_join
from millwright.session import setting
from tests.compare import assert_rows


def test_probe_side_keeps_partitioning_when_estimated_smaller_than_lookup(spark):
    probe_df = spark.range(400, numPartitions=4).toDF("key")
    lookup_df = spark.range(4000, numPartitions=1).selectExpr(
        "id AS key", "-id AS value"
    )
    partition_ids_df = lookup_join(probe_df, lookup_df, ["key"]).selectExpr(
        "spark_partition_id() AS task"
    )
    assert [
        row_count for _, row_count in partition_ids_df.groupBy("task").count().collect()
    ] == [100] * 4


@pytest.mark.parametrize(
    ("room", "is_sorted"), [(1000, False), (50, False), (10, True)]
)
def test_shuffle_join_sorts_only_when_lookup_exceeds_hash_table_limit(
    spark, room, is_sorted
):
    probe_df = spark.range(3000).selectExpr("nullif(id % 70, 7) AS key")
    lookup_df = spark.range(50).selectExpr("nullif(id div 2, 3) AS key", "-id AS value")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        mock.patch("millwright.operators.joins.MAX_HASHED_ROWS", room, create=True),
    ):
        joined_df = lookup_join(probe_df, lookup_df, ["key"], "left")
        assert (
            "Sort" in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == is_sorted
        assert_rows(joined_df, probe_df.join(lookup_df, "key", "left"))
