"""Tests for idempotent writes, exactly-once merges and catalog registration."""

from __future__ import annotations

from unittest import mock

import pytest

from millwright.functions.sql import exprs
from millwright.scratch import scratch_folder
from millwright.session import map_concurrently
from millwright.sources.catalog import publish, store
from millwright.sources.lake import Lake
from millwright.sources.table import BATCH_COLUMN
from tests.compare import assert_rows, collect_rows
from tests.helpers import crash_after_writing, make_df

COUNTS_SCHEMA = "key int, n bigint, day string"


def add_up(rows):
    return rows.groupBy("key", "day").agg(*exprs("sum(n) AS n"))


def test_reappending_a_batch_overwrites_it(spark, lake):
    table = lake.table("raw", "counts", partition_by=("day", BATCH_COLUMN))
    for batch_id, key in ((0, 1), (1, 2), (1, 3)):
        table.append(make_df(spark, COUNTS_SCHEMA, [(key, 1, "007")]), batch_id)
    assert_rows(table.read(), [(1, 1, "007", "0"), (3, 1, "007", "1")])


def test_replace_partitions_clears_partitions_without_new_rows(spark, lake):
    table = lake.table("gold", "counts", partition_by=("day",))
    table.replace(
        make_df(spark, COUNTS_SCHEMA, [(1, 1, "a"), (2, 1, "b: 50%"), (3, 1, "c")])
    )
    table.replace_partitions(
        ["a", "b: 50%", "d"], make_df(spark, COUNTS_SCHEMA, [(9, 9, "a")])
    )
    assert_rows(table.read(), [(9, 9, "a"), (3, 1, "c")])


def test_reading_a_missing_table_raises(lake):
    with pytest.raises(FileNotFoundError, match="dim_component"):
        lake.dimension.read()


def test_replace_partitions_drops_batches_without_new_rows(spark, lake):
    table = lake.table("raw", "counts", partition_by=("day", BATCH_COLUMN))
    for batch_id in (0, 1):
        table.append(make_df(spark, COUNTS_SCHEMA, [(batch_id, 1, "a")]), batch_id)
    table.replace_partitions(
        ["a"],
        make_df(spark, f"{COUNTS_SCHEMA}, {BATCH_COLUMN} string", [(1, 1, "a", "1")]),
    )
    assert_rows(table.read(), [(1, 1, "a", "1")])


@pytest.fixture
def counts(lake):
    return lake.keyed("gold", "counts", "", ("key",), "day")


@pytest.mark.parametrize("crashing_step", [0, 1])
def test_interrupted_merge_is_applied_exactly_once(spark, counts, crashing_step):
    keys = [*range(20), None]
    increments_df = make_df(
        spark, COUNTS_SCHEMA, [(key, 1, "ab"[n % 2]) for n, key in enumerate(keys)]
    )
    for step in (0, 1):
        if step == crashing_step:
            with crash_after_writing(counts.versions, lose_rows=True):
                counts.fold(step, increments_df, add_up)
        counts.fold(step, increments_df, add_up)
    counts.fold(0, increments_df, add_up)
    assert_rows(counts.read().select("key", "n"), [(key, 2) for key in keys])


def test_merge_writes_only_updated_keys(spark, counts):
    counts.fold(
        0,
        make_df(spark, COUNTS_SCHEMA, [(1, 1, "a"), (2, 1, "b"), (3, 1, "b")]),
        add_up,
    )
    initial_files = set(counts.versions.read().inputFiles())
    counts.fold(1, make_df(spark, COUNTS_SCHEMA, [(2, 1, "b")]), add_up)
    assert initial_files < set(counts.versions.read().inputFiles())
    assert_rows(counts.written(1), [(2, 2, "b")])


def test_merge_summarizes_full_groups_but_writes_only_updated_keys(spark, counts):
    retained_rows = [(1, 1, "a"), (2, 1, "b"), (None, 1, "b")]
    counts.upsert(
        0, make_df(spark, COUNTS_SCHEMA, [*retained_rows, (3, 1, "b"), (4, 1, "b")])
    )
    counts.replace(1, counts.before(1), make_df(spark, COUNTS_SCHEMA, retained_rows))
    updates_df = make_df(
        spark, COUNTS_SCHEMA, [(None, 1, "b"), (None, 1, "b"), (3, 7, "b")]
    )
    callback_inputs = []
    for _ in range(2):
        counts.fold(
            2,
            updates_df,
            add_up,
            lambda df: callback_inputs.append(set(collect_rows(df))),
            ["day"],
        )
    assert callback_inputs == [{(2, "b", 1), (None, "b", 3), (3, "b", 7)}] * 2
    assert_rows(counts.written(2), [(None, 3, "b"), (3, 7, "b")])


@pytest.mark.parametrize("partition", ["day", ""])
def test_interrupted_compaction_preserves_current_rows(spark, lake, partition):
    table = lake.keyed("gold", "counts", "", ("key",), partition)
    table.upsert(9, make_df(spark, COUNTS_SCHEMA, [(key, 1, "a") for key in range(9)]))
    current_rows = [(0, 1, "a"), *((key, 2, "a") for key in range(2, 9))]
    table.replace(10, table.before(10), make_df(spark, COUNTS_SCHEMA, current_rows))
    assert table.versions.read().count() == 9 + 8
    with crash_after_writing(table.versions, lose_rows=True):
        table.compact(least_batches=2)
    table.fold(11, make_df(spark, COUNTS_SCHEMA, [(1, 5, "a")]), add_up)
    table.publish()
    assert table.versions.read().count() == 9
    assert_rows(
        spark.table(f"{lake.schema_name('gold')}.counts"), [*current_rows, (1, 5, "a")]
    )


def test_store_keeps_existing_rows_until_write_completes(spark, lake):
    table = lake.table("gold", "counts", partition_by=("day",))
    for version in range(3):
        df = make_df(spark, COUNTS_SCHEMA, [(key, version, "a") for key in range(9)])
        store(table, df)
        with crash_after_writing(table, lose_rows=True):
            store(table, df)
        assert_rows(table.read(), df)
        assert_rows(spark.table(table.catalog_name), df)


def test_publish_syncs_schema_and_partitions_to_catalog(spark, lake):
    table = lake.table("gold", "counts", "What's counted.", ("day",))
    table_name = f"{table.schema_name}.counts"
    versions = [
        make_df(spark, COUNTS_SCHEMA, [(1, 1, "a"), (2, 1, "b/c")]),
        make_df(
            spark, "key int, n bigint, note string, day string", [(3, 1, "x", "d")]
        ),
        make_df(spark, "key string, day string", [("k", "d")]),
    ]
    for df in versions:
        table.replace(df)
        publish(table)
        assert_rows(spark.table(table_name), df)
        assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == len(
            table.partitions()
        )
    assert spark.catalog.getTable(table_name).description == "What's counted."


def test_store_rejects_catalog_name_owned_by_another_lake(spark, lake, tmp_path):
    df = make_df(spark, COUNTS_SCHEMA, [(1, 1, "a")])
    store(lake.dimension, df)
    with pytest.raises(ValueError, match="another schema prefix"):
        store(Lake(spark, str(tmp_path), lake.schema_prefix).dimension, df)


def test_partition_value_cannot_cause_path_traversal(spark, lake):
    table = lake.table("gold", "counts", partition_by=("day",))
    df = make_df(spark, COUNTS_SCHEMA, [(1, 1, "/../..")])
    table.replace_partition("/../..", df)
    assert_rows(table.read(), df)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark)


def test_concurrent_jobs_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: results.append(1 / x), [0, 1, 2])
    assert sorted(results) == [0.5, 1]
