"""Tests for the cost of table writes and the restoration of session settings."""

from __future__ import annotations

from contextlib import ExitStack

import pyarrow.parquet as pq

from millwright.session import shared_settings
from millwright.sources.table import MAX_OPEN_FILES
from tests.compare import assert_rows


def test_partitioned_write_does_not_buffer_rows_for_sorting(spark, lake):
    table = lake.table("silver", "numbers", partition_by=("day",))
    df = spark.range(1000).selectExpr("id", "id % 5 AS day")
    jvm_context = spark.sparkContext._jsc.sc()
    stage_id = jvm_context.dagScheduler().nextStageId()
    table.replace(df)
    jvm_context.listenerBus().waitUntilEmpty()
    write_stage = jvm_context.statusStore().lastStageAttempt(stage_id)
    assert (write_stage.outputRecords(), write_stage.peakExecutionMemory()) == (1000, 0)
    assert_rows(table.read(), df)


def test_task_can_write_more_partitions_than_max_open_files(spark, lake):
    table = lake.table("silver", "numbers", partition_by=("day",))
    df = spark.range(500, numPartitions=1).selectExpr(
        "id", f"id % {MAX_OPEN_FILES + 3} AS day"
    )
    table.replace(df)
    assert_rows(table.read(), df)


def test_writes_min_max_stats_for_numbers_and_timestamps_but_not_strings(spark, lake):
    table = lake.table("silver", "numbers")
    df = spark.range(9, numPartitions=1).selectExpr(
        "id", "timestamp(id) at", "hex(id) key"
    )
    table.replace(df)
    (file_uri,) = table.read().inputFiles()
    row_group = pq.read_metadata(file_uri.removeprefix("file://")).row_group(0)
    column_stats = (row_group.column(index).statistics for index in range(3))
    assert [bool(stats and stats.has_min_max) for stats in column_stats] == [
        True,
        True,
        False,
    ]
    assert_rows(table.read().filter("key > '3'"), df.filter("id > 3"))


def test_shared_settings_are_restored_only_after_last_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(key, None)
    with ExitStack() as stack:
        with shared_settings(spark, {key: 7}):
            stack.enter_context(shared_settings(spark, {key: 7}))
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key, None) == original_value
