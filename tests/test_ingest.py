"""Tests for landing-to-raw ingestion. All files are synthetic; some are deliberately malformed."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import datetime, timezone
from unittest import mock

import pytest

from millwright.contracts import ContractError, DeclaredColumn
from millwright.files import HadoopDirectory
from millwright.kinds import SPEED
from millwright.plans.ingest import added_columns, ingest_feed, reload_date, run_ingest
from millwright.plans.promotion import promote_landing
from millwright.scratch import materialize
from millwright.session import setting
from millwright.sources.archive import record_archived_times, restore_landing
from millwright.sources.landing import ALL_DATES, LandingFeed, landing_feeds
from millwright.sources.table import Table
from tests.compare import assert_rows
from tests.helpers import crash_after_writing, make_df, minute, write_files

CONTRACT = SPEED.readings
HEADER = "uid,sensor_id,event_time,hertz\n"
ARCHIVE_SCHEMA = "file_path string, modified_at timestamp, file_text string"


@pytest.fixture
def feed(spark, tmp_path):
    return LandingFeed(spark, str(tmp_path), CONTRACT)


def test_each_file_is_loaded_exactly_once_across_runs_and_crashes(lake, feed, tmp_path):
    raw_table = lake.raw(CONTRACT)
    write_files(tmp_path, {"20250101/speed_readings.csv": HEADER + "a,s,t,1"})
    ingest_feed(raw_table, feed, "20250101")
    write_files(
        tmp_path,
        {
            "20250102/speed_readings.csv": "firmware,hertz,uid\n2.10,abc,b",
            "20250101/speed_readings_again.csv": HEADER + "a,s,t,1",
        },
    )
    os.utime(tmp_path / "20250101/speed_readings_again.csv", (0, 0))
    with crash_after_writing(raw_table):
        ingest_feed(raw_table, feed, "20250102")
    for ingest_date in (ALL_DATES, "20250102", "20250103"):
        ingest_feed(raw_table, feed, ingest_date)
    first_day_row = ("a", 1.0, None, None, "20250101")
    expected = [
        first_day_row,
        first_day_row,
        ("b", None, "2.10", '{"hertz":"abc"}', "20250102"),
    ]
    columns = ["uid", "hertz", "firmware", "_rescued_data", "_ingest_date"]
    for df in (
        raw_table.read(),
        lake.spark.table(f"{raw_table.schema_name}.{raw_table.name}"),
    ):
        assert_rows(df.select(columns), expected)


def test_empty_ingest_date_defaults_to_today(lake, feed, tmp_path):
    today = datetime.now(timezone.utc).strftime("%Y%m%d")
    for day in (today, "20200101"):
        write_files(tmp_path, {f"{day}/speed_readings.csv": HEADER + "a"})
    run_ingest(lake, [feed], "")
    assert lake.raw(CONTRACT).partitions() == [today]
    with pytest.raises(ValueError, match="yyyyMMdd"):
        run_ingest(lake, [feed], "2020-01-01")


def test_empty_and_header_only_files_add_no_rows(lake, feed, tmp_path):
    for name, text in (("empty", ""), ("header", HEADER)):
        write_files(tmp_path, {f"20250101/speed_readings_{name}.csv": text})
        ingest_feed(lake.raw(CONTRACT), feed, ALL_DATES)
    assert lake.raw(CONTRACT).read().isEmpty()


def test_large_file_is_split_and_only_its_header_is_dropped(
    spark, lake, feed, tmp_path
):
    lines = [
        f"{number},{number}" if number % 100 else "hertz,uid"
        for number in range(1, 2000)
    ]
    text = "\n" * 3000 + "hertz,uid\n" + "\n".join(lines)
    write_files(tmp_path, {"20250101/speed_readings.csv": text})
    with setting(spark, "spark.sql.files.maxPartitionBytes", 1000):
        assert feed.read_lines(ALL_DATES).rdd.getNumPartitions() > 10
        ingest_feed(lake.raw(CONTRACT), feed, ALL_DATES)
        for df in (feed.read(ALL_DATES), lake.raw(CONTRACT).read()):
            assert_rows(df.select("uid"), [(line.split(",")[1],) for line in lines])


def test_headers_match_when_split_size_changes_between_passes(spark, feed, tmp_path):
    write_files(
        tmp_path,
        {f"20250101/speed_readings_{n}.csv": HEADER + "a\nb" for n in range(8)},
    )
    lines_df = feed.read_lines(ALL_DATES)
    headers_df = materialize(feed.headers(lines_df))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 20):
        assert_rows(
            feed.parse(lines_df, headers_df).select("uid"), [("a",), ("b",)] * 8
        )


def test_each_file_matches_one_feed_and_subdirectories_are_ignored(spark, tmp_path):
    paths = (
        "speed_readings[1].csv",
        "speed_readings_fast.csv",
        "old/speed_readings.csv",
    )
    landing_dir = write_files(
        tmp_path, {f"20250101/{path}": HEADER + "a" for path in paths}
    )
    feed_names = ("speed_readings", "speed_readings_fast")
    contracts = {name: replace(CONTRACT, name=name) for name in feed_names}
    for feed, path in zip(landing_feeds(spark, landing_dir, contracts).values(), paths):
        assert_rows(
            feed.read(ALL_DATES).select("_source_file"), [(f"20250101/{path}",)]
        )


def test_applies_contract_csv_options(spark, tmp_path):
    contract = replace(CONTRACT, has_header=False, delimiter=";", encoding="iso-8859-1")
    content = "é;s;t;1,5\r\nb;s;t;2;ü".encode("iso-8859-1")
    landing_dir = write_files(tmp_path, {"20250101/speed_readings.csv": content})
    df = LandingFeed(spark, landing_dir, contract).read(ALL_DATES)
    expected = [("é", None, '{"hertz":"1,5"}'), ("b", 2.0, '{"_c4":"ü"}')]
    assert_rows(df.select("uid", "hertz", "_rescued_data"), expected)


def test_invalid_bytes_and_malformed_quotes_do_not_fail_ingestion(lake, feed, tmp_path):
    content = b'uid,\xff\xfe,hertz\r\n"open,x,\xc3\r\n"a"b,\x00,1\n'
    write_files(tmp_path, {"20250101/speed_readings.csv": content})
    ingest_feed(lake.raw(CONTRACT), feed, ALL_DATES)
    df = lake.raw(CONTRACT).read().select("uid", "hertz", "_rescued_data")
    assert_rows(df, [('"open', None, '{"hertz":"�"}'), ('"a"b', 1.0, None)])


def test_column_added_by_schema_evolution_can_be_declared_later(
    spark, lake, feed, tmp_path
):
    raw_table = lake.raw(CONTRACT)
    write_files(tmp_path, {"20250101/speed_readings.csv": "uid,battery,UID\na,80,x"})
    ingest_feed(raw_table, feed, ALL_DATES)
    assert added_columns(raw_table, CONTRACT) == {"UID": "UID_2", "battery": "battery"}
    extended_contract = replace(
        CONTRACT, columns=(*CONTRACT.columns, DeclaredColumn("battery", "double"))
    )
    landing_dir = write_files(
        tmp_path, {"20250102/speed_readings.csv": "uid,battery\nb,75"}
    )
    ingest_feed(
        raw_table, LandingFeed(spark, landing_dir, extended_contract), ALL_DATES
    )
    assert_rows(
        raw_table.read().selectExpr("uid", "double(battery)"),
        [("a", 80.0), ("b", 75.0)],
    )


def test_rescue_mode_stores_unexpected_columns_in_rescued_data(spark, lake, tmp_path):
    contract = replace(CONTRACT, on_unexpected_columns="rescue")
    raw_table = lake.raw(CONTRACT)
    text = "uid,battery,battery,_c4\na,80,81,x,y\nb"
    landing_dir = write_files(tmp_path, {"20250101/speed_readings.csv": text})
    ingest_feed(raw_table, LandingFeed(spark, landing_dir, contract), ALL_DATES)
    assert not added_columns(raw_table, contract)
    expected = [("a", '{"battery":"80","_c3":"x","_c4":"y"}'), ("b", None)]
    assert_rows(raw_table.read().select("uid", "_rescued_data"), expected)


def test_reload_date_is_idempotent_and_overwrites_only_its_partition(
    lake, feed, tmp_path
):
    raw_table = lake.raw(CONTRACT)
    for path in ("20250101/speed_readings.csv", "20250102/speed_readings_1.csv"):
        write_files(tmp_path, {path: HEADER + "first"})
    ingest_feed(raw_table, feed, ALL_DATES)
    write_files(tmp_path, {"20250102/speed_readings_2.csv": HEADER + "second"})
    ingest_feed(raw_table, feed, ALL_DATES)
    other_partition_files = raw_table.read(["20250101"]).inputFiles()

    write_files(tmp_path, {"20250102/speed_readings_1.csv": HEADER + "corrected"})
    write_files(tmp_path, {"20250102/speed_readings_3.csv": HEADER + "never seen"})
    for _ in range(2):
        reload_date(lake, [feed], "20250102")
    write_files(tmp_path, {"20250102/speed_readings_4.csv": HEADER + "afterwards"})
    ingest_feed(raw_table, feed, ALL_DATES)

    expected = ("corrected", "second", "never seen", "afterwards")
    assert_rows(
        raw_table.read(["20250102"]).select("uid"), [(uid,) for uid in expected]
    )
    assert raw_table.read(["20250101"]).inputFiles() == other_partition_files
    with pytest.raises(FileNotFoundError):
        reload_date(lake, [feed], "20250103")


def test_promotion_fails_on_missing_column_when_configured(lake, feed, tmp_path):
    text = "uid,sensor_id,event_time\na,s,2025-01-01"
    write_files(tmp_path, {"20250101/speed_readings.csv": text})
    with pytest.raises(ContractError, match="hertz"):
        promote_landing(lake, [feed], fail_on_missing_column=True)


def test_archive_restore_rejects_path_traversal(spark, tmp_path):
    archive_df = make_df(spark, ARCHIVE_SCHEMA, [("../x.csv", minute(0), "")])
    with pytest.raises(Exception, match="leaves the landing area"):
        restore_landing(archive_df, str(tmp_path / "landing"))


def test_colon_in_file_name_does_not_fail_ingestion(lake, feed, tmp_path):
    paths = ["20250101/speed_readings_10:30.csv", "20250101/speed_readings.csv"]
    write_files(tmp_path, dict.fromkeys(paths, HEADER + "a"))
    ingest_feed(lake.raw(CONTRACT), feed, ALL_DATES)
    for df in (feed.read(ALL_DATES), lake.raw(CONTRACT).read()):
        assert_rows(df.select("_source_file"), zip(paths))


def test_headers_are_found_without_sorting_lines(spark, feed, tmp_path):
    write_files(tmp_path, {"20250101/speed_readings.csv": HEADER + "a"})
    plan = feed.headers(feed.read_lines(ALL_DATES))._jdf.queryExecution().executedPlan()
    assert "Sort" not in plan.toString()


def test_archived_modification_times_are_preserved_on_viewfs(spark, lake, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.archive.link./store", tmp_path.as_uri())
    landing_dir = "viewfs://archive/store/landing"
    path = "20250101/speed_readings.csv"
    feed = LandingFeed(spark, landing_dir, CONTRACT)
    restore_landing(
        make_df(spark, ARCHIVE_SCHEMA, [(path, minute(5), HEADER + "a")]), landing_dir
    )
    assert_rows(feed.read(ALL_DATES).select("_source_file_mod_time"), [(minute(5),)])

    record_archived_times(
        make_df(spark, ARCHIVE_SCHEMA, [(path, minute(3))]),
        HadoopDirectory(spark, landing_dir),
    )
    ingest_feed(lake.raw(CONTRACT), feed, ALL_DATES)
    assert_rows(
        lake.raw(CONTRACT).read().select("_source_file_mod_time"), [(minute(3),)]
    )


def inspect_appended_batch(lake, feed, inspect_fn):
    """Ingest `feed` and return `inspect_fn(df)` for the single appended batch."""
    results, original_append = [], Table.append

    def spy_append(table, df, batch):
        results.append(inspect_fn(df))
        original_append(table, df, batch)

    with mock.patch.object(Table, "append", spy_append):
        run_ingest(lake, [feed], ALL_DATES)
    (result,) = results
    return result


def test_headers_are_joined_once_per_task_after_coalesce(lake, feed, tmp_path):
    write_files(
        tmp_path,
        {f"20250101/speed_readings_{n}.csv": f"{HEADER}{n}" for n in range(40)},
    )
    plan = inspect_appended_batch(
        lake, feed, lambda df: df._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.index("Join") < plan.index("Coalesce")
    assert_rows(lake.raw(CONTRACT).read().select("uid"), [(str(n),) for n in range(40)])


def test_many_small_files_are_distributed_across_partitions(lake, feed, tmp_path):
    write_files(
        tmp_path,
        {f"20250101/speed_readings_{n}.csv": f"{HEADER}{n}" for n in range(600)},
    )
    assert inspect_appended_batch(lake, feed, lambda df: df.rdd.getNumPartitions()) == 2
    assert_rows(
        lake.raw(CONTRACT).read().select("uid"), [(str(n),) for n in range(600)]
    )
