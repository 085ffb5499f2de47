"""Tests for the physical plan properties that queries need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest

from millwright.kinds import SPEED
from millwright.operators.conform import from_long
from millwright.queries.index import QUERIES
from millwright.queries.sql import duckdb_sql
from millwright.queries.telemetry import Telemetry
from millwright.scratch import materialize
from millwright.session import setting
from tests.compare import assert_matches_sql
from tests.helpers import submit_selected_checks

# These queries materialize no intermediate results, so a single plan covers the whole query.
SINGLE_PLAN_QUERIES = (
    "canonical_records",
    "component_health_grains",
    "event_time_format_drift",
    "lagged_correlations",
    "latest_health_report",
    "power_uptime_daily",
    "primary_key_violations",
    "quarantine_review_sample",
    "readings_point_in_time",
    "rolling_baseline_scores",
    "sensor_installation_history",
    "stuck_sensor_runs",
)
QUERIES_WITH_LOOKUPS = (
    "component_anomalies",
    "fact_measurement_long",
    "ingest_one_day",
    "maintenance_risk_rank",
    "missing_deliveries",
    "orphan_readings",
    "readings_point_in_time",
    "robust_anomalies",
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, odd_snapshot, name):
    plan = get_executed_plan(QUERIES[name](spark, str(odd_snapshot)))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)


def test_alignment_parses_once_prunes_columns_and_shuffles_readings_once(
    spark, odd_snapshot
):
    plan = get_executed_plan(Telemetry(spark, str(odd_snapshot), [SPEED]).minutes)
    assert len(re.findall(r"try_cast\(CASE WHEN RLIKE\(event_time", plan)) == 1
    assert "struct<uid:string,sensor_id:string,event_time:string,hertz:double>" in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan)[0] == "component_key"
    assert plan.count("Exchange hashpartitioning") == 2, "the readings and the registry"


def test_measurement_filter_is_pushed_down_to_fact_scan(spark, odd_snapshot):
    facts_df = materialize(Telemetry(spark, str(odd_snapshot)).facts)
    assert "PushedFilters: [In(measurement" in get_executed_plan(from_long(facts_df))


def test_filter_is_pushed_down_through_salted_join(spark, odd_snapshot):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        mapped_df = Telemetry(spark, str(odd_snapshot), [SPEED]).mapped
        with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
            plan = get_executed_plan(mapped_df.where("_ingest_date = '20250401'"))
    assert "_salt" in plan and "EqualTo(_ingest_date,20250401)" in plan


@pytest.fixture(scope="module")
def without_broadcasts(request, spark, odd_snapshot):
    def check_query(name):
        assert_matches_sql(
            QUERIES[name](spark, str(odd_snapshot)), duckdb_sql(name), odd_snapshot
        )

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        return submit_selected_checks(request, check_query)


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_results_match_sql_with_broadcast_joins_disabled(without_broadcasts, name):
    without_broadcasts[name].result()
