from __future__ import annotations

import math

from millwright.kinds import POWER, SPEED, TEMP
from millwright.operators.expectations import expectation_metrics, observe_expectations
from millwright.operators.validation import (
    check_readings,
    quarantined_rows,
    repair_readings,
    valid_rows,
)
from tests.compare import assert_rows
from tests.helpers import make_df, make_raw_rows


def checked(spark, kind, *rows):
    return check_readings(make_raw_rows(spark, kind.readings, *rows), kind.readings)


def test_range_check_includes_bounds_and_rejects_nan(spark):
    reason = ["hertz out of range (0-500)"]
    cases = [
        (0.0, []),
        (500.0, []),
        (500.01, reason),
        (math.nan, reason),
        (-math.inf, reason),
    ]
    checked_df = checked(spark, SPEED, *({"hertz": hertz} for hertz, _ in cases))
    assert_rows(checked_df.select("hertz", "_quarantine_reason"), cases)


def test_null_value_is_not_reported_as_out_of_range(spark):
    checked_df = checked(spark, SPEED, {"uid": None}).select(
        "_q_hz_rng", "_quarantine_reason"
    )
    assert_rows(checked_df, [(None, ["UID is null", "hertz not numeric"])])


def test_null_status_is_quarantined_not_dropped(spark):
    checked_df = checked(
        spark, POWER, {"status": "ON"}, {"status": "on"}, {"status": None}
    )
    assert_rows(valid_rows(checked_df).select("status"), [("ON",)])
    assert_rows(quarantined_rows(checked_df).select("status"), [("on",), (None,)])


def test_temperature_is_range_checked_before_conversion(spark):
    cases = [
        (212.0, "F", 100.0, True),
        (302.0, "F", 150.0, False),
        (300.0, "C", 300.0, True),
        (20.0, "K", None, False),
    ]
    checked_df = checked(
        spark, TEMP, *({"degrees": case[0], "unit": case[1]} for case in cases)
    )
    assert_rows(checked_df.select("degrees", "unit", "degrees_c", "_is_valid"), cases)


def test_repair_recomputes_derived_columns(spark):
    checked_df = checked(
        spark,
        TEMP,
        {"unit": " f", "_rescued_data": '{"degrees":"212,0"}'},
        {"unit": "c", "degrees": 999.0, "_rescued_data": '{"degrees":"1,0"}'},
    )
    repaired_df = repair_readings(quarantined_rows(checked_df), TEMP.readings)
    assert_rows(
        repaired_df.select("degrees_c", "_is_valid"), [(100.0, True), (999.0, False)]
    )


def test_observed_and_aggregated_expectation_metrics_match(spark):
    df = make_df(spark, "x int", [(1,), (-1,), (None,), (2,)])
    expectations = {"positive": "x > 0"}
    observed_df, get_metrics = observe_expectations(df, expectations)
    observed_df.write.format("noop").mode("overwrite").save()
    assert_rows(get_metrics(), [("positive", 4, 2, 2, 0.5)])
    assert_rows(expectation_metrics(df, expectations), get_metrics())
