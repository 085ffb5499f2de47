"""Tests against hand-computed results, covering tie-breaking and boundary conditions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from millwright.contracts import DeclaredColumn, DerivedColumn, Rule
from millwright.functions.assets import hierarchy_levels
from millwright.functions.delimited import parse_rescued_data
from millwright.kinds import SPEED, TEMP, SensorKind
from millwright.operators.anomalies import top_components
from millwright.operators.baselines import clipped_baselines, rolling_scores
from millwright.operators.correlation import lagged_correlation
from millwright.operators.deliveries import ingest_freshness, missed_deliveries
from millwright.operators.fleet import rank_by_risk
from millwright.operators.health import latest_minutes
from millwright.operators.installations import installation_intervals
from millwright.operators.keys import find_duplicate_natural_keys
from millwright.operators.power import daily_uptime, forward_fill_power
from millwright.operators.sensors import find_reporting_gaps
from millwright.operators.standardize import standardize_registry, to_canonical
from millwright.operators.thresholds import calibrate_limits
from millwright.operators.validation import check_readings
from millwright.operators.work_orders import compute_work_order_effects
from millwright.queries.quality import primary_key_violations
from tests.compare import assert_rows
from tests.helpers import make_df, minute, make_raw_rows

SERIES_SCHEMA = "component_key string, signal_name string, time_bucket timestamp, minute_value double"
MINUTES_SCHEMA = "component_key string, time_bucket timestamp"


def april_date(day):
    return date(2025, 4, day)


def create_components_df(spark, *rows):
    schema = "component_key string, path string, anomaly_count long"
    return make_df(spark, schema, rows).selectExpr("*", *hierarchy_levels("path"))


def test_power_is_only_forward_filled_within_each_component(spark):
    expected = [
        ("a", minute(0), None, None, None),
        ("a", minute(1), 0.5, 0.5, 0),
        ("a", minute(5000), None, 0.5, 4999),
        ("a", minute(5001), 0.0, 0.0, 0),
        ("b", minute(5002), None, None, None),
    ]
    health_df = make_df(spark, f"{MINUTES_SCHEMA}, power_on_ratio double", expected)
    assert_rows(forward_fill_power(health_df), expected)


def test_rolling_baseline_lookback_is_exactly_one_day(spark):
    expected = [
        ("a", "s", minute(0), 1.0, 0, None, None, None),
        ("a", "s", minute(1), 3.0, 1, 1.0, 0.0, None),
        ("a", "s", minute(1440), 7.0, 2, 2.0, 1.0, 5.0),
        ("a", "s", minute(1441), 4.0, 2, 5.0, 2.0, -0.5),
    ]
    assert_rows(rolling_scores(make_df(spark, SERIES_SCHEMA, expected)), expected)


def test_risk_ranks_are_dense_and_distinguish_null_from_empty_levels(spark):
    expected = [
        ("a", "e/s/x/m/1", 4, 1, 1, 0.4),
        ("b", "e/s/y/m/1", 4, 1, 1, 0.4),
        ("c", "e/s/x/m/2", 2, 2, 2, 0.2),
        ("d", "e", 1, 1, 1, 1.0),
        ("e", "e/", 9, 1, 1, 1.0),
    ]
    assert_rows(rank_by_risk(create_components_df(spark, *expected)), expected)


def test_top_components_breaks_ties_by_ascending_key(spark):
    components_df = create_components_df(
        spark, ("c", "e/s/a/m/x", 5), ("b", "e/t/a/m/x", 5), ("z", "e", 6)
    )
    assert_rows(
        top_components(components_df, 2),
        [(1, "z", 6, None, None), (2, "b", 5, "m", "x")],
    )


def test_latest_minutes_includes_rows_with_null_measures(spark):
    schema = f"{MINUTES_SCHEMA}, avg_speed_hz double, avg_temp_c double, avg_vibration_velocity double"
    health_df = make_df(
        spark, schema, [("b", minute(9)), ("b", minute(8), 1.0), ("a", minute(8), 2.0)]
    )
    dimension_df = create_components_df(spark, ("a", "e/s/a/m/x", 0), ("b", "e", 0))
    expected = [
        (1, "b", minute(9), None, None, None, None, None),
        (2, "a", minute(8), "m", "x", 2.0, None, None),
    ]
    assert_rows(latest_minutes(health_df, dimension_df, 2), expected)


def test_reports_duplicates_of_declared_primary_key(spark, tmp_path):
    later_delivery = {"_ingest_date": "20250403", "_source_file": "other"}
    rows = [
        {"hertz": float("nan")},
        {"hertz": float("nan"), **later_delivery},
        {"hertz": 1.0},
    ]
    rows += [{"uid": "U", "sensor_id": "t"}, *[{"uid": None, "sensor_id": None}] * 2]
    make_raw_rows(spark, SPEED.readings, *rows).write.parquet(
        f"{tmp_path}/speed_readings.parquet"
    )
    for key, value in (("uid", "u"), ("sensor_id", "s")):
        feed = replace(SPEED.readings, primary_key=(key,))
        expected = [("speed_readings", value, 3, 2, 2, "20250402", "20250403")]
        assert_rows(primary_key_violations(spark, str(tmp_path), [feed]), expected)


def test_natural_keys_compare_parsed_timestamps(spark):
    times = (
        "03/04/2025 10:00",
        "2025-04-03T12:00:00+02:00",
        "2025-04-03 10:00:01",
        "x",
        "x",
    )
    rows = [
        *({"event_time": time} for time in times),
        {"event_time": times[0], "uid": None},
    ]
    checked_df = check_readings(
        make_raw_rows(spark, SPEED.readings, *rows), SPEED.readings
    )
    expected = [("speed_readings", "s", minute(2 * 1440 + 600), 3, 1, 1)]
    assert_rows(find_duplicate_natural_keys(checked_df, SPEED.readings), expected)


def test_missed_day_is_still_reported_after_later_delivery(spark):
    rows = [
        ("f", "gw1", "20250401"),
        ("f", "gw1", "20250403"),
        ("f", "nameless", "20250404"),
    ]
    readings_df = make_df(
        spark, "feed string, _source_file string, _ingest_date string", rows
    )
    expected = [
        ("f", "gw1", april_date(2), True, april_date(3)),
        ("f", "unknown", april_date(1), False, None),
        ("f", "unknown", april_date(2), True, None),
        ("f", "unknown", april_date(3), False, None),
    ]
    assert_rows(missed_deliveries(readings_df, april_date(1), april_date(3)), expected)


def test_canonical_records_preserve_units_and_include_declared_measures(spark):
    battery_column = DeclaredColumn("battery", "double", tags={"role": "measure"})
    feed = replace(TEMP.readings, columns=(*TEMP.readings.columns, battery_column))
    kind = SensorKind.from_contracts(
        "temp", {feed.name: feed, TEMP.registry.name: TEMP.registry}
    )
    readings_df = make_raw_rows(
        spark, feed, {"degrees": 212.0, "unit": "F", "battery": 80.0}
    )
    registry_df = make_raw_rows(
        spark, TEMP.registry, {"installation_date": "02/04/2025"}
    )
    canonical_df = to_canonical(
        {kind: check_readings(readings_df, feed)},
        {kind: standardize_registry(registry_df, TEMP.registry)},
    )
    measurements = (None, None, None, None, 212.0, "F", None, 80.0)
    expected = [
        ("temp_readings", "u", "s", minute(0), measurements, None, None, None),
        ("temp_components", "u", "s", None, None, None, april_date(2), None),
    ]
    assert_rows(canonical_df, expected)


def test_power_state_duration_is_capped_at_one_hour_and_split_at_midnight(spark):
    rows = [("a", minute(-10), "ON"), ("a", minute(70), "ON"), ("a", minute(70), "OFF")]
    mapped_df = make_df(
        spark, "component_key string, event_ts timestamp, power_state string", rows
    )
    expected = [
        ("a", date(2025, 3, 31), 600.0, 0.0, 1.0),
        ("a", april_date(1), 3000.0, 3600.0, 5 / 11),
    ]
    assert_rows(daily_uptime(mapped_df), expected)


def test_clipping_keeps_value_at_exactly_three_standard_deviations(spark):
    values = {"at": [10.0] + [0.0] * 9, "beyond": [1000.0, 10.0] + [0.0] * 10}
    rows = [
        (key, "s", minute(n), v) for key in values for n, v in enumerate(values[key])
    ]
    expected = [("at", "s", 10, 10, 0, 1.0, 3.0), ("beyond", "s", 12, 10, 2, 0.0, 0.0)]
    assert_rows(clipped_baselines(make_df(spark, SERIES_SCHEMA, rows)), expected)


def test_correlation_lags_use_elapsed_minutes_across_midnight(spark):
    rows = [(-2, 1.0, None), (-1, 2.0, None), (8, None, 7.0), (9, None, 5.0)]
    schema = f"{MINUTES_SCHEMA}, avg_vibration_velocity double, avg_temp_c double"
    health_df = make_df(
        spark, schema, [("a", minute(offset), *values) for offset, *values in rows]
    )
    assert_rows(lagged_correlation(health_df), [("a", 9, 1, None), ("a", 10, 2, -1.0)])


def test_reporting_gap_must_exceed_one_day(spark):
    rows = [
        (0, True),
        (1440, True),
        (1440, False),
        *[(2000, False)] * 2,
        (2880.5, True),
    ]
    schema = "feed string, sensor_id string, event_ts timestamp, _is_valid boolean"
    checked_df = make_df(
        spark,
        schema,
        [("f", "s", minute(offset), is_valid) for offset, is_valid in rows],
    )
    assert_rows(
        find_reporting_gaps(checked_df),
        [("f", "s", minute(1440), minute(2880.5), 1440.5, 2)],
    )


def test_calibration_breaks_ties_by_higher_limit(spark):
    schema = f"{MINUTES_SCHEMA}, z_temp double, z_vibration_velocity double"
    scored_df = make_df(
        spark, schema, [("a", minute(0), 2.0, None), ("b", minute(0), None, 1.0)]
    )
    breakdown_rows = [("a", minute(3 * 1440 - 1)), ("b", minute(3 * 1440))]
    breakdowns_df = make_df(
        spark, "component_key string, opened_at timestamp", breakdown_rows
    )
    expected = [
        (1.0, 1.0, 1, 0, 0, 1.0, False),
        (1.0, 2.0, 1, 0, 0, 1.0, True),
        (2.0, 1.0, 0, 0, 1, 0.0, False),
        (2.0, 2.0, 0, 0, 1, 0.0, False),
    ]
    assert_rows(calibrate_limits(scored_df, breakdowns_df, [1.0, 2.0]), expected)


def test_sensor_replacement_is_detected_up_to_and_including_move_date(spark):
    rows = [("s", "p", 1), ("s", "a", 1), ("s", "p", 2), ("s", "q", 5)]
    rows += [("t", "p", 5), ("u", "q", 5)]
    schema = "kind string, sensor_id string, path string, installation_date date"
    registry_df = make_df(
        spark,
        schema,
        [("k", sensor, path, april_date(day)) for sensor, path, day in rows],
    )
    expected = [
        ("k", "s", april_date(1), april_date(5), "p", april_date(5)),
        ("k", "s", april_date(5), None, "q", None),
        ("k", "t", april_date(5), None, "p", None),
        ("k", "u", april_date(5), None, "q", None),
    ]
    assert_rows(installation_intervals(registry_df), expected)


def test_work_order_windows_are_start_inclusive_and_end_exclusive(spark):
    rows = [
        (-2881, 99.0),
        (-2880, 50.0),
        (0, 99.0),
        (60, 30.0),
        (2939, 40.0),
        (2940, 99.0),
    ]
    scored_df = make_df(
        spark,
        "time_bucket timestamp, avg_temp_c double",
        [(minute(offset), v) for offset, v in rows],
    ).selectExpr(
        "*",
        "sha2('p', 256) AS component_key",
        "avg_temp_c / 10 AS z_temp",
        *(f"double(NULL) AS {prefix}_vibration_velocity" for prefix in ("avg", "z")),
    )
    orders_df = make_df(
        spark,
        "work_order_id long, path string, order_type string, "
        "opened_at timestamp, closed_at timestamp",
        [
            (1, "p", "planned", minute(0), minute(60)),
            (2, "p", "planned", minute(0), minute(-1)),
        ],
    )
    expected = [(1, "temp_c", "planned", 1, 2, 50.0, 35.0, -15.0, 1, 1)]
    assert_rows(
        compute_work_order_effects(orders_df, scored_df).drop("component_key"), expected
    )


def test_rescued_data_must_be_exactly_one_json_object(spark):
    valid_json = '{"hertz":"49,7"}'
    malformed = [
        valid_json + suffix
        for suffix in (" junk", "}", "]", ",{}", ",{}] ", valid_json)
    ]
    cases = [
        (f" {valid_json}\n", "49,7"),
        *((text, None) for text in (*malformed, f"[{valid_json}]", "", None)),
    ]
    input_df = make_df(spark, "_rescued_data string", cases)
    assert_rows(input_df.selectExpr("*", f"{parse_rescued_data()}['hertz']"), cases)


def test_declared_hierarchy_expression_overrides_default_in_bronze(spark):
    machine_column = DerivedColumn(
        "uns_machine", "string", "upper(get(split(path, '/'), 3))"
    )
    feed = replace(SPEED.registry, derived=(machine_column,))
    bronze_df = standardize_registry(
        make_raw_rows(spark, feed, {"path": "a/b/c/d/e"}), feed
    )
    assert_rows(bronze_df.select("uns_machine", "uns_component"), [("D", "e")])


def test_range_rule_on_string_column_quarantines_non_numeric_values(spark):
    gear_column = DeclaredColumn("gear", rules=(Rule("between", {"min": 1, "max": 5}),))
    feed = replace(SPEED.readings, columns=(*SPEED.readings.columns, gear_column))
    cases = [("5", True), ("6", False), ("reverse", False), (None, True)]
    raw_df = make_raw_rows(
        spark, feed, *({"hertz": 1.0, "gear": text} for text, _ in cases)
    )
    assert_rows(check_readings(raw_df, feed).select("gear", "_is_valid"), cases)


def test_freshness_can_use_event_time(spark):
    feed = replace(SPEED.readings, freshness_column="event_time")
    raw_df = make_raw_rows(
        spark, feed, {}, {"event_time": "soon"}, {"event_time": "01/04/2030 00:00"}
    )
    expected = [("speed_readings", minute(0), 1440.0, 1440, False)]
    assert_rows(ingest_freshness(raw_df, feed, minute(1440)), expected)
