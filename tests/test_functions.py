from __future__ import annotations

import csv
import io
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.functions.assets import ancestor_path, hierarchy_levels
from millwright.functions.delimited import (
    parse_decimal_comma,
    parse_number,
    split_fields,
)
from millwright.functions.sql import labels_where, literal
from millwright.functions.statistics import (
    correlation,
    population_stddev,
    exceeds,
    z_score,
)
from millwright.functions.times import (
    MINUTE,
    floor_time,
    parse_folder_date,
    parse_date,
    parse_time,
    utc_day,
)
from tests.compare import assert_rows, collect_rows
from tests.helpers import make_df
from tests.odd_snapshot import INVALID_TIMES


def assert_expression_results(spark, expression, cases):
    input_df = make_df(spark, "text string", [(text,) for text in cases])
    assert_rows(input_df.selectExpr("text", expression), cases.items())


def test_supported_timestamp_formats_parse_to_same_instant(spark):
    texts = (
        "03/02/2026 11:59",
        "2026-02-03 11:59",
        "2026-02-03T11:59:00",
        "2026-02-03 11:59:00.000",
        "2026-02-03T11:59:00Z",
        "2026-02-03 13:29:00.0+01:30",
        "2026-02-03T00:59:00-11:00",
    )
    assert_expression_results(
        spark, parse_time("text"), dict.fromkeys(texts, datetime(2026, 2, 3, 11, 59))
    )


def test_invalid_timestamps_parse_to_null(spark):
    texts = (
        *INVALID_TIMES,
        "0000-01-01",
        "2025-04-01 10:00:60",
        "2025-04-01 10:00:00+25:00",
    )
    assert_expression_results(spark, parse_time("text"), dict.fromkeys(texts))


def test_arithmetic_timestamp_parsing_matches_general_parser(spark):
    iso_dates = (
        "0001-01-01",
        "1582-10-10",
        "1969-12-31",
        "2024-02-29",
        "2025-02-29",
        "2025-13-01",
    )
    times = (
        "00:00",
        "19:07",
        "23:59",
        "24:00",
        "10:60",
        "09:08:07",
        "23:59:59",
        "23:59:60",
    )
    date_strings = [
        *iso_dates,
        *("/".join(reversed(day.split("-"))) for day in iso_dates),
    ]
    inputs = [
        (day + separator + time,)
        for day in date_strings
        for separator in " T"
        for time in times
    ]
    inputs = make_df(spark, "text string", inputs)
    arithmetic_expr, general_expr = (
        parse_time("text", zone) for zone in ("UTC", "Etc/UTC")
    )
    assert (
        "timestamp_seconds" in arithmetic_expr
        and "timestamp_seconds" not in general_expr
    )
    assert_rows(
        inputs.selectExpr("text", arithmetic_expr),
        inputs.selectExpr("text", general_expr),
    )


def test_declared_timezone_applies_only_without_explicit_offset(spark):
    cases = {
        "01/01/2025 12:00": datetime(2025, 1, 1, 11),
        "2025-07-01 12:00:00": datetime(2025, 7, 1, 10),
        "2025-07-01": datetime(2025, 6, 30, 22),
        "2025-07-01T12:00:00Z": datetime(2025, 7, 1, 12),
    }
    assert_expression_results(spark, parse_time("text", "Europe/Berlin"), cases)


def test_declared_format_overrides_day_first_format(spark):
    cases = {
        "02/03/2026 11:59": datetime(2026, 2, 3, 11, 59),
        "13/03/2026 11:59": None,
        "2026-02-03": datetime(2026, 2, 3),
    }
    assert_expression_results(
        spark, parse_time("text", usual_format="MM/dd/yyyy HH:mm"), cases
    )


def test_date_parsing(spark):
    valid = ("02/01/2025", "2025-01-02", "2025-01-02T", "2025-01-02 what\never")
    invalid = (
        "unknown",
        "2/1/2025",
        "30/02/2025",
        "02/01/2025 10:00",
        "2025-01-02x",
        "2025",
        None,
    )
    day = date(2025, 1, 2)
    assert_expression_results(
        spark,
        parse_date("text"),
        {**dict.fromkeys(valid, day), **dict.fromkeys(invalid)},
    )
    assert_expression_results(
        spark, parse_date("text", "dd.MM.yyyy"), {"02.01.2025": day, "x": None}
    )
    assert_expression_results(
        spark, parse_folder_date("text"), {"20250102": day, "20250230": None, "": None}
    )


def test_time_buckets_and_days_use_utc_before_and_after_epoch(spark):
    timestamp_expr = parse_time("text")
    cases = {
        "1969-12-31 23:59:59.5": (datetime(1969, 12, 31, 23, 59), date(1969, 12, 31)),
        "2025-04-05 23:59:01": (datetime(2025, 4, 5, 23, 59), date(2025, 4, 5)),
    }
    assert_expression_results(
        spark,
        f"struct({floor_time(timestamp_expr, MINUTE)}, {utc_day(timestamp_expr)})",
        cases,
    )


def test_number_parsing(spark):
    valid = {
        "1": 1.0,
        "-.5": -0.5,
        "+2.": 2.0,
        "1E-2": 0.01,
        "NaN": math.nan,
        "Infinity": math.inf,
    }
    invalid = dict.fromkeys(
        ("", ".", "1,5", " 1", "1d", "nan", "inf", "0x10", "1e", "1\n", "١")
    )
    assert_expression_results(spark, parse_number("text"), {**valid, **invalid})
    assert_expression_results(
        spark,
        parse_decimal_comma("text"),
        {"-49,7": -49.7, "1,": None, "1,000,0": None},
    )


@pytest.mark.parametrize("delimiter", [",", "\t", "|"])
@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ",\t|é\\', max_size=5), min_size=1, max_size=5), min_size=20
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, delimiter, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter, lineterminator="").writerow(fields)
        return buffer.getvalue()

    assert_expression_results(
        spark, split_fields("text", delimiter), {to_csv_line(r): r for r in records}
    )


def test_extracts_hierarchy_levels_and_ancestor_path(spark):
    cases = {
        "a/b": (("a", "b", None, None, None), None),
        "a//c/d/e/f": (("a", "", "c", "d", "e"), "a//c/d"),
        "a/b/c/": (("a", "b", "c", "", None), "a/b/c/"),
    }
    levels_sql = ", ".join(hierarchy_levels("text"))
    assert_expression_results(
        spark,
        f"struct(struct({levels_sql}), {ancestor_path('text', 'machine')})",
        cases,
    )


def test_literals_round_trip_through_sql_parser(spark):
    values = (
        "it's \\ ${env:HOME} `x` \\u0041 %_",
        0.1,
        -math.inf,
        7,
        True,
        date(2025, 1, 2),
    )
    assert collect_rows(spark.sql(f"SELECT {', '.join(map(literal, values))}")) == [
        values
    ]


def test_labels_skip_false_and_null_conditions(spark):
    labels_expr = labels_where(
        {"a": "true", "b": "boolean(NULL)", "c": "false", "d": "true"}
    )
    assert collect_rows(spark.sql(f"SELECT {labels_expr}, {labels_where({})}")) == [
        (("a", "d"), ())
    ]


def test_constant_series_has_zero_stddev_and_null_z_score_and_correlation(spark):
    series_df = make_df(
        spark, "x double, y double", [(0.1 + 0.2, 1.0), (0.3, 2.0), (0.3, 4.0)]
    )
    z_score_expr = z_score("max(x)", "avg(x)", population_stddev("x"))
    stats_df = series_df.selectExpr(
        population_stddev("x"), z_score_expr, correlation("x", "y")
    )
    assert collect_rows(stats_df) == [(0, None, None)]


def test_score_within_float_tolerance_does_not_exceed_limit(spark):
    scores_df = make_df(spark, "z double", [(1 + 1e-12,), (1 + 1e-6,), (None,)])
    assert_rows(scores_df.selectExpr(exceeds("z", 1)), [(False,), (True,), (None,)])
