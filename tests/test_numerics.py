"""Test queries with no SQL equivalent against brute-force NumPy on DuckDB's per-minute aggregates."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from millwright.kinds import SPEED
from millwright.operators.correlation import fit_temperature
from millwright.operators.quarantine import review_sample
from millwright.operators.trends import segment_by_mean_shift, smooth_vibration
from millwright.operators.validation import check_readings
from millwright.queries.anomalies import multivariate_anomalies
from millwright.queries.deliveries import approx_distinct_daily
from millwright.queries.quality import quarantine_review_sample
from millwright.queries.signals import (
    approx_measure_quantiles,
    temperature_regression,
    vibration_change_points,
    vibration_ewma,
)
from tests.compare import assert_rows, collect_rows, select
from tests.helpers import make_df, minute, make_raw_rows

VELOCITY_SCHEMA = (
    "component_key string, time_bucket timestamp, avg_vibration_velocity double"
)


@pytest.fixture(params=["plant data", "odd rows"])
def folder(request, data_dir, odd_snapshot):
    return str(data_dir / "sf0.01" if request.param == "plant data" else odd_snapshot)


def load_component_series(snapshot_dir, *columns):
    """Return (key, timestamps, value matrix) per component, skipping minutes with a null in `columns`."""
    columns_sql = ", ".join(columns)
    not_null_filter = f"{' + '.join(columns)} IS NOT NULL"
    sql = (
        f"SELECT component_key, list(time_bucket ORDER BY time_bucket), "
        f"list([{columns_sql}] ORDER BY time_bucket) FROM health WHERE {not_null_filter} GROUP BY ALL"
    )
    return [
        (key, times, np.array(values))
        for key, times, values in select(snapshot_dir, "health", sql)
    ]


def smoothed(key, times, values, weight=0.1):
    ewma = values[0]
    for ts, value in zip(times, values):
        ewma = weight * value + (1 - weight) * ewma
        yield key, ts, value, ewma


def segmented(key, times, values):
    def cost(start, stop):
        return np.var(values[start:stop]) * (stop - start)

    boundaries = [0, len(values)]
    for _ in range(3):
        for start, stop in list(zip(boundaries, boundaries[1:])):
            split_costs = {
                i: cost(start, i) + cost(i, stop) for i in range(start + 15, stop - 14)
            }
            min_cost = min(split_costs.values(), default=math.inf)
            if (
                min_cost < 0.95 * cost(start, stop)
                and np.std(values[start:stop]) >= 1e-9
            ):
                boundaries = sorted(
                    [
                        *boundaries,
                        min(
                            i
                            for i in split_costs
                            if split_costs[i] <= min_cost * (1 + 1e-9)
                        ),
                    ]
                )
    for start, stop in zip(boundaries, boundaries[1:]):
        yield key, times[start], times[stop - 1], stop - start, float(
            np.mean(values[start:stop])
        )


@pytest.mark.parametrize(
    ("query", "brute_force"),
    [(vibration_ewma, smoothed), (vibration_change_points, segmented)],
)
def test_vibration_queries_match_brute_force(spark, folder, query, brute_force):
    series = load_component_series(folder, "avg_vibration_velocity")
    expected = [
        row
        for key, times, values in series
        for row in brute_force(key, times, values[:, 0])
    ]
    assert_rows(query(spark, folder), expected)


@pytest.mark.parametrize("weight", [0.001, 0.1, 0.9])
def test_ewma_over_multiple_days_of_minute_data(spark, weight):
    values = np.random.default_rng(1).uniform(0, 100, 3500).tolist()
    times = [minute(n - 700) for n in range(len(values))]
    health_df = make_df(
        spark, VELOCITY_SCHEMA, [("c", *point) for point in zip(times, values)]
    )
    assert_rows(
        smooth_vibration(health_df, weight), smoothed("c", times, values, weight)
    )


def test_ewma_over_years_of_daily_data(spark):
    values = np.random.default_rng(2).uniform(0, 100, 9000).tolist()
    times = [minute(1440 * n) for n in range(len(values))]
    actual_df = smooth_vibration(
        make_df(spark, VELOCITY_SCHEMA, [("c", *point) for point in zip(times, values)])
    )
    assert_rows(actual_df, smoothed("c", times, values, 0.1))


def test_segmentation_handles_ties_and_constant_runs(spark):
    series = {
        "symmetric": [0.1] * 20 + [7.3] * 20 + [0.1] * 20,
        "step": [0.3] * 15 + [99.9] * 45,
        "flat": [0.7] * 50,
        "too short": [1.0] * 14 + [9.0] * 15,
    }
    times = [minute(200 * n) for n in range(60)]
    rows = [
        (key, *point) for key, values in series.items() for point in zip(times, values)
    ]
    expected = [
        row for key, values in series.items() for row in segmented(key, times, values)
    ]
    assert_rows(segment_by_mean_shift(make_df(spark, VELOCITY_SCHEMA, rows)), expected)


def test_temperature_regression(spark, folder):
    expected = []
    columns = ("avg_speed_hz", "avg_vibration_velocity", "avg_temp_c")
    for key, times, values in load_component_series(folder, *columns):
        features, temps = values[:, :2], values[:, 2]
        fit = [None] * 4
        can_fit = len(times) >= 10 and features.std(axis=0).min() >= 1e-9
        if can_fit and abs(np.corrcoef(features.T)[0, 1]) <= 0.9999:
            design_matrix = np.column_stack([np.ones(len(times)), features])
            coefficients = np.linalg.lstsq(design_matrix, temps)[0]
            rmse = np.sqrt(np.mean((temps - design_matrix @ coefficients) ** 2))
            fit = [0.0 if abs(x) <= 1e-6 else float(x) for x in (*coefficients, rmse)]
        expected.append((key, len(times), *fit))
    assert_rows(temperature_regression(spark, folder), expected)


def test_regression_on_exact_fit_and_collinear_data(spark):
    schema = (
        "component_key string, avg_speed_hz double, avg_vibration_velocity double, "
        "avg_temp_c double"
    )
    exact = [
        ("exact", n * 9.1, n + n % 2 / 2, 250 - 7 * (n + n % 2 / 2)) for n in range(30)
    ]
    collinear = [("collinear", n * 2.0, n * 1.0, n % 3 * 1.0) for n in range(30)]
    expected = [
        ("exact", 30, 250.0, 0.0, -7.0, 0.0),
        ("collinear", 30, None, None, None, None),
    ]
    assert_rows(fit_temperature(make_df(spark, schema, exact + collinear)), expected)


def test_multivariate_anomalies(spark, folder):
    expected = []
    columns = (
        f"avg_vibration_{name}" for name in ("acceleration", "velocity", "peak_to_peak")
    )
    for key, times, values in load_component_series(folder, *columns):
        if len(times) < 30 or values.std(axis=0).min() < 1e-9:
            continue
        if np.linalg.det(np.corrcoef(values.T)) >= 1e-9:
            deviations = values - values.mean(axis=0)
            mahalanobis_sq = (
                deviations @ np.linalg.inv(np.cov(values.T, bias=True)) * deviations
            ).sum(axis=1)
            expected += [
                (key, ts, d, len(times))
                for ts, d in zip(times, mahalanobis_sq)
                if d > 16.27
            ]
    assert expected
    assert_rows(multivariate_anomalies(spark, folder), expected)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = (
        "SELECT component_key, measurement, list(value_double ORDER BY value_double) "
        "FROM facts WHERE value_double IS NOT NULL GROUP BY ALL"
    )
    groups = {(key, name): values for key, name, values in select(folder, "facts", sql)}
    actual = collect_rows(approx_measure_quantiles(spark, folder))
    assert len(actual) == len(groups)
    for key, name, count, min_value, max_value, *estimates in actual:
        values = groups[key, name]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    sql = """
        SELECT feed, day, count(*) FILTER (age = 0),
            count(DISTINCT uid) FILTER (age = 0), count(DISTINCT sensor_id) FILTER (age = 0),
            count(DISTINCT uid), count(DISTINCT sensor_id)
        FROM (SELECT *, event_ts::DATE + age::INT AS day FROM checked, range(7) AS t (age))
        WHERE _is_valid GROUP BY ALL HAVING min(age) = 0"""
    exact_counts = {
        (feed, day): counts for feed, day, *counts in select(folder, "checked", sql)
    }
    actual = collect_rows(approx_distinct_daily(spark, folder))
    assert len(actual) == len(exact_counts)
    for feed, day, reading_count, *estimates in actual:
        assert reading_count == exact_counts[feed, day][0]
        assert estimates == pytest.approx(exact_counts[feed, day][1:], rel=0.05, abs=2)


def test_review_sample_is_stratified(spark, folder):
    sql = (
        "SELECT feed, _quarantine_reason[1], uid, sensor_id, event_time, _source_file "
        "FROM checked WHERE NOT _is_valid"
    )
    strata = defaultdict(Counter)
    sampled = defaultdict(Counter)
    row_numbers = defaultdict(list)
    for feed, reason, *row in select(folder, "checked", sql):
        strata[feed, reason][tuple(row)] += 1
    for feed, reason, row_number, stratum_size, *row in collect_rows(
        quarantine_review_sample(spark, folder)
    ):
        assert stratum_size == strata[feed, reason].total()
        sampled[feed, reason][tuple(row)] += 1
        row_numbers[feed, reason].append(row_number)
    for stratum, population in strata.items():
        assert sampled[stratum] <= population
        assert sorted(row_numbers[stratum]) == list(
            range(1, min(25, population.total()) + 1)
        )


def test_duplicates_are_as_likely_to_be_sampled_as_unique_rows(spark):
    rows = [{"uid": "copy"}] * 30 + [{"uid": str(i)} for i in range(70)]
    checked_df = check_readings(
        make_raw_rows(spark, SPEED.readings, *rows), SPEED.readings
    )
    strata_df = checked_df.selectExpr(
        "*", "explode(sequence(1, 400)) AS n", "string(n) AS feed"
    )
    sample_df = review_sample(strata_df, size=10)
    duplicate_counts = [
        n
        for _, n in collect_rows(
            sample_df.filter("uid = 'copy'").groupBy("feed").count()
        )
    ]
    duplicate_counts += [0] * (400 - len(duplicate_counts))
    assert np.mean(duplicate_counts) == pytest.approx(3, abs=0.25)
    assert np.var(duplicate_counts) == pytest.approx(10 * 0.3 * 0.7 * 90 / 99, abs=0.5)
    assert_rows(review_sample(strata_df.repartition(3), size=10), sample_df)
    assert set(collect_rows(review_sample(strata_df, size=10, seed=1))) != set(
        collect_rows(sample_df)
    )
