"""Tests for the ML models: holdout accuracy, lookahead leakage and small-fleet edge cases."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from millwright.models.breakdown_risk import (
    build_risk_samples,
    score_risk,
    train_risk_model,
)
from millwright.models.condition import daily_condition
from millwright.models.fault_cause import (
    build_cause_samples,
    predict_causes,
    train_cause_model,
)
from millwright.models.modes import AXES, assign_modes, fit_centroids
from millwright.models.remaining_life import fit_hazard_rates
from millwright.queries.predictions import (
    breakdown_risk_model,
    fault_cause_model,
    operating_modes,
    remaining_life_backtest,
    remaining_life_estimate,
)
from tests.compare import assert_rows, collect_rows, select
from tests.helpers import make_df, minute

HEALTH_SCHEMA = (
    "component_key string, time_bucket timestamp, avg_temp_c double, "
    "avg_vibration_velocity double, avg_vibration_acceleration double, "
    "avg_vibration_peak_to_peak double"
)
BREAKDOWNS_SCHEMA = "work_order_id bigint, component_key string, fault_cause string, opened_at timestamp"
OPENED_AT_EXPR = "make_timestamp(epoch_us(opened_at))"


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    return (
        (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~is_positive).sum()
    )


def create_rising_temperature_df(spark, *outlier_minutes):
    rows = [("c", minute(720 * n), 20.0 + n, 1.0, 0.0, None) for n in range(10)]
    rows += [("c", minute(offset), 99.0, 9.0, 9.0, 9.0) for offset in outlier_minutes]
    return make_df(spark, HEALTH_SCHEMA, rows)


def test_risk_model_auc_on_holdout_days(spark, data_dir):
    predictions = breakdown_risk_model(spark, str(data_dir / "sf0.1")).toPandas()
    assert predictions.label.sum() >= 100
    assert area_under_roc(predictions.risk, predictions.label == 1) >= 0.8


def test_risk_model_scores_every_sample_deterministically(spark, odd_snapshot):
    sql = f"""
        SELECT DISTINCT component_key, time_bucket::DATE AS day, EXISTS (
            FROM work_orders WHERE order_type = 'breakdown' AND path = health.path
                AND {OPENED_AT_EXPR}::DATE - time_bucket::DATE IN (1, 2)
        )::INT
        FROM health WHERE day >= DATE '2025-04-02'"""
    scored_df, rerun_df = (
        breakdown_risk_model(spark, str(odd_snapshot)) for _ in range(2)
    )
    samples_df = scored_df.where("risk BETWEEN 0 AND 1").drop("risk")
    assert_rows(samples_df, select(odd_snapshot, "health", sql))
    assert sorted(collect_rows(rerun_df)) == sorted(collect_rows(scored_df))


def test_cause_model_accuracy_on_holdout_breakdowns(spark, data_dir):
    predictions = fault_cause_model(spark, str(data_dir / "sf0.1")).toPandas().dropna()
    assert len(predictions) >= 80
    assert (predictions.fault_cause == predictions.predicted_cause).mean() >= 0.75


def test_predicts_cause_for_every_breakdown_with_recent_telemetry(spark, odd_snapshot):
    sql = f"""
        SELECT DISTINCT work_order_id, component_key, fault_cause
        FROM work_orders JOIN health USING (path)
        WHERE order_type = 'breakdown' AND {OPENED_AT_EXPR} >= TIMESTAMP '2025-04-02'
            AND time_bucket < {OPENED_AT_EXPR} AND time_bucket >= {OPENED_AT_EXPR} - INTERVAL 48 HOUR"""
    predictions_df = fault_cause_model(spark, str(odd_snapshot)).where(
        "predicted_cause IS NOT NULL"
    )
    assert_rows(
        predictions_df.drop("predicted_cause"), select(odd_snapshot, "health", sql)
    )


def test_features_do_not_leak_future_readings(spark):
    base_df = create_rising_temperature_df(spark)
    extended_df = create_rising_temperature_df(spark, 7200, 9000)
    assert_rows(
        daily_condition(extended_df).where("event_day < '2025-04-06'"),
        daily_condition(base_df),
    )
    breakdowns_df = make_df(
        spark, BREAKDOWNS_SCHEMA, [(1, "c", "bearing", minute(7200.5))]
    )
    assert_rows(
        build_cause_samples(extended_df, breakdowns_df),
        build_cause_samples(base_df, breakdowns_df),
    )
    assert build_cause_samples(base_df, breakdowns_df).first().heat_rise > 0.5


def test_models_train_on_a_single_class(spark, tmp_path):
    health_df = create_rising_temperature_df(spark)
    risk_path = str(tmp_path / "risk")
    cause_path = str(tmp_path / "cause")
    negative_samples_df = build_risk_samples(
        health_df, make_df(spark, BREAKDOWNS_SCHEMA, [])
    )
    train_risk_model(negative_samples_df, risk_path)
    assert score_risk(negative_samples_df, risk_path).where("risk < 0.5").count() == 5
    cause_samples_df = build_cause_samples(
        health_df,
        make_df(spark, BREAKDOWNS_SCHEMA, [(1, "c", "bearing", minute(7000))]),
    )
    train_cause_model(cause_samples_df, cause_path)
    assert (
        predict_causes(cause_samples_df, cause_path).first().predicted_cause
        == "bearing"
    )


def test_short_remaining_life_predicts_breakdowns(spark, data_dir):
    snapshot_dir = str(data_dir / "sf0.1")
    estimates = remaining_life_estimate(
        spark, snapshot_dir, as_of=date(2025, 4, 5)
    ).toPandas()
    assert (0 < estimates.days_left_p10).all() and (
        estimates.days_left_p10 < estimates.days_left_p90
    ).all()
    sql = f"""
        SELECT sha256(path) FROM work_orders
        WHERE order_type = 'breakdown' AND {OPENED_AT_EXPR}::DATE IN ('2025-04-05', '2025-04-06')"""
    failed_in_horizon = estimates.component_key.isin(
        [key for (key,) in select(snapshot_dir, "registry", sql)]
    )
    assert area_under_roc(-estimates.days_left_p50, failed_in_horizon) >= 0.7


@pytest.mark.parametrize("as_of", [date(2025, 4, 2), date(2025, 4, 5)])
def test_remaining_life_quantiles_are_calibrated_on_holdout_breakdowns(
    spark, data_dir, as_of
):
    snapshot_dir = str(data_dir / "sf0.1")
    estimates = remaining_life_estimate(spark, snapshot_dir, as_of).toPandas()
    sql = f"""
        SELECT sha256(path), min(epoch({OPENED_AT_EXPR} - TIMESTAMP '{as_of}')) / 86400 FROM work_orders
        WHERE order_type = 'breakdown' AND {OPENED_AT_EXPR} >= '{as_of}' GROUP BY ALL"""
    days_to_failure = estimates.component_key.map(
        dict(select(snapshot_dir, "registry", sql))
    ).astype(float)
    observation_days = (date(2025, 4, 10) - as_of).days
    for column, quantile, tolerance in (
        ("days_left_p10", 0.1, 0.05),
        ("days_left_p50", 0.5, 0.12),
    ):
        is_observable = estimates[column] <= observation_days
        assert is_observable.sum() >= 30
        assert (days_to_failure < estimates[column])[
            is_observable
        ].mean() == pytest.approx(quantile, abs=tolerance)


def test_backtest_quantiles_are_calibrated_on_holdout_months(spark, data_dir):
    coverage = remaining_life_backtest(spark, str(data_dir / "sf0.1")).toPandas()
    assert len(coverage) == 6 and coverage.cases.min() >= 500
    assert (coverage.share - coverage["quantile"]).abs().max() <= 0.07


def test_small_fleet_gets_wear_based_estimates_for_every_component(
    spark, data_dir, odd_snapshot
):
    for snapshot_dir in (odd_snapshot, data_dir / "sf0.001"):
        estimates = remaining_life_estimate(spark, str(snapshot_dir)).toPandas()
        registered_paths = select(
            snapshot_dir, "dimension", "SELECT path FROM dimension"
        )
        assert sorted(zip(estimates.path)) == sorted(registered_paths)
        assert estimates.risk_within_week.between(0, 1).all()
    assert estimates.days_left_p10.nunique() >= estimates.wear.nunique() > 1


def test_hazard_rates_use_old_samples_only_within_recorded_history(spark):
    schema = (
        "event_day date, wear double, broke_down boolean, lasted double, failed boolean"
    )
    samples_df = make_df(spark, schema, [(date(2015, 1, 1), 1.0, False, 0.5, True)] * 9)
    prior_rates = fit_hazard_rates(samples_df.limit(0), recorded_from=None)
    assert fit_hazard_rates(samples_df, date(2015, 1, 3)) == prior_rates
    assert (
        fit_hazard_rates(samples_df, date(2015, 1, 2))[0][-1] > 10 * prior_rates[0][-1]
    )


def test_fit_centroids_raises_when_not_converged(spark):
    points_df = make_df(
        spark, "z_speed double, z_vibration_velocity double", [(0.0, 0.0), (0.001, 0.0)]
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_centroids(points_df, max_passes=1)


@pytest.mark.parametrize("snapshot", ["plant data", "odd rows"])
def test_operating_mode_clustering_converges(spark, data_dir, odd_snapshot, snapshot):
    snapshot_dir = str(
        data_dir / "sf0.01" if snapshot == "plant data" else odd_snapshot
    )
    modes_df = operating_modes(spark, snapshot_dir)
    sql = """
        SELECT component_key, time_bucket,
            (avg_speed_hz - mean_speed_hz) / nullif(std_speed_hz, 0) AS z, z_vibration_velocity
        FROM scored WHERE z + z_vibration_velocity IS NOT NULL"""
    assert_rows(
        modes_df.select(modes_df.columns[:4]), select(snapshot_dir, "scored", sql)
    )
    assert_rows(operating_modes(spark, snapshot_dir), modes_df)

    assignments = modes_df.toPandas()
    points = assignments[list(AXES)].to_numpy()
    by_mode = assignments.groupby("mode_id")
    centroids = by_mode[["centre_speed", "centre_vibration"]].first().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4
    assert (squared_distances.argmin(axis=1) == assignments.mode_id).all()
    assert (
        np.linalg.norm(by_mode[list(AXES)].mean().to_numpy() - centroids, axis=1).max()
        <= 0.1
    )
    assert squared_distances.min(axis=1).mean() <= 0.35 * points.var(axis=0).sum()


@pytest.mark.parametrize("distinct", [0, 1, 3, 6])
def test_points_closer_than_grid_resolution_get_distinct_modes(spark, distinct):
    rows = [(n / 1000, 0.0) for n in range(distinct)] * 2
    points_df = make_df(spark, "z_speed double, z_vibration_velocity double", rows)
    modes_df = assign_modes(points_df, fit_centroids(points_df))
    assert modes_df.select("mode_id").distinct().count() == min(distinct, 4)
