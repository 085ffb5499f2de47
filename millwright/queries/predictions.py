"""Queries that train fleet-wide models on earlier days and apply them to later days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.sql import literal
from millwright.functions.times import utc_day
from millwright.kinds import SPEED, VIBRATION
from millwright.models.breakdown_risk import (
    build_risk_samples,
    score_risk,
    train_risk_model,
)
from millwright.models.condition import BASELINE_DAYS
from millwright.models.fault_cause import (
    build_cause_samples,
    predict_causes,
    train_cause_model,
)
from millwright.models.modes import assign_modes, fit_centroids, standardized_points
from millwright.models.remaining_life import (
    backtest,
    estimate_remaining_life,
    fit_hazard_rates,
    build_survival_samples,
)
from millwright.operators.anomalies import component_baselines
from millwright.operators.work_orders import breakdown_orders
from millwright.queries.telemetry import Telemetry
from millwright.scratch import materialize, scratch_folder
from millwright.sources.snapshot import Snapshot, Source


def _load_history(telemetry: Telemetry) -> tuple[DataFrame, DataFrame]:
    return telemetry.minutes, breakdown_orders(telemetry.snapshot.work_orders())


def _first_work_order_day(work_orders: DataFrame) -> date | None:
    return work_orders.selectExpr(f"min({utc_day('opened_at')})").first()[0]


def breakdown_risk_model(
    spark: SparkSession,
    folder: Source,
    train_before: date = date(2025, 3, 31),
    score_from: date = date(2025, 4, 2),
) -> DataFrame:
    """Score the two-day breakdown risk per component and day, alongside the actual outcome.

    Days between training and scoring are skipped to avoid leakage, as training labels look ahead.
    """
    samples = materialize(build_risk_samples(*_load_history(Telemetry(spark, folder))))
    model_path = (scratch_folder(spark) / "breakdown_risk").path
    train_risk_model(samples.filter(f"event_day < {literal(train_before)}"), model_path)
    return score_risk(samples.filter(f"event_day >= {literal(score_from)}"), model_path)


def fault_cause_model(
    spark: SparkSession, folder: Source, predict_from: date = date(2025, 4, 2)
) -> DataFrame:
    """Return the predicted and recorded cause of each breakdown on or after `predict_from`."""
    minutes, breakdowns = _load_history(Telemetry(spark, folder))
    samples = materialize(build_cause_samples(materialize(minutes), breakdowns))
    is_holdout = f"{utc_day('opened_at')} >= {literal(predict_from)}"
    train_df = samples.filter(f"NOT {is_holdout} AND fault_cause IS NOT NULL")
    holdout_df = samples.filter(is_holdout)
    if train_df.isEmpty():
        predictions = holdout_df.selectExpr("*", "string(NULL) AS predicted_cause")
    else:
        model_path = (scratch_folder(spark) / "fault_cause").path
        train_cause_model(train_df, model_path)
        predictions = predict_causes(holdout_df, model_path)
    return predictions.select(
        "work_order_id", "component_key", "fault_cause", "predicted_cause"
    )


def remaining_life_estimate(
    spark: SparkSession,
    folder: Source,
    as_of: date = date(2025, 4, 7),
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Estimate each component's days to next breakdown at `as_of`, with an 80% interval.

    The model is fitted on all days covered by the maintenance history. Daily wear is the increase
    over the component's own baseline from the preceding `baseline_days` days.
    """
    telemetry = Telemetry(spark, folder)
    samples = materialize(
        build_survival_samples(*_load_history(telemetry), as_of, baseline_days)
    )
    rates = fit_hazard_rates(
        samples, _first_work_order_day(telemetry.snapshot.work_orders())
    )
    return estimate_remaining_life(
        telemetry.dimension.select("component_key", "path"), samples, rates, as_of
    )


def remaining_life_backtest(
    spark: SparkSession,
    folder: Source,
    train_before: date = date(2024, 10, 1),
    as_of: date = date(2025, 3, 24),
) -> DataFrame:
    """Backtest remaining-life interval coverage on held-out months, for worn and healthy parts."""
    snapshot = Snapshot(spark, folder)
    orders = snapshot.work_order_history()
    samples = materialize(
        build_survival_samples(
            snapshot.health_history(), breakdown_orders(orders), as_of
        )
    )
    return backtest(samples, _first_work_order_day(orders), train_before, as_of)


def operating_modes(spark: SparkSession, folder: Source) -> DataFrame:
    """Cluster all components' minutes into four operating modes by relative speed and vibration."""
    telemetry = Telemetry(spark, folder, (SPEED, VIBRATION))
    minutes = telemetry.stored_minutes("avg_speed_hz", "avg_vibration_velocity")
    points = materialize(standardized_points(minutes, component_baselines(minutes)))
    return assign_modes(points, fit_centroids(points))
