"""Queries for anomaly enrichment, threshold tuning and alternative detection methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.kinds import POWER, VIBRATION
from millwright.operators.anomalies import (
    SCORED_SIGNALS,
    component_baselines,
    episodes,
    evidence_by_file,
    flag_anomalies,
    recommend,
)
from millwright.operators.baselines import (
    clipped_baselines,
    robust_spikes,
    rolling_scores,
)
from millwright.operators.conform import with_component_attributes
from millwright.operators.correlation import vibration_outliers
from millwright.operators.fleet import (
    compare_with_peers,
    hierarchy_rollup,
    rank_by_risk,
)
from millwright.operators.health import unpivot_signals
from millwright.operators.power import attach_power_state
from millwright.operators.thresholds import calibrate_limits, threshold_sweep
from millwright.operators.work_orders import (
    breakdown_orders,
    compute_work_order_effects,
)
from millwright.queries.telemetry import NUMERIC_KINDS, SCORED_KINDS, Telemetry
from millwright.scratch import materialize
from millwright.sources.snapshot import Source


def anomaly_episodes(spark: SparkSession, folder: Source) -> DataFrame:
    """Group anomalous minutes into episodes to separate sustained anomalies from single spikes."""
    return episodes(
        flag_anomalies(Telemetry(spark, folder, SCORED_KINDS).scored_minutes())
    )


def anomaly_source_files(spark: SparkSession, folder: Source) -> DataFrame:
    """Trace anomalies to their source files to assess the impact of a suspect file."""
    telemetry = Telemetry(spark, folder, SCORED_KINDS)
    return evidence_by_file(
        flag_anomalies(telemetry.scored_minutes()), telemetry.mapped
    )


def anomalies_with_power_state(spark: SparkSession, folder: Source) -> DataFrame:
    """Enrich each anomaly with the machine's last known power state and time since it was off."""
    scored = Telemetry(spark, folder, (POWER, *SCORED_KINDS)).scored_minutes(
        "power_on_ratio"
    )
    return attach_power_state(flag_anomalies(scored), scored)


def maintenance_effect(spark: SparkSession, folder: Source) -> DataFrame:
    """Measure whether each completed work order reduced temperature, vibration and anomalies."""
    telemetry = Telemetry(spark, folder, SCORED_KINDS)
    return compute_work_order_effects(
        telemetry.snapshot.work_orders(), telemetry.scored_minutes()
    )


def hierarchy_health_rollup(spark: SparkSession, folder: Source) -> DataFrame:
    """Roll up daily health metrics and anomalies from machine to enterprise level."""
    telemetry = Telemetry(spark, folder)
    return hierarchy_rollup(telemetry.scored_minutes(), telemetry.dimension)


def maintenance_risk_rank(spark: SparkSession, folder: Source) -> DataFrame:
    """Rank components by anomaly count within their site and within their machine."""
    telemetry = Telemetry(spark, folder, SCORED_KINDS)
    recommendations = recommend(
        flag_anomalies(telemetry.scored_minutes()), telemetry.dimension
    )
    return rank_by_risk(materialize(recommendations))


def peer_benchmark(spark: SparkSession, folder: Source) -> DataFrame:
    """Compare baselines within each machine to find components with consistently high readings."""
    telemetry = Telemetry(spark, folder, NUMERIC_KINDS)
    baselines = component_baselines(telemetry.minutes)
    baselines_with_path = with_component_attributes(
        baselines, telemetry.dimension, ["path"]
    )
    return compare_with_peers(materialize(baselines_with_path))


def anomaly_threshold_sweep(spark: SparkSession, folder: Source) -> DataFrame:
    """Count the anomalies and recommendations that each threshold pair would produce."""
    return threshold_sweep(Telemetry(spark, folder, SCORED_KINDS).scored_minutes())


def threshold_calibration(spark: SparkSession, folder: Source) -> DataFrame:
    """Evaluate anomaly threshold pairs against recorded breakdowns and select the best pair."""
    telemetry = Telemetry(spark, folder)
    breakdowns = breakdown_orders(telemetry.snapshot.work_orders())
    return calibrate_limits(telemetry.scored_minutes(), breakdowns)


def _scored_series(spark: SparkSession, folder: Source) -> DataFrame:
    return unpivot_signals(
        Telemetry(spark, folder, SCORED_KINDS).minutes, SCORED_SIGNALS
    )


def rolling_baseline_scores(spark: SparkSession, folder: Source) -> DataFrame:
    """Score each minute against a trailing 24-hour window instead of the full history."""
    return rolling_scores(_scored_series(spark, folder))


def robust_anomalies(spark: SparkSession, folder: Source) -> DataFrame:
    """Detect spikes against each component's median, so extreme outliers cannot mask others."""
    return robust_spikes(materialize(_scored_series(spark, folder)))


def clipped_baseline(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute baselines with outlier minutes excluded, so anomalies do not inflate them."""
    return clipped_baselines(materialize(_scored_series(spark, folder)))


def multivariate_anomalies(spark: SparkSession, folder: Source) -> DataFrame:
    """Find minutes where a component's vibration measures deviate from their usual correlation."""
    return vibration_outliers(
        materialize(Telemetry(spark, folder, [VIBRATION]).minutes)
    )
