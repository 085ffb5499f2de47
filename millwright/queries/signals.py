"""Queries for statistics, correlations and trends of the resampled signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.kinds import POWER, VIBRATION
from millwright.operators.anomalies import BASELINE_SIGNALS
from millwright.operators.correlation import (
    fit_temperature,
    lagged_correlation,
    pairwise_correlations,
)
from millwright.operators.health import (
    resample_grains,
    daily_completeness,
    downsample_hourly,
    measure_quantiles,
    unpivot_signals,
)
from millwright.operators.power import daily_uptime, forward_fill_power
from millwright.operators.trends import (
    forecast_next_day,
    segment_by_mean_shift,
    smooth_vibration,
)
from millwright.queries.telemetry import NUMERIC_KINDS, SCORED_KINDS, Telemetry
from millwright.sources.snapshot import Source


def component_health_grains(spark: SparkSession, folder: Source) -> DataFrame:
    """Resample the signals to five-minute, hourly and daily grains."""
    return resample_grains(Telemetry(spark, folder).mapped)


def signal_completeness(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute the daily completeness of each signal across a component's per-minute rows."""
    return daily_completeness(Telemetry(spark, folder).minutes)


def plot_downsample(spark: SparkSession, folder: Source) -> DataFrame:
    """Downsample each component's signals to hourly first, last, minimum and maximum values."""
    minutes_df = Telemetry(spark, folder, NUMERIC_KINDS).minutes
    return downsample_hourly(unpivot_signals(minutes_df, BASELINE_SIGNALS))


def approx_measure_quantiles(spark: SparkSession, folder: Source) -> DataFrame:
    """Estimate the median and upper percentiles per component and measurement, for alarm limits."""
    return measure_quantiles(Telemetry(spark, folder, NUMERIC_KINDS).facts)


def signal_correlations(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute Pearson correlations between speed, temperature and vibration per component."""
    return pairwise_correlations(Telemetry(spark, folder).minutes)


def lagged_correlations(spark: SparkSession, folder: Source) -> DataFrame:
    """Estimate how many minutes temperature lags vibration for each component."""
    return lagged_correlation(Telemetry(spark, folder, SCORED_KINDS).minutes)


def temperature_regression(spark: SparkSession, folder: Source) -> DataFrame:
    """Fit a regression of temperature on speed and vibration for each component."""
    columns = (f"avg_{signal}" for signal in BASELINE_SIGNALS)
    return fit_temperature(
        Telemetry(spark, folder, NUMERIC_KINDS).stored_minutes(*columns)
    )


def power_forward_fill(spark: SparkSession, folder: Source) -> DataFrame:
    """Forward-fill the last known power state into minutes without a power reading."""
    return forward_fill_power(Telemetry(spark, folder).stored_minutes("power_on_ratio"))


def power_uptime_daily(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute each component's daily ON and OFF time, weighted by duration, not sample count."""
    return daily_uptime(Telemetry(spark, folder, [POWER]).mapped)


def _stored_velocities(spark: SparkSession, folder: Source) -> DataFrame:
    return Telemetry(spark, folder, [VIBRATION]).stored_minutes(
        "avg_vibration_velocity"
    )


def vibration_ewma(spark: SparkSession, folder: Source) -> DataFrame:
    """Exponentially smooth vibration to separate gradual wear from per-minute noise."""
    return smooth_vibration(_stored_velocities(spark, folder))


def vibration_change_points(spark: SparkSession, folder: Source) -> DataFrame:
    """Segment each component's vibration history at change points in the mean."""
    return segment_by_mean_shift(_stored_velocities(spark, folder))


def vibration_trend_forecast(spark: SparkSession, folder: Source) -> DataFrame:
    """Forecast next-day vibration from the past week's trend and include the actual values."""
    return forecast_next_day(Telemetry(spark, folder, [VIBRATION]).minutes)
