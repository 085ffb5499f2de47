"""Compute baselines, anomalies and maintenance recommendations from per-minute health data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from millwright.functions.sql import exprs, labels_where, literal
from millwright.functions.statistics import population_stddev, exceeds, z_score
from millwright.functions.times import MINUTE, floor_time
from millwright.operators.conform import DESCRIPTIVE_COLUMNS, with_component_attributes
from millwright.operators.health import BUCKET_KEYS
from millwright.operators.joins import lookup_join
from millwright.operators.ranking import top_rows
from millwright.operators.series import merge_intervals

BASELINE_SIGNALS = ("speed_hz", "temp_c", "vibration_velocity")

# Signals used for anomaly detection, with their z-score columns and published reason codes.
SCORED_SIGNALS = ("temp_c", "vibration_velocity")
SCORE_COLUMNS = {"temp_c": "z_temp", "vibration_velocity": "z_vibration_velocity"}
TEMP_SPIKE = "TEMP_SPIKE_VS_BASELINE"
VIBRATION_SPIKE = "VIBRATION_SPIKE_VS_BASELINE"
REASONS = {"temp_c": TEMP_SPIKE, "vibration_velocity": VIBRATION_SPIKE}


@dataclass(frozen=True)
class Limits:
    """Per-signal anomaly thresholds, in standard deviations above the baseline."""

    temp_c: float = 3.0
    vibration_velocity: float = 1.0

    def of(self, signal: str) -> float:
        return getattr(self, signal)

    def exceeded(self, signal: str) -> str:
        """Build a SQL predicate for whether a minute's `signal` score exceeds its threshold."""
        return exceeds(SCORE_COLUMNS[signal], self.of(signal))

    def any_exceeded(self) -> str:
        """Build a SQL predicate: true if any score exceeds its threshold, even if one is null."""
        return f"({' OR '.join(self.exceeded(signal) for signal in SCORED_SIGNALS)})"


@dataclass(frozen=True)
class Advice:
    """A recommendation that applies when a component's anomalies include all of `reasons`."""

    reasons: tuple[str, ...]
    text: str


DEFAULT_THRESHOLDS = Limits()

# Published recommendation text. The first matching rule is used.
DEFAULT_ADVICE = (
    Advice(
        (VIBRATION_SPIKE, TEMP_SPIKE),
        "Inspect bearings/mountings and check lubrication; vibration + temperature spikes vs baseline.",
    ),
    Advice(
        (VIBRATION_SPIKE,),
        "Inspect bearings/mountings; vibration spike vs baseline detected.",
    ),
    Advice(
        (TEMP_SPIKE,),
        "Check lubrication/friction points; temperature spike vs baseline detected.",
    ),
    Advice((), "No specific advice applies; look at the recent readings."),
)


def has_reason(signal: str) -> str:
    """Build a SQL predicate for whether an anomaly has the reason code for `signal`."""
    return f"array_contains(anomaly_reason, {literal(REASONS[signal])})"


def component_baselines(health: DataFrame) -> DataFrame:
    """Compute the unweighted mean and population standard deviation of each component's minutes."""
    statistics = [
        statistic
        for signal in BASELINE_SIGNALS
        if f"avg_{signal}" in health.columns
        for statistic in (
            f"avg(avg_{signal}) AS mean_{signal}",
            f"{population_stddev(f'avg_{signal}')} AS std_{signal}",
        )
    ]
    return health.groupBy("component_key").agg(*exprs(*statistics))


def baseline_score(signal: str) -> str:
    """Build SQL for the z-score of `signal` on a health row joined to its baseline."""
    return z_score(f"avg_{signal}", f"mean_{signal}", f"std_{signal}")


def score_minutes(health: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add the component's baseline and the temperature and vibration z-scores to every minute."""
    scores = (
        f"{baseline_score(signal)} AS {column}"
        for signal, column in SCORE_COLUMNS.items()
    )
    return lookup_join(health, baselines, ["component_key"], "left").selectExpr(
        "*", *scores
    )


def flag_anomalies(
    scored: DataFrame, thresholds: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the minutes that exceed a threshold, with reason codes. Dips are never flagged."""
    reasons = labels_where(
        {reason: thresholds.exceeded(signal) for signal, reason in REASONS.items()}
    )
    return scored.filter(thresholds.any_exceeded()).selectExpr(
        "*", "true AS anomaly_flag", f"{reasons} AS anomaly_reason"
    )


def summarize_anomalies(anomalies: DataFrame) -> DataFrame:
    """Return each component's anomaly count, latest anomaly time and distinct reason codes."""
    reasons = labels_where(
        {REASONS[s]: f"bool_or({has_reason(s)})" for s in SCORED_SIGNALS}
    )
    return anomalies.groupBy("component_key").agg(
        *exprs(
            "count(*) AS anomaly_count",
            "max(time_bucket) AS latest_anomaly_time",
            f"{reasons} AS anomaly_reasons",
        )
    )


def recommend(
    anomalies: DataFrame, dimension: DataFrame, rules: Sequence[Advice] = DEFAULT_ADVICE
) -> DataFrame:
    """Return each anomalous component with its attributes and a recommendation for its reasons."""

    def build_predicate(rule: Advice) -> str:
        conditions = [
            f"array_contains(anomaly_reasons, {literal(reason)})"
            for reason in rule.reasons
        ]
        return " AND ".join(conditions) or "true"

    when_clauses = " ".join(
        f"WHEN {build_predicate(rule)} THEN {literal(rule.text)}" for rule in rules
    )
    return with_component_attributes(
        summarize_anomalies(anomalies), dimension
    ).selectExpr(
        "component_key",
        *DESCRIPTIVE_COLUMNS,
        "anomaly_count",
        "latest_anomaly_time",
        "anomaly_reasons",
        f"CASE {when_clauses} END AS recommendation",
    )


def top_components(recommendations: DataFrame, limit: int = 20) -> DataFrame:
    """Return the components with the most anomalous minutes; ties go to the smaller key."""
    projected = recommendations.drop(
        "path", "component_name", "uns_enterprise", "uns_site", "uns_area"
    )
    return top_rows(projected, [desc("anomaly_count"), asc("component_key")], limit)


def episodes(anomalies: DataFrame, max_gap: timedelta = 5 * MINUTE) -> DataFrame:
    """Merge anomalies at most `max_gap` apart into episodes, with the peak z-score per reason."""
    peaks = {signal: f"peak_{column}" for signal, column in SCORE_COLUMNS.items()}
    intervals = anomalies.selectExpr(
        "component_key",
        "time_bucket AS episode_start",
        "time_bucket AS episode_end",
        "1L AS anomalous_minutes",
        *(
            f"IF({has_reason(s)}, {SCORE_COLUMNS[s]}, NULL) AS {peak}"
            for s, peak in peaks.items()
        ),
    )
    aggregates = {"anomalous_minutes": "sum", **dict.fromkeys(peaks.values(), "max")}
    merged = merge_intervals(
        intervals,
        ["component_key"],
        "episode_start",
        "episode_end",
        max_gap,
        aggregates,
    )
    reasons = labels_where(
        {REASONS[s]: f"{peak} IS NOT NULL" for s, peak in peaks.items()}
    )
    return merged.selectExpr(
        "component_key",
        "episode_start",
        "episode_end",
        "anomalous_minutes",
        f"{reasons} AS reasons",
        *peaks.values(),
    )


def evidence_by_file(anomalies: DataFrame, readings: DataFrame) -> DataFrame:
    """Summarize the anomalies that each source file's readings contributed to.

    A reading is evidence if it falls in an anomalous minute and its signal is among the reasons.
    """
    minute_bucket = f"{floor_time('event_ts', MINUTE)} AS time_bucket"
    reading_counts = readings.groupBy(
        *exprs("component_key", minute_bucket, "_source_file")
    ).agg(*exprs(*(f"count({signal}) AS n_{signal}" for signal in SCORED_SIGNALS)))
    evidence_count = " + ".join(
        f"IF({has_reason(s)}, n_{s}, 0)" for s in SCORED_SIGNALS
    )
    evidence = (
        reading_counts.join(
            anomalies.selectExpr(*BUCKET_KEYS, "anomaly_reason"), list(BUCKET_KEYS)
        )
        .selectExpr(*BUCKET_KEYS, "_source_file", f"{evidence_count} AS evidence_rows")
        .filter("evidence_rows > 0")
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY component_key, time_bucket) AS files"
        )
    )
    return evidence.groupBy("_source_file").agg(
        *exprs(
            "sum(evidence_rows) AS evidence_rows",
            "count(*) AS anomalies",
            "count(DISTINCT component_key) AS components",
            "count_if(files = 1) AS sole_source_anomalies",
        )
    )
