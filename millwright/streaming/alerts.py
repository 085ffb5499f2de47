"""Streaming anomaly alerts, scored against a precomputed, frozen baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwright.functions.sql import literal, struct_array
from millwright.functions.statistics import exceeds
from millwright.operators.anomalies import (
    DEFAULT_THRESHOLDS,
    SCORE_COLUMNS,
    Limits,
    component_baselines,
    score_minutes,
)
from millwright.operators.health import (
    BUCKET_KEYS,
    merge_partial_aggregates,
    to_partial_aggregates,
    mean_columns,
    with_event_day,
)
from millwright.sources.catalog import store
from millwright.sources.lake import Lake
from millwright.streaming.runner import run_available_now, empty_batch


class AnomalyAlerts:
    """Maintains per-minute aggregates of a stream and the active alerts derived from them."""

    def __init__(self, lake: Lake, thresholds: Limits = DEFAULT_THRESHOLDS) -> None:
        self.baselines = lake.table(
            "gold", "frozen_baselines", "The baselines for live alerts."
        )
        self.minutes = lake.keyed(
            "gold",
            "alert_minutes",
            "Sums of the streamed minutes.",
            BUCKET_KEYS,
            "event_day",
        )
        key = (*BUCKET_KEYS, "signal_name")
        self.alerts = lake.keyed(
            "gold", "anomaly_alerts", "Minutes over a limit.", key, "event_day"
        )
        self._limits = thresholds

    def freeze(self, health: DataFrame) -> None:
        """Compute and store baselines from the per-minute aggregates in `health`."""
        store(self.baselines, component_baselines(health))

    def run(self, mapped: DataFrame) -> DataFrame:
        """Process the new rows in the `mapped` stream and return the stored alerts.

        Alerts are recomputed for every affected minute, so an alert is retracted if a late
        reading brings its score back under the threshold.
        """
        readings = mapped.selectExpr("component_key", "event_ts", *SCORE_COLUMNS)
        partials = with_event_day(to_partial_aggregates(readings))
        self.alerts.declare(self._alerts(empty_batch(partials)))
        run_available_now(partials, self.minutes.versions.checkpoint, self._update)
        self.minutes.compact()
        self.alerts.publish()
        return self.alerts.read().drop("event_day")

    def _update(self, partials: DataFrame, batch_id: int) -> None:
        self.minutes.fold(
            batch_id,
            partials,
            lambda df: merge_partial_aggregates(df, self.minutes.key),
        )
        updated_minutes = self.minutes.written(batch_id)
        existing_alerts = self.alerts.before(
            batch_id,
            self.alerts.partitions_of(updated_minutes),
            updated_minutes[list(BUCKET_KEYS)],
        )
        self.alerts.replace(batch_id, existing_alerts, self._alerts(updated_minutes))

    def _alerts(self, partials: DataFrame) -> DataFrame:
        scored = score_minutes(
            partials.selectExpr("*", *mean_columns(partials)), self.baselines.read()
        )
        signals = struct_array(
            {
                "signal_name": literal(signal),
                "time_bucket": "time_bucket",
                "readings": f"n_{signal}",
                "minute_value": f"avg_{signal}",
                "z_score": score,
                "alerts": exceeds(score, self._limits.of(signal)),
            }
            for signal, score in SCORE_COLUMNS.items()
        )
        by_signal = scored.selectExpr(
            "component_key", f"inline({signals})", "event_day"
        )
        return by_signal.filter("alerts").drop("alerts")
