"""Component comparisons and rollups across the asset hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwright.functions.assets import LEVELS, LEVEL_COLUMNS, ancestor_path
from millwright.functions.sql import exprs, literal, struct_array
from millwright.functions.statistics import snap_to_zero
from millwright.operators.anomalies import (
    BASELINE_SIGNALS,
    DEFAULT_THRESHOLDS,
    SCORED_SIGNALS,
    Limits,
)
from millwright.operators.conform import with_component_attributes
from millwright.operators.health import with_event_day
from millwright.operators.joins import lookup_join
from millwright.operators.ranking import with_dense_rank


def hierarchy_rollup(
    scored_df: DataFrame,
    dimension_df: DataFrame,
    thresholds: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Roll up daily health metrics to the machine, area, site and enterprise levels.

    Rows are pre-aggregated by component and day, so only those are exploded across the four levels.
    """
    component_daily_df = (
        with_event_day(scored_df)
        .groupBy("component_key", "event_day")
        .agg(
            *exprs(
                "count(*) AS minutes",
                f"count_if({thresholds.any_exceeded()}) AS anomalies",
                *(f"sum(avg_{signal}) AS sum_{signal}" for signal in SCORED_SIGNALS),
                *(f"count(avg_{signal}) AS n_{signal}" for signal in SCORED_SIGNALS),
            )
        )
    )
    ancestor_nodes = struct_array(
        {"level": literal(level), "node": ancestor_path("path", level)}
        for level in LEVELS[:-1]
    )
    return (
        with_component_attributes(component_daily_df, dimension_df, ["path"])
        .selectExpr("*", f"inline({ancestor_nodes})")
        .filter("node IS NOT NULL")
        .groupBy("level", "node", "event_day")
        .agg(
            *exprs(
                "count(*) AS components",
                "sum(minutes) AS component_minutes",
                "sum(anomalies) AS anomalies",
                *(
                    f"try_divide(sum(sum_{s}), sum(n_{s})) AS avg_{s}"
                    for s in SCORED_SIGNALS
                ),
            )
        )
    )


def rank_by_risk(recommendations_df: DataFrame) -> DataFrame:
    """Rank anomalous components by anomaly count within their site and within their machine."""
    ranked_df = with_dense_rank(
        recommendations_df, LEVEL_COLUMNS[:2], "anomaly_count", "site"
    )
    ranked_df = with_dense_rank(
        ranked_df, LEVEL_COLUMNS[:4], "anomaly_count", "machine"
    )
    return ranked_df.selectExpr(
        "component_key",
        "path",
        "anomaly_count",
        "site_rank",
        "machine_rank",
        "anomaly_count / site_total AS site_share",
    )


def compare_with_peers(baselines_df: DataFrame) -> DataFrame:
    """Compare each component's signal means with those of the other components on its machine.

    `baselines_df` must include `path`. The leave-one-out peer mean is derived by subtracting the
    component's mean from the machine total, which avoids a pairwise self-join.
    """
    signal_means = struct_array(
        {"signal_name": literal(s), "own_mean": f"mean_{s}"} for s in BASELINE_SIGNALS
    )
    component_means_df = baselines_df.selectExpr(
        "component_key",
        f"{ancestor_path('path', 'machine')} AS machine_path",
        f"inline({signal_means})",
    ).filter("machine_path IS NOT NULL AND own_mean IS NOT NULL")
    join_keys = ("machine_path", "signal_name")
    machine_totals_df = component_means_df.groupBy(*join_keys).agg(
        *exprs("count(*) - 1 AS peers", "sum(own_mean) AS total")
    )
    return lookup_join(component_means_df, machine_totals_df, join_keys).selectExpr(
        "component_key",
        "signal_name",
        "machine_path",
        "own_mean",
        "peers",
        "try_divide(total - own_mean, peers) AS peer_mean",
        f"{snap_to_zero('own_mean - peer_mean')} AS difference",
    )
