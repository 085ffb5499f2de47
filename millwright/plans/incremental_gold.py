"""Incrementally update minute aggregates and baselines by ingest date, without a full rescan."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from millwright.functions.sql import exprs, literal
from millwright.functions.statistics import snap_to_zero
from millwright.operators.anomalies import BASELINE_SIGNALS
from millwright.operators.health import (
    BUCKET_KEYS,
    merge_partial_aggregates,
    to_partial_aggregates,
    mean_columns,
    with_event_day,
)
from millwright.session import run_concurrently
from millwright.sources.catalog import publish
from millwright.sources.lake import Lake
from millwright.sources.merge import commit_step, committed_steps, get_pending_steps

_CHANGE_COUNT_COLUMNS = ("inserted_minutes", "updated_minutes")
_COMPONENT_DAY_KEYS = ("component_key", "event_day")


class IncrementalGold:
    """Maintain the gold minute aggregates and baselines using two small intermediate tables.

    `minutes` stores sums alongside means so that late-arriving readings can update a minute.
    `days` records the count, mean and variance for each component and day affected by an ingest
    date. Each affected component's baseline is pooled from the latest record for each of its days,
    written to `history` and upserted into `baselines`. Unaffected minutes and baselines are not
    rewritten.
    """

    def __init__(self, lake: Lake) -> None:
        partition_columns = ("_ingest_date",)
        self.minutes = lake.keyed(
            "gold",
            "component_health_merged",
            "Sums and means per minute.",
            BUCKET_KEYS,
            "event_day",
        )
        self.days = lake.table(
            "gold", "component_day_moments", "Moments per day.", partition_columns
        )
        self.history = lake.table(
            "audit", "baseline_history", "What each date changed.", partition_columns
        )
        self.baselines = lake.keyed(
            "gold",
            "component_stats_merged",
            "The current baselines.",
            ("component_key",),
        )
        self._spark = lake.spark

    def merge(self, readings_by_date: Mapping[str, DataFrame]) -> None:
        """Merge the mapped readings for each ingest date, in ascending date order.

        `baselines` is written last and marks a date as committed. Committed dates are skipped, and
        the earlier writes are idempotent. When catching up on several dates, one date's baseline
        update runs concurrently with the next date's minute merge.
        """
        pending_tasks = []
        for ingest_date in get_pending_steps(self.baselines.versions, readings_by_date):
            run_concurrently(
                self._spark,
                partial(
                    self._merge_minutes, ingest_date, readings_by_date[ingest_date]
                ),
                *pending_tasks,
            )
            pending_tasks = [partial(self._update_baselines, ingest_date)]
        run_concurrently(self._spark, *pending_tasks)
        last_committed_date = max(committed_steps(self.baselines.versions), default="")
        for table in (self.minutes, self.baselines):
            table.publish(last_committed_date)
        publish(self.history)

    def _merge_minutes(self, ingest_date: str, mapped_df: DataFrame) -> None:
        date_literal = literal(ingest_date)
        partial_aggregates_df = with_event_day(
            to_partial_aggregates(mapped_df)
        ).selectExpr(
            "*", f"{date_literal} AS inserted_on", f"{date_literal} AS revised_on"
        )

        def write_daily_moments(minutes_df: DataFrame) -> None:
            self.days.replace_partition(
                ingest_date, _recompute_changed_days(minutes_df, date_literal)
            )

        self.minutes.fold(
            ingest_date,
            partial_aggregates_df,
            _merge_minute_aggregates,
            write_daily_moments,
            _COMPONENT_DAY_KEYS,
        )

    def _update_baselines(self, ingest_date: str) -> None:
        moments_to_date_df = self.days.read(
            [date for date in self.days.partitions() if date <= ingest_date]
        )
        affected_moments_df = moments_to_date_df.join(
            self.days.read([ingest_date]), "component_key", "left_semi"
        )
        self.history.replace_partition(
            ingest_date,
            _recompute_changed_baselines(affected_moments_df, literal(ingest_date)),
        )
        self.baselines.upsert(
            ingest_date, self.history.read([ingest_date]).drop(*_CHANGE_COUNT_COLUMNS)
        )
        commit_step(self.baselines.versions, ingest_date)


def _merge_minute_aggregates(terms: DataFrame) -> DataFrame:
    audit_date_exprs = (
        "min(inserted_on) AS inserted_on",
        "max(revised_on) AS revised_on",
    )
    merged_df = merge_partial_aggregates(
        terms, (*BUCKET_KEYS, "event_day"), audit_date_exprs
    )
    return merged_df.selectExpr("*", *mean_columns(merged_df))


def _recompute_changed_days(minutes_df: DataFrame, date_literal: str) -> DataFrame:
    moment_exprs = (
        f"{agg_function}(avg_{signal}) AS {prefix}_{signal}"
        for signal in BASELINE_SIGNALS
        for prefix, agg_function in (
            ("n", "count"),
            ("mean", "avg"),
            ("var", "var_pop"),
        )
    )
    daily_moments_df = minutes_df.groupBy(*_COMPONENT_DAY_KEYS).agg(
        *exprs(
            *moment_exprs,
            f"count_if(inserted_on = {date_literal}) AS inserted_minutes",
            f"count_if(inserted_on != {date_literal} AND revised_on = {date_literal}) AS updated_minutes",
            f"{date_literal} AS _ingest_date",
        )
    )
    return daily_moments_df.filter("inserted_minutes + updated_minutes > 0")


def _recompute_changed_baselines(
    daily_moments_df: DataFrame, date_literal: str
) -> DataFrame:
    """Compute each affected component's baseline by pooling its latest daily moments.

    Total variance is the sum of the within-day and between-day variance.
    """
    component_window = "OVER (PARTITION BY component_key)"
    next_event_day = "lead(event_day) OVER (PARTITION BY component_key ORDER BY event_day, _ingest_date)"
    pooled_mean_exprs = (
        f"try_divide(sum(n_{signal} * mean_{signal}) {component_window}, sum(n_{signal}) {component_window}) AS pooled_{signal}"
        for signal in BASELINE_SIGNALS
    )
    baseline_exprs = []
    for signal in BASELINE_SIGNALS:
        sum_of_squares = f"sum(n_{signal} * (var_{signal} + power(mean_{signal} - pooled_{signal}, 2)))"
        stddev = snap_to_zero(f"sqrt(try_divide({sum_of_squares}, sum(n_{signal})))")
        baseline_exprs += [
            f"max(pooled_{signal}) AS mean_{signal}",
            f"{stddev} AS std_{signal}",
        ]
    change_count_exprs = (
        f"sum(IF(_ingest_date = {date_literal}, {column}, 0)) AS {column}"
        for column in _CHANGE_COUNT_COLUMNS
    )
    return (
        daily_moments_df.selectExpr(
            "*", f"event_day <=> {next_event_day} AS superseded"
        )
        .filter("NOT superseded")
        .selectExpr("*", *pooled_mean_exprs)
        .groupBy("component_key")
        .agg(
            *exprs(
                *change_count_exprs, *baseline_exprs, f"{date_literal} AS _ingest_date"
            )
        )
    )
