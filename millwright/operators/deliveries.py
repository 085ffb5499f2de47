"""Freshness, latency and completeness monitoring for feeds.

Operators that take `readings_df` expect a union of several feeds, with a `feed` column.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from millwright.contracts import Contract
from millwright.functions.sql import exprs, literal, quote
from millwright.functions.times import (
    DAY,
    MINUTE,
    elapsed,
    parse_folder_date,
    detect_time_form,
    utc_day,
)
from millwright.operators.joins import lookup_join
from millwright.operators.ranking import exact_medians
from millwright.operators.standardize import typed_values
from millwright.scratch import materialize

FEED_DAY_KEY = ("feed", "event_day")

# 2^14 HyperLogLog registers give a standard error below 1%.
SKETCH_BITS = 14


def ingest_freshness(
    raw_df: DataFrame, contract: Contract, as_of: datetime
) -> DataFrame:
    """Return one row comparing the feed's lag at `as_of` with the contract's maximum lag.

    An empty feed is stale. The contract may measure freshness on a declared column, such as the
    device timestamp, instead of the ingest timestamp.
    """
    column_name = contract.freshness_column
    timestamp_expr = typed_values(raw_df, contract).get(column_name, quote(column_name))
    latest_df = raw_df.filter(f"{timestamp_expr} <= {literal(as_of)}").selectExpr(
        f"max({timestamp_expr}) AS last_ingest_ts"
    )
    return latest_df.selectExpr(
        f"{literal(contract.name)} AS feed",
        "last_ingest_ts",
        f"{elapsed('last_ingest_ts', literal(as_of))} AS lag_minutes",
        f"int({contract.max_lag_minutes}) AS max_lag_minutes",
        "(lag_minutes <= max_lag_minutes) IS NOT TRUE AS stale",
    )


def missed_deliveries(
    readings_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the dates with no deliveries for each known combination of feed and gateway."""
    if end_date < start_date:
        raise ValueError("the last expected day lies before the first")
    span_days = (end_date - start_date).days
    expected_dates = f"transform(sequence(0, {span_days}), days -> date_add({literal(start_date)}, days))"
    gateway = "coalesce(regexp_substr(_source_file, 'gw[0-9]+'), 'unknown')"
    date_in_range = (
        f"IF(day BETWEEN {literal(start_date)} AND {literal(end_date)}, day, NULL)"
    )
    gateway_dates_df = (
        readings_df.selectExpr("feed", "_source_file", "_ingest_date")
        .distinct()
        .selectExpr(
            "feed",
            f"{gateway} AS gateway",
            f"{parse_folder_date('_ingest_date')} AS day",
        )
        .groupBy("feed", "gateway")
        .agg(*exprs(f"collect_set({date_in_range}) AS delivered"))
    )
    feed_dates_df = (
        gateway_dates_df.selectExpr("feed", "explode_outer(delivered) AS day")
        .groupBy("feed")
        .agg(*exprs("collect_set(day) AS delivered_by_any"))
    )
    return (
        lookup_join(gateway_dates_df, feed_dates_df, ["feed"])
        .selectExpr(
            "*", f"explode(array_except({expected_dates}, delivered)) AS missing_date"
        )
        .selectExpr(
            "feed",
            "gateway",
            "missing_date",
            "NOT array_contains(delivered_by_any, missing_date) AS whole_feed",
            "array_min(filter(delivered, day -> day > missing_date)) AS next_delivery",
        )
    )


def arrival_delays(
    readings_df: DataFrame, late_threshold: timedelta = DAY
) -> DataFrame:
    """Compute ingestion latency statistics per feed and event day."""
    delays_df = materialize(
        readings_df.selectExpr(
            "feed",
            f"{utc_day('event_ts')} AS event_day",
            f"{elapsed('event_ts', '_ingest_ts')} AS delay",
            "_ingest_date",
        )
    )
    summary_df = delays_df.groupBy(*FEED_DAY_KEY).agg(
        *exprs(
            "count(*) AS readings",
            "count_if(delay < 0) AS ahead",
            f"count_if(delay > {literal(late_threshold / MINUTE)}) AS late",
            "max(delay) AS max_delay_minutes",
            "count(DISTINCT _ingest_date) AS ingest_dates",
        )
    )
    medians_df = exact_medians(delays_df, FEED_DAY_KEY, "delay", "median_delay_minutes")
    return summary_df.join(medians_df, list(FEED_DAY_KEY)).selectExpr(
        *FEED_DAY_KEY,
        "readings",
        "ahead",
        "late",
        "median_delay_minutes",
        "max_delay_minutes",
        "ingest_dates",
    )


def time_form_drift(readings_df: DataFrame) -> DataFrame:
    """Report timestamp format usage per feed and ingest date.

    `switched_sensors` counts previously seen sensors that are using a format for the first time.
    """
    format_expr = f"{detect_time_form('event_time', 'event_ts')} AS time_format"
    sensor_window = "PARTITION BY feed, sensor_id"
    usage_df = (
        readings_df.groupBy(*exprs("feed", "sensor_id", "_ingest_date", format_expr))
        .count()
        .selectExpr(
            "*",
            f"min(_ingest_date) OVER ({sensor_window}) AS sensor_since",
            f"min(_ingest_date) OVER ({sensor_window}, time_format) AS form_since",
        )
    )
    format_changed = "sensor_id IS NOT NULL AND sensor_since < _ingest_date AND form_since = _ingest_date"
    return (
        usage_df.groupBy("feed", "_ingest_date", "time_format")
        .agg(
            *exprs(
                "sum(count) AS readings",
                "count(sensor_id) AS sensors",
                f"count_if({format_changed}) AS switched_sensors",
            )
        )
        .selectExpr(
            "feed",
            "_ingest_date",
            "time_format",
            "readings",
            "readings / sum(readings) OVER (PARTITION BY feed, _ingest_date) AS share",
            "sensors",
            "switched_sensors",
        )
    )


def distinct_estimates(readings_df: DataFrame) -> DataFrame:
    """Estimate distinct uid and sensor counts per feed, daily and over a rolling 7-day window.

    Only fixed-size HyperLogLog sketches per feed and day are shuffled. The 7-day estimates are
    computed from unions of the daily sketches.
    """
    count_columns = {"uids": "uid", "sensors": "sensor_id"}
    # Hash the values first because the sketch would skip empty strings.
    sketches_df = readings_df.groupBy(
        *exprs("feed", f"{utc_day('event_ts')} AS event_day")
    ).agg(
        *exprs(
            "count(*) AS readings",
            *(
                f"hll_sketch_agg(xxhash64({c}), {SKETCH_BITS}) AS {c}"
                for c in count_columns.values()
            ),
        )
    )
    rolling_window = (
        "OVER (PARTITION BY feed ORDER BY unix_date(event_day) "
        "RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    )
    return sketches_df.selectExpr(
        *FEED_DAY_KEY,
        "readings",
        *(
            f"hll_sketch_estimate({sketch}) AS {name}"
            for name, sketch in count_columns.items()
        ),
        *(
            f"hll_sketch_estimate(hll_union_agg({sketch}) {rolling_window}) AS {name}_7d"
            for name, sketch in count_columns.items()
        ),
    )
