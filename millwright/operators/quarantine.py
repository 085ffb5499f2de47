"""Summaries and samples of quarantined rows. Input is checked readings with a `feed` column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwright.functions.sql import exprs

_SAMPLE_COLUMNS = ("uid", "sensor_id", "event_time", "_source_file")


def reason_summary(checked_readings: DataFrame) -> DataFrame:
    """Count affected rows per feed, ingest date and reason, and those with no other reason.

    Valid rows are aggregated under a null reason, so one scan also yields the denominators.
    """
    reason_counts = (
        checked_readings.selectExpr(
            "feed",
            "_ingest_date",
            "sensor_id",
            "size(_quarantine_reason) AS reasons",
            "posexplode_outer(_quarantine_reason) AS (position, reason)",
        )
        .groupBy("feed", "_ingest_date", "reason")
        .agg(
            *exprs(
                "count(*) AS readings",
                "count_if(reasons = 1) AS only_reason",
                "count(DISTINCT IF(reason IS NULL, NULL, sensor_id)) AS sensors",
                "count_if(coalesce(position, 0) = 0) AS first_mentions",
            )
        )
    )
    return reason_counts.selectExpr(
        "* EXCEPT (first_mentions)",
        "readings / sum(first_mentions) OVER (PARTITION BY feed, _ingest_date) AS share",
    ).filter("reason IS NOT NULL")


def review_sample(
    checked_readings: DataFrame, size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of up to `size` quarantined rows per feed and first reason.

    Each row gets an exponentially distributed sort key from a hash of its content, and the smallest
    are selected. The sample depends only on the data and seed, not on partitioning or task retries.

    Duplicate rows need independent sort keys. Of n duplicates, only the `size` smallest can be
    selected, and the k-th order statistic equals the previous one plus an exponential variate
    divided by n - k + 1. Only those keys are generated, regardless of the number of duplicates.
    """
    stratum_keys = ("feed", "reason")
    distinct_rows = (
        checked_readings.filter("NOT _is_valid")
        .groupBy(*exprs("feed", "_quarantine_reason[0] AS reason", *_SAMPLE_COLUMNS))
        .count()
    )
    row_json = f"to_json(array(feed, reason, {', '.join(_SAMPLE_COLUMNS)}))"
    uniform = (
        f"(shiftrightunsigned(xxhash64({seed}L, content, k), 11) + 0.5D) / power(2, 53)"
    )
    sort_key = f"aggregate(sequence(1L, copy), 0D, (time, k) -> time - ln({uniform}) / (count - k + 1))"
    sample_window = "PARTITION BY feed, reason ORDER BY wait, content, copy"
    sampled = (
        distinct_rows.selectExpr(
            "*",
            f"{row_json} AS content",
            f"explode(sequence(1L, least(count, {size}))) AS copy",
        )
        .selectExpr("*", f"{sort_key} AS wait")
        .selectExpr(
            *stratum_keys,
            *_SAMPLE_COLUMNS,
            f"row_number() OVER ({sample_window}) AS sample_no",
        )
        .filter(f"sample_no <= {size}")
    )
    stratum_sizes = distinct_rows.groupBy(*stratum_keys).agg(
        *exprs("sum(count) AS stratum_rows")
    )
    joined = sampled.join(stratum_sizes, list(stratum_keys))
    return joined.selectExpr(
        *stratum_keys, "sample_no", "stratum_rows", *_SAMPLE_COLUMNS
    )
