"""Ranking and order statistics that avoid shuffling an entire group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import monotonically_increasing_id, row_number, shiftright

from millwright.functions.sql import exprs
from millwright.operators.joins import lookup_join
from millwright.scratch import materialize

SKETCH_ACCURACY = 5_000

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def top_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows, numbered in `place`. Each task emits at most `n` rows."""
    top_n = df.orderBy(*order).limit(n)
    return top_n.select(row_number().over(Window.orderBy(*order)).alias("place"), "*")


def with_row_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add a global, 1-based row number by `order` as column `name`.

    Rows are numbered within sorted partitions, so only the partition counts go to a single task.
    """
    ordered = materialize(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    with_partition_id = ordered.withColumn("_part", shiftright("_id", _ROW_BITS))
    partition_counts = with_partition_id.groupBy("_part").count()
    offsets = partition_counts.selectExpr(
        "_part", "sum(count) OVER (ORDER BY _part) - count AS _before"
    )
    return with_partition_id.join(offsets, "_part").selectExpr(
        "* EXCEPT (_id, _part, _before)",
        f"_before + _id % {2**_ROW_BITS} + 1 AS {name}",
    )


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the exact median of non-null `value`s per key, averaging the middle two if needed.

    Spark's `median` holds all of a group's distinct values in one task. Instead, a quantile sketch
    first bounds the median, with a margin of three times its rank error. Values outside the bounds
    are only counted, and the few inside are sorted. `df` is scanned twice.
    """
    values = df.selectExpr(*keys, f"double({value}) AS _value").filter(
        "_value IS NOT NULL"
    )
    margin = min(0.5, 3 / accuracy)
    bounds_expr = f"percentile_approx(_value, array({0.5 - margin}D, {0.5 + margin}D), {accuracy})"
    bounds = values.groupBy(*keys).agg(
        *exprs(f"{bounds_expr}[0] AS _low", f"{bounds_expr}[1] AS _high")
    )
    value_counts = (
        lookup_join(values, bounds, keys)
        .selectExpr(
            *keys,
            "CASE WHEN _value < _low THEN -1 WHEN _value > _high THEN 1 ELSE 0 END AS _side",
            "IF(_side = 0, _value, NULL) AS _value",
        )
        .groupBy(*keys, "_side", "_value")
        .count()
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cumulative_counts = value_counts.selectExpr(
        "*",
        f"sum(count) OVER ({partition_clause} ORDER BY _side, _value) AS _up_to",
        f"sum(count) OVER ({partition_clause}) AS _total",
    )
    middle_values = cumulative_counts.filter(
        "2 * _up_to >= _total AND 2 * (_up_to - count) <= _total"
    )
    checked_value = (
        "IF(_side = 0, _value, raise_error('the sketch did not bracket the median'))"
    )
    return middle_values.groupBy(*keys).agg(*exprs(f"avg({checked_value}) AS {name}"))


def with_dense_rank(
    df: DataFrame, keys: Sequence[str], score_col: str, prefix: str
) -> DataFrame:
    """Add the per-group descending dense rank `<prefix>_rank` and score sum `<prefix>_total`.

    Only a group's distinct scores are ranked, regardless of its row count. Keys match null-safely.
    """
    keyed = df.selectExpr("*", f"to_json(array({', '.join(keys)})) AS _group")
    ranks = (
        keyed.groupBy("_group", score_col)
        .count()
        .selectExpr(
            "_group",
            score_col,
            f"dense_rank() OVER (PARTITION BY _group ORDER BY {score_col} DESC) AS {prefix}_rank",
            f"sum({score_col} * count) OVER (PARTITION BY _group) AS {prefix}_total",
        )
    )
    return lookup_join(keyed, ranks, ["_group", score_col]).drop("_group")
