"""Window operations for time series with skewed keys.

A window over an entire series would put a hot key in a single task. These operators instead
partition by time block, which distributes the work across the cluster, and then combine the blocks
using at most two rows from each. Results do not depend on the block length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwright.functions.sql import exprs
from millwright.functions.times import DAY, HOUR, to_micros
from millwright.operators.joins import union_all

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def block_number(timestamp: str, length: timedelta) -> str:
    """Return SQL for the index of the time block containing `timestamp`."""
    epoch_micros = f"unix_micros({timestamp})"
    return f"(({epoch_micros} - pmod({epoch_micros}, {to_micros(length)})) div {to_micros(length)})"


def _block_window(keys: Sequence[str], order: str) -> str:
    return f"PARTITION BY _block, {', '.join(keys)} ORDER BY {order}"


def _boundary_window(keys: Sequence[str], order: str) -> str:
    """Return a window spec that spans blocks only for boundary rows (null `_inner_block`)."""
    return f"PARTITION BY {', '.join(keys)}, _inner_block ORDER BY {order}"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregations: Mapping[str, tuple[str, str]],
    block: timedelta = DAY,
) -> DataFrame:
    """Add running aggregates per key, up to and including each row's timestamp.

    `aggregations` maps each output column to (`sum`, `min` or `max`, expression). `df` is scanned
    twice, and `time_col` must not contain nulls.
    """
    inputs = df.selectExpr(
        "*",
        f"{block_number(time_col, block)} AS _block",
        *(f"{expression} AS {name}" for name, (_, expression) in aggregations.items()),
    )
    agg_exprs = {
        name: f"{agg_func}({name})" for name, (agg_func, _) in aggregations.items()
    }
    prior_blocks_window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY _block {_PRECEDING_ROWS_FRAME}"
    )
    carryover = (
        inputs.groupBy(*keys, "_block")
        .agg(*exprs(*(f"{agg_expr} AS {name}" for name, agg_expr in agg_exprs.items())))
        .selectExpr(
            *keys,
            "_block",
            *(
                f"{agg_expr} OVER ({prior_blocks_window}) AS {name}"
                for name, agg_expr in agg_exprs.items()
            ),
        )
    )
    # The carryover row from prior blocks has a null timestamp, so it sorts first in its block.
    running_window = _block_window(keys, f"{time_col} NULLS FIRST")
    running_cols = {
        name: expr(f"{agg_expr} OVER ({running_window})")
        for name, agg_expr in agg_exprs.items()
    }
    combined = union_all([inputs, carryover]).withColumns(running_cols)
    return combined.filter(f"{time_col} IS NOT NULL").drop("_block")


def with_lag(
    df: DataFrame, keys: Sequence[str], order: str, block: str, value: str, name: str
) -> DataFrame:
    """Add the previous row's `value` per key as column `name`. `order` must have no ties.

    `block` is a non-null SQL expression that splits the ordered rows into contiguous ranges.
    """
    block_window = _block_window(keys, order)
    is_first, is_last = (
        f"{func}(_block) OVER ({block_window}) IS NULL" for func in ("lag", "lead")
    )
    lagged = df.selectExpr("*", f"{block} AS _block").selectExpr(
        "*",
        f"lag({value}) OVER ({block_window}) AS _neighbour",
        f"{is_first} AS _opens_block",
        f"IF({is_first} OR {is_last}, NULL, _block) AS _inner_block",
    )
    cross_block_lag = f"lag({value}) OVER ({_boundary_window(keys, order)})"
    return lagged.selectExpr(
        "* EXCEPT (_block, _neighbour, _opens_block, _inner_block)",
        f"IF(_opens_block, {cross_block_lag}, _neighbour) AS {name}",
    )


def with_lag_or_lead(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    name: str,
    later: bool = False,
    block: timedelta = HOUR,
) -> DataFrame:
    """Add the lag of `value` per key as column `name`, or the lead if `later` is true.

    Timestamps must be unique within a key.
    """
    order = f"{time_col} DESC" if later else time_col
    return with_lag(df, keys, order, block_number(time_col, block), value, name)


def _partial_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, min_length: int, block: timedelta
) -> DataFrame:
    """Find runs within each block that reach `min_length` or may cross a block boundary."""
    over_block = f"OVER ({_block_window(keys, time_col)})"
    endpoints = (
        df.selectExpr("*", f"{block_number(time_col, block)} AS _block")
        .selectExpr(
            "*",
            f"row_number() {over_block} AS _position",
            f"(run_value = lag(run_value) {over_block}) IS NOT TRUE AS _opens",
            f"(run_value = lead(run_value) {over_block}) IS NOT TRUE AS _closes",
            f"lead({time_col}) {over_block} IS NULL AS _closes_block",
        )
        .filter("_opens OR _closes")
        .filter(
            f"_opens != _closes OR _position = 1 OR _closes_block OR {min_length} <= 1"
        )
    )
    # Only the first and last point of each partial run remain. Collapse them into one row.
    return (
        endpoints.selectExpr(
            "*",
            f"IF(_opens, {time_col}, lag({time_col}) {over_block}) AS run_start",
            f"IF(_opens, _position, lag(_position) {over_block}) AS _start_position",
        )
        .filter("_closes")
        .selectExpr(
            *keys,
            "run_value",
            "run_start",
            "_start_position",
            f"{time_col} AS run_end",
            "_position - _start_position + 1 AS run_length",
            "IF(_start_position = 1 OR _closes_block, NULL, _block) AS _inner_block",
        )
        .filter(f"_inner_block IS NULL OR run_length >= {min_length}")
    )


def find_constant_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    min_length: int = 1,
    block: timedelta = HOUR,
) -> DataFrame:
    """Find maximal runs of at least `min_length` consecutive rows with the same value.

    Returns the keys, `run_start`, `run_end`, `run_length` and `run_value`. A null value belongs to
    no run and ends the current one. Timestamps must be unique within a key.
    """
    values = df.selectExpr(*keys, time_col, f"{value} AS run_value")
    partial_runs = _partial_runs(values, keys, time_col, min_length, block)
    boundary_window = _boundary_window(keys, "run_start")
    is_continuation = (
        f"_start_position = 1 AND run_value = lag(run_value) OVER ({boundary_window})"
    )
    return (
        partial_runs.selectExpr("*", f"({is_continuation}) IS NOT TRUE AS _opens_run")
        .selectExpr("*", f"count_if(_opens_run) OVER ({boundary_window}) AS _run")
        .groupBy(*keys, "_inner_block", "_run", "run_value")
        .agg(
            *exprs(
                "min(run_start) AS run_start",
                "max(run_end) AS run_end",
                "sum(run_length) AS run_length",
            )
        )
        .filter(f"run_value IS NOT NULL AND run_length >= {min_length}")
        .selectExpr(*keys, "run_start", "run_end", "run_length", "run_value")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    aggregations: Mapping[str, str],
    block: timedelta = DAY,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart.

    Zero-length intervals are supported. `aggregations` maps each additional column to `sum`, `min`
    or `max`. The result has the input's columns and can be merged again with more intervals.
    """
    bounds = (f"min({start_col}) AS {start_col}", f"max({end_col}) AS {end_col}")
    agg_exprs = exprs(
        *bounds,
        *(
            f"{agg_func}({column}) AS {column}"
            for column, agg_func in aggregations.items()
        ),
    )

    def sessionize(df: DataFrame, partition_col: str) -> DataFrame:
        window = f"PARTITION BY {', '.join(keys)}, {partition_col} ORDER BY {start_col}"
        cutoff = f"unix_micros(max({end_col}) OVER ({window} {_PRECEDING_ROWS_FRAME})) + {to_micros(max_gap)}"
        return (
            df.selectExpr(
                "*", f"(unix_micros({start_col}) <= {cutoff}) IS NOT TRUE AS _opens"
            )
            .selectExpr("*", f"count_if(_opens) OVER ({window}) AS _chain")
            .groupBy(*keys, partition_col, "_chain")
            .agg(*agg_exprs)
            .drop("_chain")
        )

    # Intervals starting in the same `max_gap`-wide bucket always merge, so combine them map-side.
    bucket_expr = block_number(start_col, max(max_gap, timedelta.resolution))
    pre_aggregated = intervals.groupBy(*exprs(*keys, f"{bucket_expr} AS _slot")).agg(
        *agg_exprs
    )

    # Replicate each interval to every block it overlaps, but count its values only in the first.
    first_block = block_number(start_col, block)
    last_block = block_number(end_col, block)
    exploded = pre_aggregated.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS _block"
    )
    first_block_values = {
        name: expr(f"IF(_block = {first_block}, {name}, NULL)") for name in aggregations
    }
    partial_intervals = sessionize(exploded.withColumns(first_block_values), "_block")

    is_near_boundary = (
        f"unix_micros({start_col}) - {to_micros(max_gap)} < _block * {to_micros(block)} "
        f"OR unix_micros({end_col}) + {to_micros(max_gap)} >= (_block + 1) * {to_micros(block)}"
    )
    partial_intervals = partial_intervals.selectExpr(
        "*", f"IF({is_near_boundary}, NULL, _block) AS _inner_block"
    )
    return sessionize(partial_intervals, "_inner_block").selectExpr(
        *keys, start_col, end_col, *aggregations
    )
