"""Mix sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, struct

from millwright.functions.sql import literal, literals, quote, unique_name
from millwright.llm.frames import (
    WORD_PATTERN,
    sanitize_text,
    uniform,
    with_struct_fields,
)
from millwright.operators.joins import lookup_join
from millwright.operators.ranking import with_row_number
from millwright.scratch import materialize_with_totals

# Takes one row per source (`source`, `source_size`) and adds a non-negative `weight`.
Weights = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using `default` for unlisted sources."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")
    cases = [
        f"IF(source <=> {literal(k)}, {float(v)}D, NULL)" for k, v in weights.items()
    ]
    weight_expr = f"coalesce({', '.join([*cases, literal(float(default))])})"
    return lambda sources_df: sources_df.withColumn("weight", expr(weight_expr))


def cyclic_weights(*cycle: float) -> Weights:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    if not cycle or min(cycle) < 0:
        raise ValueError("give at least one weight, and no negative one")

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_row_number(sources_df, [asc_nulls_last("source")], "place")
        weight_expr = (
            f"array({literals(map(float, cycle))})[int((place - 1) % {len(cycle)})]"
        )
        return ranked_df.selectExpr("source", "source_size", f"{weight_expr} AS weight")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of `total` times the corpus word count is split across sources by weight. Each source
    is capped at `max_repeats` times its own word count, and the excess is redistributed by weight.
    A source's sampling rate is its target divided by its size. Each document gets floor(rate)
    copies, plus one if a hash of the seed, id and text is below the fractional part of the rate.

    Adds `size` (word count), `source_size`, `target` and `copies`. Null or empty texts have size 0,
    and a source with no words has rate 0. Null is treated as its own source. Null ids are allowed.
    Duplicate rows are each counted and get the same number of copies. Empty input gives empty
    output.

    Documents are scanned twice. They are shuffled, using a salted join, only if the source table is
    too large to broadcast.
    """
    size = (
        f"bigint(regexp_count({sanitize_text(text_column)}, {literal(WORD_PATTERN)}))"
    )
    source = f"CAST({quote(source_column)} AS string)"
    sizes_df = docs.groupBy(expr(f"{source} AS source")).agg(
        expr(f"sum({size}) AS source_size")
    )
    targets_df = _compute_source_targets(weights(sizes_df), total, max_repeats)

    # Wrap the join key in an array to make the join null-safe: null array elements compare equal.
    join_key, stats = (
        unique_name(docs.columns, name) for name in ("_source", "_share")
    )
    rates_df = targets_df.selectExpr(
        f"array(source) AS {join_key}",
        f"struct(source_size, target, nvl(try_divide(target, source_size), 0) AS rate) AS {stats}",
    )
    joined_df = lookup_join(
        docs.withColumn(join_key, expr(f"array({source})")), rates_df, [join_key]
    )
    uniform_hash = uniform(f"{seed}L", quote(id_column), quote(text_column))
    plan_expr = f"""struct(
        {size} AS size, {stats}.source_size AS source_size, {stats}.target AS target,
        floor({stats}.rate) + int({uniform_hash} < {stats}.rate % 1) AS copies)"""
    return with_struct_fields(joined_df, expr(plan_expr)).drop(join_key, stats)


def mix_sources(docs: DataFrame, weights: Weights, **options: float | str) -> DataFrame:
    """Return the mixed corpus, with as many unchanged copies of each row as `plan_mix` assigns."""
    row_column = unique_name(docs.columns, "_row")
    plan_df = plan_mix(docs.withColumn(row_column, struct("*")), weights, **options)
    return plan_df.selectExpr(f"inline(array_repeat({row_column}, int(copies)))")


def _compute_source_targets(
    weighted_df: DataFrame, total: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increases the words per unit of weight until no additional source reaches its cap.
    """
    sources_df, totals = materialize_with_totals(
        weighted_df, words="nvl(sum(source_size), 0)"
    )
    cap = f"{max_repeats} * source_size"
    fill_level, prev_num_capped = 0.0, None
    while True:
        allocation = f"weight * {literal(fill_level)}"
        num_capped, capped_words, uncapped_weight = sources_df.selectExpr(
            f"count_if({allocation} >= {cap})",
            f"sum(IF({allocation} >= {cap}, {cap}, 0))",
            f"sum(IF({allocation} >= {cap}, 0, weight))",
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.withColumn("target", expr(f"least({allocation}, {cap})"))
        fill_level = max(
            fill_level, (total * totals["words"] - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped
