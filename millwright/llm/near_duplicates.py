"""Near-duplicate document clustering with b-bit MinHash.

Identical shingle sets are deduplicated before the search. Sets that share an LSH band bucket become
candidates, are filtered by signature bit counts, and are verified against the full sets.
A bucket is never expanded into all of its pairs:

1. Compare each member with the bucket's most central member. This links most of a duplicate
   cluster in linear time, regardless of its size.
2. Only pairs still in different components can change the result, so prune members that share too
   few shingles with other components, such as pages that only have a footer in common.
3. Filter and verify the remaining candidates in tiles of bounded size, emitting only edges.

Each set has a surrogate key, `serial`, so joins stay one-to-one even when many rows share an id.
Per-bucket aggregates are materialized before being joined back, so AQE can split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)

from millwright.functions.sql import exprs, quote, unique_name
from millwright.llm.arrays import chunked_udf
from millwright.llm.components import connected_components
from millwright.llm.frames import sanitize_text, with_struct_fields
from millwright.llm.minhash import SKETCH_SCHEMA, MinHash
from millwright.scratch import materialize
from millwright.session import setting

_TILE_SIDE = 500
# Each step materializes its output, so its shuffle files can be cleaned up afterwards.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return only `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    The component id is the smallest integer id in a connected component of similar texts, and that
    document is kept. Rows with a null id, null text or no words are never linked and are always
    kept. Rows that share an id are treated as one document with the edges of all its texts. Empty
    input returns no rows.
    """
    texts = docs.selectExpr(
        f"bigint({quote(id_column)}) node", f"{sanitize_text(text_column)} text"
    )
    texts = texts.withColumn("wording", xxhash64("text"))
    with setting(docs.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        sketch_udf = chunked_udf(minhash.sketches, SKETCH_SCHEMA)
        sketches = materialize(
            with_struct_fields(texts, sketch_udf("text")).drop("text")
        )
        components = _components(texts, sketches, minhash)
    return sketches.join(components, "node", "left").selectExpr(
        "node AS doc_id",
        "n_shingles",
        "nvl(component, node) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows that `group_near_duplicates` keeps, unchanged.

    Rows with the same id and text are deduplicated deterministically.
    """
    groups = group_near_duplicates(
        docs, minhash, id_column=id_column, text_column=text_column
    )
    dup_col, rank_col = (unique_name(docs.columns, name) for name in ("_lost", "_turn"))
    duplicate_ids = groups.filter("NOT kept").selectExpr(f"doc_id AS {dup_col}")
    doc_id = col(quote(id_column))
    retained = docs.join(duplicate_ids, doc_id == col(dup_col), "left_anti")
    tiebreaker = to_json(struct(*map(quote, docs.drop(text_column).columns)))
    window = Window.partitionBy(doc_id, xxhash64(quote(text_column))).orderBy(
        tiebreaker
    )
    return (
        retained.withColumn(rank_col, row_number().over(window))
        .filter(f"{rank_col} = 1")
        .drop(rank_col)
    )


def _components(texts: DataFrame, sketches: DataFrame, minhash: MinHash) -> DataFrame:
    valid_sketches = sketches.filter("node IS NOT NULL AND n_shingles > 0")
    by_set = valid_sketches.groupBy("set_id", "n_shingles", "signature", "buckets")
    sets = by_set.agg(expr("min(struct(node, wording)) AS first"))
    sets = materialize(
        sets.selectExpr(
            "* EXCEPT (first)", "first.*", "monotonically_increasing_id() AS serial"
        )
    )
    representatives = sets.selectExpr("set_id", "node AS other")
    exact_edges = valid_sketches.join(representatives, "set_id").select("node", "other")

    members = _bucket_members(sets)
    shingle_udf = chunked_udf(minhash.shingle_sets, "array<long>")
    # The members table grows with the corpus, so it must not be broadcast.
    member_keys = members.select("serial", "node", "wording").hint("merge")
    member_texts = (
        texts.join(member_keys, ["node", "wording"]).select("serial", "text").distinct()
    )
    shingles = materialize(
        member_texts.select("serial", shingle_udf("text").alias("shingles"))
    )
    edges = _links_to_centres(members, shingles, minhash)
    components = connected_components(exact_edges.union(edges))

    candidates = _find_link_candidates(members, components, shingles, minhash)
    edges = _find_cross_component_edges(candidates, shingles, minhash)
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def _bucket_members(sets: DataFrame) -> DataFrame:
    """Return sets that share a bucket, with those `buckets` and their total size, `centrality`."""
    entries = sets.selectExpr("serial", "explode(buckets) AS bucket")
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    aggregates = exprs("collect_set(bucket) AS buckets", "sum(count) AS centrality")
    members = entries.join(shared_buckets, "bucket").groupBy("serial").agg(*aggregates)
    return materialize(members.join(sets.drop("set_id", "buckets"), "serial"))


def _candidate_pair_predicate(minhash: MinHash, max_overlap_field: str) -> str:
    """Build a SQL filter on members `a` and `b` from their overlap bounds and signatures."""
    bound = f"least(a.{max_overlap_field}, b.{max_overlap_field})"
    return (
        f"{minhash.suffices(bound, 'a.n_shingles', 'b.n_shingles')} "
        f"AND {minhash.estimate('a.signature', 'b.signature')} >= {minhash.least_estimate}D"
    )


def _jaccard_predicate(minhash: MinHash) -> str:
    """Build SQL that checks the full sets `a_set` and `b_set` against the Jaccard threshold."""
    return minhash.suffices(
        "size(array_intersect(a_set, b_set))", "size(a_set)", "size(b_set)"
    )


def _links_to_centres(
    members: DataFrame, shingles: DataFrame, minhash: MinHash
) -> DataFrame:
    entries = members.selectExpr(
        "explode(buckets) AS bucket",
        "struct(centrality, node, serial, n_shingles, signature) AS a",
    )
    centres = materialize(entries.groupBy("bucket").agg(F.max("a").alias("b")))
    candidates = entries.join(centres, "bucket").filter("a.serial != b.serial")
    pairs = candidates.filter(
        _candidate_pair_predicate(minhash, "n_shingles")
    ).selectExpr(
        "a.node", "b.node AS centre", "a.serial AS a_serial", "b.serial AS b_serial"
    )
    # Join the centre last, so that a skewed centre's pairs are split based on their full size.
    with_member_set = pairs.distinct().join(
        shingles.toDF("a_serial", "a_set"), "a_serial"
    )
    with_both_sets = with_member_set.join(
        shingles.toDF("b_serial", "b_set"), "b_serial"
    )
    return with_both_sets.filter(_jaccard_predicate(minhash)).select("node", "centre")


def _mixed_bucket_members(members: DataFrame) -> DataFrame:
    """Return each `member` of every multi-component `bucket`, with the bucket's tile grid.

    Every cross-component pair has a member outside the `largest` component. The grid therefore
    crosses `height` partitions of those members with `width` partitions of all members.
    """
    entries = members.selectExpr("explode(buckets) AS bucket", "struct(*) AS member")
    component_sizes = entries.groupBy("bucket", "member.component").count()
    grid_exprs = exprs(
        "max_by(component, count) AS largest",
        f"ceil((sum(count) - max(count)) / {_TILE_SIDE}) AS height",
        f"ceil(sum(count) / {_TILE_SIDE}) AS width",
    )
    grids = materialize(
        component_sizes.groupBy("bucket").agg(*grid_exprs).filter("height > 0")
    )
    return entries.join(grids, "bucket")


def _find_link_candidates(
    members: DataFrame, components: DataFrame, shingles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return members that could still link to another `component`, with their `reach`.

    `reach` is an upper bound on overlap: the member's shingle count minus some of the shingles
    exclusive to its component. Each exclusive shingle is subtracted only from the first and last
    member containing it. This needs just one aggregation, in which very frequent shingles are
    combined map-side before the shuffle.
    """
    assigned = members.join(components, "node", "left")
    assigned = assigned.withColumn("component", coalesce("component", "node"))
    unresolved = (
        _mixed_bucket_members(assigned)
        .select("member.serial", "member.component")
        .distinct()
    )
    sets = unresolved.join(shingles, "serial")
    exploded = sets.selectExpr("serial", "component", "explode(shingles) AS shingle")
    shingle_stats = exploded.groupBy("shingle").agg(
        *exprs(
            "min(component) = max(component) AS own",
            "array(min(serial), max(serial)) AS ends",
        )
    )
    deductions = shingle_stats.filter("own").selectExpr(
        "explode(array_distinct(ends)) AS serial", "-1 AS change"
    )
    deltas = deductions.union(sets.select("serial", size("shingles")))
    bounds = deltas.groupBy("serial").agg(F.sum("change").alias("reach"))
    candidates = assigned.join(bounds, "serial").filter(
        f"100 * reach >= {minhash.percent} * n_shingles"
    )
    return materialize(candidates.drop("centrality", "node", "wording"))


def _find_cross_component_edges(
    candidates: DataFrame, shingles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between components, comparing each pair only in its first shared bucket.

    A member's full set is sent to a tile once, and only if it has a candidate match there.
    """
    mixed_members = _mixed_bucket_members(candidates)
    left_df = mixed_members.filter("member.component != largest").selectExpr(
        "member AS a",
        "explode(transform(sequence(0, width - 1), "
        "x -> array(bucket, x, pmod(xxhash64(member.serial), height)))) AS a_tile",
    )
    right_df = mixed_members.selectExpr(
        "member AS b",
        "largest",
        "explode(transform(sequence(0, height - 1), "
        "y -> array(bucket, pmod(xxhash64(member.serial), width), y))) AS b_tile",
    )
    is_candidate = expr(
        f"""a_tile = b_tile AND (b.component = largest OR b.component < a.component)
        AND {_candidate_pair_predicate(minhash, "reach")}
        AND a_tile[0] = array_min(array_intersect(a.buckets, b.buckets))"""
    )

    def attach_shingles(side: str, df: DataFrame, other_df: DataFrame) -> DataFrame:
        sets = shingles.toDF(f"{side}_serial", f"{side}_set")
        matched = df.join(other_df, is_candidate, "left_semi")
        return matched.join(sets, expr(f"{side}.serial = {side}_serial"))

    # Use a left join so that a full tile is split on the left side only. An inner join would be
    # split on both sides and read each set many times.
    pairs = attach_shingles("a", left_df, right_df).join(
        attach_shingles("b", right_df, left_df),
        is_candidate & expr(_jaccard_predicate(minhash)),
        "left",
    )
    return materialize(
        pairs.selectExpr("a.component AS a", "b.component AS b")
    ).dropna()
