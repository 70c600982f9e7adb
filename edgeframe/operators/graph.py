"""Graph preparation over an edge table ``src long, dst long, weight double``.

Every operator is declarative DataFrame algebra: aggregations run with
map-side partial aggregation, so a hub source is pre-aggregated in every task
before the shuffle, and lookups against one-row-per-vertex tables go through
:mod:`edgeframe.operators.skew` when the big side can be skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.operators.skew import balanced_lookup_join, find_hot_keys, hot_keys_of
from edgeframe.runtime import checkpoint


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Remove rows with ``src = dst``; repeated rows and parallel edges stay."""
    return edges.where(F.col("src") != F.col("dst"))


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids found at either end of an edge: ``id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """Rows per source, parallel and repeated rows counted: ``id, out_degree``."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Rows and total weight into every vertex, zero for none: ``id, in_degree, in_weight``."""
    incoming = edges.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_degree"), F.sum("weight").alias("in_weight")
    )
    return vertices(edges).join(incoming, "id", "left").select(
        "id",
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("in_weight", F.lit(0.0)).alias("in_weight"),
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Out-edges grouped per source and sorted by (dst, weight): ``id, neighbours``.

    The list of a hub holds all of its out-edges; it is the requested output,
    so no algorithm in this package routes its work through these arrays.
    """
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("dst", "weight"))).alias("neighbours")
    )


def parallel_edge_totals(edges: DataFrame) -> DataFrame:
    """One row per distinct (src, dst): ``src, dst, n_edges, total_weight``."""
    return edges.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n_edges"), F.sum("weight").alias("total_weight")
    )


def checked_weight() -> Column:
    """The ``weight`` column; a null, NaN, infinite or negative one ends the job with an error that names it."""
    weight = F.col("weight").cast("double")
    fine = F.coalesce((weight >= 0) & (weight < float("inf")), F.lit(False))
    message = F.concat(F.lit("edge weight must be finite and not negative, but is "), F.coalesce(weight.cast("string"), F.lit("null")))
    return F.when(fine, weight).otherwise(F.raise_error(message).cast("double"))


def total_weight(weight: Column | str) -> Column:
    """Sum of a source's out-weights; an error if it is zero, as no edge could be followed then."""
    total = F.sum(weight)
    return F.when(total > 0, total).otherwise(F.raise_error(F.lit("the out-weights of a vertex sum to zero")).cast("double"))


def transition_matrix(edges: DataFrame) -> DataFrame:
    """Row-normalised transition probabilities: ``src, dst, prob``.

    Parallel rows add up first; each pair is then divided by its source's total
    out-weight. The join of pairs to source totals splits hub sources into pieces.
    Pairs and totals are checkpointed, so neither is computed twice.
    """
    pairs = checkpoint(edges.groupBy("src", "dst").agg(F.sum(checked_weight()).alias("w")))
    totals = checkpoint(pairs.groupBy("src").agg(total_weight("w").alias("out_weight"), F.count("*").alias("n_pairs")))
    hot = find_hot_keys(totals, ["src"], "n_pairs")
    joined = balanced_lookup_join(pairs, totals, ["src"], "inner", spread=["dst"], hot=hot)
    return joined.select("src", "dst", (F.col("w") / F.col("out_weight")).alias("prob"))


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """Vertices that are never a source: ``id``."""
    sources = edges.select(F.col("src").alias("id")).distinct()
    return vertices(edges).join(sources, "id", "left_anti")


def symmetrize(edges: DataFrame) -> DataFrame:
    """Every edge in both directions, once: ``src, dst``."""
    fwd = edges.select("src", "dst")
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return fwd.unionByName(back).distinct()


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row: ``n_vertices`` (distinct ends) and ``max_weight`` (largest single row)."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"), "weight")
    return ends.agg(
        F.count_distinct("id").cast("bigint").alias("n_vertices"), F.max("weight").alias("max_weight")
    )


def remove_vertices(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose two ends are both outside ``ids`` (a table with column ``id``)."""
    drop_src = ids.select(F.col("id").alias("src")).distinct()
    drop_dst = ids.select(F.col("id").alias("dst")).distinct()
    hot_dst = hot_keys_of(edges, ["dst"])  # counted on the input, so the first join runs only once
    kept = balanced_lookup_join(edges, drop_src, ["src"], "left_anti", spread=["dst"])
    return balanced_lookup_join(kept, drop_dst, ["dst"], "left_anti", spread=["src"], hot=hot_dst)


def vertex_degree_profile(edges: DataFrame) -> DataFrame:
    """Per vertex: out/in degree and weight, distinct out-targets and the dangling flag."""
    out = edges.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_degree"),
        F.sum("weight").alias("out_weight"),
        F.count_distinct("dst").alias("n_out_targets"),
    )
    inc = edges.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_degree"), F.sum("weight").alias("in_weight")
    )
    v = vertices(edges).join(out, "id", "left").join(inc, "id", "left")
    return v.select(
        "id",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("out_weight", F.lit(0.0)).alias("out_weight"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("in_weight", F.lit(0.0)).alias("in_weight"),
        F.coalesce("n_out_targets", F.lit(0)).cast("bigint").alias("n_out_targets"),
        F.col("out_degree").isNull().alias("dangling"),
    )
