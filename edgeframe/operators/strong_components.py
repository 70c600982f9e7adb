"""Strongly connected components: groups of vertices that can all reach one another along directed edges.

Most graphs have one large component. It is found first, as all that a well-linked
vertex reaches and is reached from, which sends every edge once in each direction.
In what is left every vertex learns the smallest id that leads to it. Vertices with
the same such id are candidates for one component, which holds exactly those that
also lead back to it. All candidates are settled side by side; their vertices leave
the graph, and the search goes on with the rest. Vertices without an in-edge or
without an out-edge are components of their own and leave beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.operators.graph import vertices
from edgeframe.operators.relaxation import relax
from edgeframe.operators.skew import balanced_lookup_join, find_hot_keys, hot_keys_of
from edgeframe.runtime import StepLog, new_run_dir

TRIMS = 3  # layers of edge vertices taken off before each search


def _both_ends(edges: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Look up ``labels`` (``id`` and perhaps ``value``) at both ends of every edge; values come as ``src_value`` and ``dst_value``."""
    hot = {end: hot_keys_of(edges, [end]) for end in ("src", "dst")}  # counted before the joins, so that none runs twice
    for end, other in (("src", "dst"), ("dst", "src")):
        one = labels.withColumnsRenamed({"id": end, "value": f"{end}_value"})
        edges = balanced_lookup_join(edges, one, [end], how, spread=[other], hot=hot[end])
    return edges


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _component_of_hub(edges: DataFrame) -> DataFrame:
    """``id, value`` of the component around the vertex with most edges both in and out; ``value`` is its smallest id."""
    one, none = F.lit(1), F.lit(0)
    ends = F.explode(F.array(F.struct(F.col("src").alias("id"), one.alias("o"), none.alias("i")), F.struct(F.col("dst").alias("id"), none.alias("o"), one.alias("i"))))
    linked = edges.select(ends.alias("e")).groupBy("e.id").agg(F.least(F.sum("e.o"), F.sum("e.i")).alias("n"))
    hub = linked.orderBy(F.desc("n"), "id").first()["id"]
    start = edges.sparkSession.range(1).select(F.lit(hub).cast("bigint").alias("id"), F.lit(True).alias("value"))
    both = relax(edges, start).select("id").join(relax(_turned(edges), start).select("id"), "id")
    return both.withColumn("value", F.lit(both.agg(F.min("id")).first()[0]))


def strong_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id of its component, for every end of an edge.

    Repeated edges and self-loops change nothing. The number of rounds grows with
    the longest shortest path inside the graph, not with its size.
    """
    spark = edges.sparkSession
    log = StepLog(spark, new_run_dir(spark, "strong-components"))
    every = log.write(vertices(edges), "vertices")
    left, step = log.write(edges.where("src <> dst").select("src", "dst").distinct(), "edges"), 0
    if not left.isEmpty():
        step += 1
        found = log.write(_component_of_hub(left), "found", step)
        left = log.write(_both_ends(left, found.select("id"), "left_anti"), "edges", step)
    size = left.count()
    while size:
        for _ in range(TRIMS):
            step += 1
            entered, entering = left.select(F.col("dst").alias("src")).distinct(), left.select(F.col("src").alias("dst")).distinct()
            kept = balanced_lookup_join(left, entered, ["src"], "left_semi", spread=["dst"])
            left = log.write(balanced_lookup_join(kept, entering, ["dst"], "left_semi", spread=["src"]), "edges", step)
            before, size = size, left.count()
            if size == before:
                break
        if not size:
            break
        step += 1
        colours = log.write(relax(left, vertices(left).withColumn("value", F.col("id"))), "colours", step)
        inside = _both_ends(left, colours).where("src_value = dst_value")
        found = log.write(relax(_turned(inside), colours.where("id = value")), "found", step)
        left = log.write(_both_ends(left, found.select("id"), "left_anti"), "edges", step)
        size = left.count()
    if log.last("found") is None:
        return every.select("id", F.col("id").alias("component_id"))
    return every.join(log.read_all("found"), "id", "left").select("id", F.coalesce("value", "id").alias("component_id"))


def describe_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_size`` and ``closed`` (no edge leaves the component) to every vertex of ``components``."""
    hot = {end: hot_keys_of(edges, [end]) for end in ("src", "dst")}
    source, target = (components.toDF(end, f"{end}_value") for end in ("src", "dst"))
    entered = balanced_lookup_join(edges.select("src", "dst"), source, ["src"], spread=["dst"], hot=hot["src"]).select("dst", "src_value").distinct()
    leaving = balanced_lookup_join(entered, target, ["dst"], spread=["src_value"], hot=hot["dst"]).where("src_value <> dst_value")
    sizes = components.groupBy("component_id").agg(F.count("*").alias("component_size"))
    open_ones = leaving.select(F.col("src_value").alias("component_id"), F.lit(False).alias("closed")).distinct()
    groups = sizes.join(open_ones, "component_id", "left").select("component_id", "component_size", F.coalesce("closed", F.lit(True)).alias("closed"))
    hot = find_hot_keys(sizes, ["component_id"], "component_size")
    return balanced_lookup_join(components, groups, ["component_id"], spread=["id"], hot=hot).select("id", "component_id", "component_size", "closed")
