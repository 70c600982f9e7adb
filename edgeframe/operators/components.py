"""Connected components of an undirected link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.operators.skew import balanced_lookup_join, find_hot_keys
from edgeframe.runtime import StepLog, new_run_dir


def _signature(links: DataFrame) -> tuple:
    """Count and order-free digest of a link table, to see whether a round changed it."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _with_least(links: DataFrame, log: StepLog, name: str, step: int) -> DataFrame:
    """Add ``least``, the smaller of ``a`` and its smallest ``b``; an ``a`` with very many rows is split for the join."""
    least = log.write(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("n")), name, step)
    hot = find_hot_keys(least, ["a"], "n")
    return balanced_lookup_join(links, least.select("a", "least"), ["a"], spread=["b"], hot=hot)


def connected_components(edges: DataFrame, run_dir: str | None = None) -> DataFrame:
    """Smallest id reachable from each linked id: columns ``node`` and ``root``.

    The first two columns of ``edges`` are bigint ids; direction, repeats and
    self-links don't matter, and links with a null end are ignored. Ids without a
    link to another id are left out. Every round points nodes at smaller
    neighbours and roughly halves the depth of each tree, so long chains need a
    logarithmic number of rounds. Only a count and a digest reach Spark's driver.
    """
    spark = edges.sparkSession
    log = StepLog(spark, run_dir or new_run_dir(spark, "components"))
    a, b = (F.col(c) for c in edges.columns[:2])
    step = log.last("links")
    if step is None:
        step = 0
        log.write(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    links = log.read("links", step)
    before = _signature(links)
    while before[0]:
        step += 1
        both = links.union(links.select("b", "a"))
        large = _with_least(both, log, "large", step).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = log.write(large, "stars", step)
        small = _with_least(large, log, "small", step)
        ends = F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
        links = log.write(small.select(ends.alias("link")).select("link.*").where("a != b").distinct(), "links", step)
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def label_components(roots: DataFrame) -> DataFrame:
    """``node``, ``root``, and its component's ``largest`` id and ``size``, for every node, roots included."""
    members = roots.union(roots.select("root", "root").distinct())
    groups = members.groupBy("root").agg(F.max("node").alias("largest"), F.count("*").alias("size"))
    return balanced_lookup_join(members, groups, ["root"], spread=["node"], hot=find_hot_keys(groups, ["root"], "size"))
