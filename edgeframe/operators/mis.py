"""Seeded maximal independent set (Luby's rounds) over an undirected edge table.

Round r draws ``priority = md5('<seed>:<r>:<id>')`` for every undecided vertex
and compares ``(priority, id)`` pairs, so ties go to the larger id. A vertex
whose pair beats every undecided neighbour joins the set, also when it has no
undecided neighbour left; its undecided neighbours are excluded. Both leave
the graph. Draws depend only on seed, round and id, so the result does not
depend on partitioning or row order, and a resumed run draws what an
uninterrupted one would have drawn.

A priority follows from seed, round and id alone, so each edge row tells by
itself which end beats the other, without a join. A round finds the unbeaten
vertices, joins the edges to them to find the excluded neighbours, and writes
two tables: the vertices it decided, and the edges between those still
undecided. So later rounds touch only what is left. Hub vertices have their edge
rows split into pieces for these joins (see :mod:`.skew`).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeframe.functions.hashing import priority as draw
from edgeframe.operators.graph import remove_vertices
from edgeframe.operators.skew import MAX_HOT_KEYS, PIECE_ROWS, HotKeys, add_salt, balanced_lookup_join, fan_out, find_hot_keys, hot_keys_of
from edgeframe.runtime import StepLog, new_run_dir, own_run_dir

SEED = 42
MAX_ROUNDS = 100


def undirected_simple(pairs: DataFrame, a: str = "src", b: str = "dst", group_cols: list[str] | None = None) -> DataFrame:
    """Symmetric simple graph from pairs: nulls and self-loops dropped, each edge once per direction."""
    g = list(group_cols or [])
    clean = pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    fwd = clean.select(*g, F.col(a).alias("src"), F.col(b).alias("dst"))
    back = clean.select(*g, F.col(b).alias("src"), F.col(a).alias("dst"))
    return fwd.unionByName(back).distinct()


def random_priorities(vertices: DataFrame, seed: int = SEED, round_no: int = 1) -> DataFrame:
    """``id, priority``: the seeded draw of each vertex in the given round."""
    return vertices.select("id", draw(seed, round_no, F.col("id")).alias("priority"))


def _beats(priority: Column, vertex: Column, other_priority: Column, other: Column) -> Column:
    """Whether ``vertex`` beats ``other``: the larger priority wins, and the larger id on a tie."""
    return (priority > other_priority) | ((priority == other_priority) & (vertex > other))


def _as_ends(hubs: HotKeys, group_cols: list[str]) -> tuple[HotKeys, HotKeys]:
    """The hub table keyed by ``src`` and by ``dst``; a symmetric graph has the same hubs at both ends."""
    return tuple(HotKeys(hubs.table.withColumnRenamed("id", end), [*group_cols, end], hubs.piece_rows) for end in ("src", "dst"))


def local_maxima(priorities: DataFrame, sym_edges: DataFrame) -> DataFrame:
    """Vertices whose (priority, id) beats every neighbour present in ``priorities``: ``id``."""
    hot_src, hot_dst = _as_ends(hot_keys_of(sym_edges.select(F.col("src").alias("id")), ["id"]), [])
    edges = add_salt(add_salt(sym_edges.select("src", "dst"), hot_src, ["dst"], "s_src"), hot_dst, ["src"], "s_dst")
    p_src = fan_out(priorities.select(F.col("id").alias("src"), F.col("priority").alias("p_src")), hot_src, "s_src")
    p_dst = fan_out(priorities.select(F.col("id").alias("dst"), F.col("priority").alias("p_dst")), hot_dst, "s_dst")
    drawn = edges.join(p_dst, ["dst", "s_dst"]).join(p_src, ["src", "s_src"])
    beaten = drawn.where(_beats(F.col("p_dst"), F.col("dst"), F.col("p_src"), F.col("src"))).select(F.col("src").alias("id")).distinct()
    return priorities.select("id").join(beaten, "id", "left_anti")


def neighbours_of(sym_edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct vertices adjacent to one of ``ids`` (column ``id``): ``id``."""
    hit = balanced_lookup_join(sym_edges, ids.select(F.col("id").alias("src")).distinct(), ["src"], "left_semi", spread=["dst"])
    return hit.select(F.col("dst").alias("id")).distinct()


@dataclass
class MisRun:
    """Membership of every vertex decided so far, and where the run keeps its rounds."""

    members: DataFrame  # group columns + id, in_set, decided_round
    rounds: int
    run_dir: str
    finished: bool


def maximal_independent_set(
    sym_edges: DataFrame,
    seed: int = SEED,
    max_rounds: int = MAX_ROUNDS,
    group_cols: list[str] | None = None,
    run_dir: str | None = None,
    round_budget: int | None = None,
    piece_rows: int = PIECE_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> MisRun:
    """Seeded MIS of a symmetric simple edge table (group columns, ``src, dst``).

    Vertices are the edge ends. Each round is kept in ``run_dir``; calling again
    with the same folder, edges and settings resumes after the last completed
    round; other edges or settings start afresh. ``round_budget`` caps the rounds
    performed by one call. Raises ``RuntimeError`` when ``max_rounds`` pass with
    vertices still undecided.
    """
    spark = sym_edges.sparkSession
    g = list(group_cols or [])
    inputs = StepLog(spark, new_run_dir(spark, "mis-input") if run_dir is None else f"{run_dir}/input-{uuid.uuid4().hex}")
    edges = inputs.write(sym_edges.select(*g, "src", "dst"), "edges")
    log = StepLog(spark, own_run_dir(run_dir, edges, seed, piece_rows, max_hot_keys) if run_dir else new_run_dir(spark, "mis"))
    degrees = inputs.write(edges.groupBy(*g, F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree")), "degrees")
    hot_src, hot_dst = _as_ends(find_hot_keys(degrees, g + ["id"], "degree", piece_rows, max_hot_keys), g)
    if log.last("edges") is None:
        log.write(add_salt(add_salt(edges, hot_src, ["dst"], "s_src"), hot_dst, ["src"], "s_dst"), "edges")
    r = log.last("edges")
    undecided = degrees.count() - (log.read_all("decided").where(F.col("decided_round") <= r).count() if r else 0)

    src, dst = F.col("src"), F.col("dst")
    performed = 0
    while undecided > 0 and (round_budget is None or performed < round_budget):
        if r >= max_rounds:
            raise RuntimeError(f"{undecided} vertices still undecided after {max_rounds} rounds")
        left = log.read("edges", r)
        ends = left.groupBy(*g, src.alias("id")).agg(F.max(_beats(draw(seed, r + 1, dst), dst, draw(seed, r + 1, src), src)).alias("beaten"))
        winners = ends.where(~F.col("beaten")).select(*g, "id")
        if r:  # vertices that lost their last neighbour in the round before have none to beat
            before = log.read("edges", r - 1).select(*g, src.alias("id")).distinct()
            decided = log.read("decided", r).select(*g, "id")
            winners = winners.unionByName(before.join(decided, g + ["id"], "left_anti").join(ends, g + ["id"], "left_anti"))
        winners = log.write(winners, "winners", r + 1)
        by_winner = fan_out(winners.withColumnRenamed("id", "src"), hot_src, "s_src")
        losers = left.join(by_winner, g + ["src", "s_src"], "left_semi").select(*g, dst.alias("id")).distinct()
        r += 1
        members = winners.withColumn("in_set", F.lit(True)).unionByName(losers.withColumn("in_set", F.lit(False)))
        decided = log.write(members.withColumn("decided_round", F.lit(r)), "decided", r)

        # All neighbours of a winner are excluded, so dropping the excluded vertices' edges drops the winners' too.
        out = decided.where(~F.col("in_set")).select(*g, "id")
        out_src = fan_out(out.withColumnRenamed("id", "src"), hot_src, "s_src")
        out_dst = fan_out(out.withColumnRenamed("id", "dst"), hot_dst, "s_dst")
        rest = left.join(out_src, g + ["src", "s_src"], "left_anti").join(out_dst, g + ["dst", "s_dst"], "left_anti")
        log.write(rest.select(*g, "src", "dst", "s_src", "s_dst"), "edges", r)
        undecided -= decided.count()
        performed += 1

    none = degrees.limit(0).select(*g, "id", F.lit(True).alias("in_set"), F.lit(0).alias("decided_round"))
    return MisRun(log.read_all("decided") if r else none, r, log.folder, undecided == 0)


def independent_batches(sym_edges: DataFrame, seed: int = SEED, max_rounds: int = MAX_ROUNDS, run_dir: str | None = None) -> DataFrame:
    """Number the vertices of a symmetric simple graph so that no edge joins two of one batch: ``id, batch``.

    Batch 1 is the seeded maximal independent set, batch 2 that of the vertices
    left over, and so on. Every vertex has a neighbour in each batch before its
    own, so there are at most as many batches as the largest degree plus one.
    Calling again with the same ``run_dir`` and edges goes on after the last
    finished batch.
    """
    spark = sym_edges.sparkSession
    log = StepLog(spark, own_run_dir(run_dir, sym_edges, seed) if run_dir else new_run_dir(spark, "batches"))
    if log.last("edges") is None:
        log.write(sym_edges.select("src", "dst"), "edges")
    batch = log.last("edges")
    edges = log.read("edges", batch)
    alone = log.read("alone", batch) if batch else edges.select(F.col("src").alias("id")).limit(0)
    while not (edges.isEmpty() and alone.isEmpty()):
        batch += 1
        members = maximal_independent_set(edges, seed, max_rounds).members
        chosen = members.where("in_set").select("id").unionByName(alone)
        chosen = log.write(chosen.select("id", F.lit(batch).alias("batch")), "batches", batch)
        rest = log.write(remove_vertices(edges, chosen), "rest", batch)
        loose = members.where("NOT in_set").select("id").join(rest.select(F.col("src").alias("id")).distinct(), "id", "left_anti")
        alone = log.write(loose, "alone", batch)  # all neighbours have a batch
        edges = log.write(rest, "edges", batch)
    return log.read_all("batches") if batch else alone.select("id", F.lit(0).alias("batch"))


def round_summary(members: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Per round (and per group): joined, excluded, and vertices left undecided after it.

    The per-round counts are a small table (one row per group and round, at
    most the round cap per group), so the running total runs over that table
    only, partitioned by group; each group's vertex total is one aggregate
    joined back on the group key.
    """
    groups = list(group_cols or [])
    per = members.where(F.col("decided_round").isNotNull()).groupBy(*groups, F.col("decided_round").alias("round")).agg(
        F.count(F.when(F.col("in_set"), 1)).alias("n_joined"),
        F.count(F.when(~F.col("in_set"), 1)).alias("n_excluded"),
    )
    order = Window.partitionBy(*groups).orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum(F.col("n_joined") + F.col("n_excluded")).over(order)
    if groups:
        totals = members.groupBy(*groups).agg(F.count(F.lit(1)).alias("n_total"))
        per = per.join(totals, groups)
        total = F.col("n_total")
    else:
        total = F.lit(members.count())
    return per.select(
        *groups,
        F.col("round").cast("int").alias("round"),
        F.col("n_joined").cast("bigint").alias("n_joined"),
        F.col("n_excluded").cast("bigint").alias("n_excluded"),
        (total - running).cast("bigint").alias("n_left"),
    )
