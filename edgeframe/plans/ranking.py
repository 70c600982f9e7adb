"""PageRank reports and jobs over the landed ``links`` table.

The job keeps valid rows, drops self-loops, ranks with teleport 0.15 for at
most 10 steps, stopping after the first step whose L1 change is below 0.01,
and writes the ranks table, its run statistics and the rejected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeframe.operators import graph
from edgeframe.operators import pagerank as pr
from edgeframe.operators.pagerank_update import settle_ranks
from edgeframe.plans import statement
from edgeframe.plans.links import cleaned_links
from edgeframe.runtime import new_run_dir, run_folder
from edgeframe.sources.edge_text import read_ranks, write_ranks
from edgeframe.sources.links import invalid_links, valid_links
from edgeframe.sources.random_graph import random_graph
from edgeframe.tables import read_table

ALPHA = 0.15
MAX_STEPS = 10
THRESHOLD = 0.01


def uniform_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.uniform_ranks(cleaned_links(spark, tables_dir))


def propagate(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = cleaned_links(spark, tables_dir)
    return pr.propagate(pr.uniform_ranks(edges), graph.transition_matrix(edges), ALPHA)


def dangling_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = cleaned_links(spark, tables_dir)
    return pr.dangling_share(pr.uniform_ranks(edges), graph.dangling_vertices(edges), ALPHA)


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = cleaned_links(spark, tables_dir)
    return pr.pagerank_step(pr.uniform_ranks(edges), graph.transition_matrix(edges), graph.dangling_vertices(edges), ALPHA)


def l1_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = cleaned_links(spark, tables_dir)
    start = pr.uniform_ranks(edges)
    after = pr.pagerank_step(start, graph.transition_matrix(edges), graph.dangling_vertices(edges), ALPHA)
    return pr.l1_distance(start, after)


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after exactly ten steps (threshold 0)."""
    return pr.pagerank_run(cleaned_links(spark, tables_dir), ALPHA, MAX_STEPS, 0.0).ranks


def pagerank_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step of the ten-step run: L1 change, dangling rank used, rank total."""
    return pr.pagerank_run(cleaned_links(spark, tables_dir), ALPHA, MAX_STEPS, 0.0).trace()


def pagerank_fixed_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stationary ranks to within 1e-8 in L1 and 1e-6 relative per vertex.

    The step map contracts L1 distances by ``1 - alpha``, so the remaining L1
    error is at most ``(1 - alpha) / alpha`` (5.67) times the last change.
    Steps run until the L1 change is below 1e-10 and every vertex's relative
    change below 1e-8, a margin of about 17 on both targets. Progress is
    written every step, so a long run can resume.
    """
    run = pr.pagerank_run(
        cleaned_links(spark, tables_dir), ALPHA, max_iter=2000, tol=1e-10, relative_tol=1e-8
    )
    return run.ranks


def run_links_pagerank(
    spark: SparkSession,
    links: DataFrame,
    out_dir: str,
    alpha: float = ALPHA,
    max_iter: int = MAX_STEPS,
    tol: float = THRESHOLD,
    mode: str = "error",
    step_budget: int | None = None,
) -> pr.PageRankRun:
    """Rank a landed link table and write ``ranks``, ``run_stats`` and ``rejected_links`` under ``out_dir``.

    Invalid rows are written aside with their reason. Progress lives in
    ``out_dir/run``, so calling again with the same ``out_dir`` resumes a
    stopped run (``step_budget`` stops it on purpose after that many steps).
    ``mode`` is the save mode for the final tables ('overwrite' replaces
    earlier output).
    """
    run = pr.pagerank_run(
        graph.drop_self_loops(valid_links(links)), alpha, max_iter, tol, run_dir=run_folder(spark, out_dir, mode), step_budget=step_budget
    )
    if not run.finished:
        return run
    invalid_links(links).write.mode(mode).parquet(f"{out_dir}/rejected_links")
    run.ranks.write.mode(mode).parquet(f"{out_dir}/ranks")
    run.runs.write.mode(mode).parquet(f"{out_dir}/run_stats")
    return pr.PageRankRun(
        spark.read.parquet(f"{out_dir}/ranks"), spark.read.parquet(f"{out_dir}/run_stats"), run.run_dir, True, []
    )


def pagerank_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the link-table PageRank job into a fresh folder and return the written ranks."""
    out = new_run_dir(spark, "pagerank-links")
    return run_links_pagerank(spark, read_table(spark, tables_dir, "links"), out).ranks


def pagerank_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the job's run ended: steps, last L1, converged, rank total, vertex count."""
    out = new_run_dir(spark, "pagerank-links")
    runs = run_links_pagerank(spark, read_table(spark, tables_dir, "links"), out).runs
    return runs.select("steps", "l1", "converged", "rank_sum", "n_vertices")


def pagerank_resume(spark: SparkSession, tables_dir: str, stop_after: int = 3) -> DataFrame:
    """Stop the job after ``stop_after`` steps, start it again on the same folder, return its ranks."""
    out = new_run_dir(spark, "pagerank-links")
    links = read_table(spark, tables_dir, "links")
    first = run_links_pagerank(spark, links, out, step_budget=stop_after)
    if first.finished:
        return first.ranks
    return run_links_pagerank(spark, links, out).ranks


def dangling_rank_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the job's final rank on dangling vertices, and the top vertex."""
    edges = cleaned_links(spark, tables_dir)
    ranks = pagerank_links_job(spark, tables_dir)
    flagged = ranks.join(graph.dangling_vertices(edges).withColumn("dangles", F.lit(True)), "id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.count(F.col("dangles")).alias("n_dangling"),
        F.coalesce(F.sum(F.when(F.col("dangles"), F.col("rank"))), F.lit(0.0)).alias("dangling_rank"),
        F.max_by(F.col("id"), F.struct(F.col("rank"), F.bitwise_not("id"))).alias("top_id"),
        F.max("rank").alias("top_rank"),
    )


def run_pagerank_update(links: DataFrame, stored: DataFrame, out_dir: str, mode: str = "error") -> DataFrame:
    """Write ``ranks`` under ``out_dir``: stationary ranks of ``links``, brought up to date from ``stored`` ones.

    ``stored`` (``id, rank``) belongs to an earlier state of the graph. Each vertex
    keeps its stored rank as ``old_rank``, null if it had none.
    """
    ranks = settle_ranks(links, stored)
    table = ranks.join(stored.select("id", F.col("rank").alias("old_rank")), "id", "left")
    table.write.mode(mode).parquet(f"{out_dir}/ranks")
    return links.sparkSession.read.schema(table.schema).parquet(f"{out_dir}/ranks")


def random_graph_baseline(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """PageRank concentration of the link graph against a random graph of the same size.

    The baseline is a seeded G(n, p) with the link graph's vertex count ``n``
    and ``p`` its directed pair density ``pairs / (n (n - 1))``, stored in
    both directions so its expected pair count equals the link graph's. Both
    graphs are ranked in one grouped run with the job's parameters. Per graph:
    vertices, distinct directed pairs, steps, convergence, the top vertex,
    its rank as a multiple of the mean rank, and the rank on dangling
    vertices. A hub far above the baseline's top is structure, not chance.
    """
    links = cleaned_links(spark, tables_dir)
    n = int(graph.vertices(links).count())
    pairs = int(links.select("src", "dst").distinct().count())
    density = min(1.0, pairs / (n * (n - 1))) if n > 1 else 0.0
    # The generated graph feeds the run and the per-graph counts, so it is
    # written once to the run folder rather than regenerated by each reader.
    run_dir = new_run_dir(spark, "pagerank-baseline")
    random_graph(spark, n, density, seed).write.parquet(f"{run_dir}/random_graph")
    rnd = spark.read.parquet(f"{run_dir}/random_graph")
    both = (
        links.select(F.lit("links").alias("graph"), "src", "dst", "weight")
        .unionByName(rnd.select(F.lit("random").alias("graph"), "src", "dst", "weight"))
        .unionByName(rnd.select(F.lit("random").alias("graph"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    )
    run = pr.pagerank_run(both, ALPHA, MAX_STEPS, THRESHOLD, group_cols=["graph"], run_dir=f"{run_dir}/run")
    sources = both.select("graph", F.col("src").alias("id")).distinct().withColumn("has_out", F.lit(True))
    per_graph = run.ranks.join(sources, ["graph", "id"], "left").groupBy("graph").agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.max_by(F.col("id"), F.struct(F.col("rank"), F.bitwise_not("id"))).alias("top_id"),
        F.max("rank").alias("top_rank"),
        F.sum("rank").alias("rank_sum"),
        F.coalesce(F.sum(F.when(F.col("has_out").isNull(), F.col("rank"))), F.lit(0.0)).alias("dangling_rank"),
    )
    # the generator gives no pair twice, so its rows count the pairs
    edge_counts = spark.createDataFrame([("links", pairs), ("random", 2 * rnd.count())], "graph STRING, n_edges BIGINT")
    return per_graph.join(edge_counts, "graph").join(run.runs.select("graph", "steps", "converged"), "graph").select(
        "graph",
        F.col("n_vertices").cast("bigint").alias("n_vertices"),
        F.col("n_edges").cast("bigint").alias("n_edges"),
        "steps",
        "converged",
        "top_id",
        "top_rank",
        (F.col("top_rank") * F.col("n_vertices") / F.col("rank_sum")).alias("top_to_mean"),
        "dangling_rank",
    )


def top_ranked_vertices(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked vertices of the job, with their degrees.

    The top ``k`` is taken with a bounded top-k (``orderBy().limit()``), so each
    task keeps only its own best ``k`` rows before the merge.
    """
    edges = cleaned_links(spark, tables_dir)
    top = pagerank_links_job(spark, tables_dir).orderBy(F.col("rank").desc(), F.col("id")).limit(k)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(F.col("rank").desc(), F.col("id"))))
    outd = graph.out_degrees(edges)
    ind = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return top.join(outd, "id", "left").join(ind, "id", "left").select(
        F.col("position").cast("int").alias("position"),
        "id",
        "rank",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
    )


def write_ranks_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the job's ranks as 'id rank' text into a new folder and read them back."""
    ranks = pagerank_links_job(spark, tables_dir)
    path = new_run_dir(spark, "ranks-text")
    write_ranks(ranks, path, fmt="text", mode="error")
    return read_ranks(spark, path, fmt="text")


# Each statement adds its SELECT to the ten unrolled steps; the job stops after the first step with an L1 change below 0.01.
_STEPS = statement("pagerank_steps.sql").rstrip()
_JOB = _STEPS + """,
stop AS (SELECT coalesce(min(step) FILTER (WHERE l1 < 0.01e0), 10) AS s FROM l1),
fin AS (SELECT id, rank FROM allr WHERE step = (SELECT s FROM stop))"""

UNIFORM_RANKS_SQL = _STEPS + """
SELECT id, rank FROM r0
"""
PROPAGATE_SQL = _STEPS + """
SELECT h.dst AS id, 0.85e0 * sum(r0.rank * h.prob) AS link_mass FROM h JOIN r0 ON r0.id = h.src GROUP BY h.dst
"""
DANGLING_SHARE_SQL = _STEPS + """
SELECT vs.id, 0.85e0 * (d0.d - CASE WHEN vs.dangles THEN r0.rank ELSE 0.0e0 END) / (nn.n - 1) AS dangling_mass
FROM vs JOIN r0 ON r0.id = vs.id CROSS JOIN nn CROSS JOIN d0
"""
PAGERANK_STEP_SQL = _STEPS + """
SELECT id, rank FROM r1
"""
L1_DISTANCE_SQL = _STEPS + """
SELECT l1 FROM l1 WHERE step = 1
"""
PAGERANK_TRACE_SQL = _STEPS + """,
dd AS (SELECT 1 AS step, d FROM d0 UNION ALL SELECT 2, d FROM d1 UNION ALL SELECT 3, d FROM d2 UNION ALL SELECT 4, d FROM d3 UNION ALL SELECT 5, d FROM d4 UNION ALL SELECT 6, d FROM d5 UNION ALL SELECT 7, d FROM d6 UNION ALL SELECT 8, d FROM d7 UNION ALL SELECT 9, d FROM d8 UNION ALL SELECT 10, d FROM d9),
rs AS (SELECT step, sum(rank) AS rank_sum FROM allr GROUP BY step)
SELECT l1.step::INT AS step, l1.l1, dd.d AS dangling_rank, rs.rank_sum FROM l1 JOIN dd USING (step) JOIN rs USING (step)
"""
PAGERANK_RUN_STATS_SQL = _JOB + """
SELECT (SELECT s FROM stop)::INT AS steps, (SELECT l1 FROM l1 WHERE step = (SELECT s FROM stop)) AS l1,
       (SELECT l1 FROM l1 WHERE step = (SELECT s FROM stop)) < 0.01e0 AS converged,
       (SELECT sum(rank) FROM fin) AS rank_sum, (SELECT count(*) FROM fin)::BIGINT AS n_vertices
"""
DANGLING_RANK_SHARE_SQL = _JOB + """
SELECT count(*)::BIGINT AS n_vertices, count(*) FILTER (WHERE vs.dangles)::BIGINT AS n_dangling,
       coalesce(sum(fin.rank) FILTER (WHERE vs.dangles), 0.0e0) AS dangling_rank,
       arg_max(fin.id, (fin.rank, -fin.id)) AS top_id, max(fin.rank) AS top_rank
FROM fin JOIN vs ON vs.id = fin.id
"""
TOP_RANKED_VERTICES_SQL = _JOB + """
,
t AS (SELECT row_number() OVER (ORDER BY rank DESC, id) AS position, id, rank FROM fin)
SELECT t.position::INT AS position, t.id, t.rank,
       coalesce((SELECT count(*) FROM e WHERE e.src = t.id), 0)::BIGINT AS out_degree,
       coalesce((SELECT count(*) FROM e WHERE e.dst = t.id), 0)::BIGINT AS in_degree
FROM t WHERE t.position <= 100
"""
PAGERANK_TEN_STEPS_SQL = _STEPS + "\nSELECT id, rank FROM r10"
PAGERANK_THRESHOLDED_SQL = _JOB + "\nSELECT id, rank FROM fin"
