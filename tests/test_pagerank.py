import glob

import numpy as np
import pytest

from edgeframe.operators import graph

# The four-vertex example: vertex 1 has a self-loop and vertex 4 dangles.
EXAMPLE = [(1, 2, 5.2), (1, 4, 3.0), (1, 3, 2.5), (1, 1, 2.0), (2, 3, 1.0), (2, 4, 4.3), (3, 1, 2.0), (3, 2, 2.3)]
STEP5 = {1: 0.2023985764, 2: 0.2976103517, 3: 0.2084394701, 4: 0.2915516019}
L1_BY_STEP = [0.1895045034, 0.1015699742, 0.0564996352, 0.0207864091, 0.0063380495]
SCHEMA = "src BIGINT, dst BIGINT, weight DOUBLE"


def ranks_of(run):
    return {r["id"]: r["rank"] for r in run.ranks.collect()}


def dense_pagerank(edges, alpha, steps):
    """Reference calculation with a dense matrix."""
    loops_dropped = [(s, d, w) for s, d, w in edges if s != d]
    ids = sorted({s for s, _, _ in loops_dropped} | {d for _, d, _ in loops_dropped})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    h = np.zeros((n, n))
    for s, d, w in loops_dropped:
        h[ix[s], ix[d]] += w
    out = h.sum(axis=1)
    dangling = out == 0
    h[~dangling] /= out[~dangling][:, None]
    pi = np.full(n, 1.0 / n)
    for _ in range(steps):
        dsum = pi[dangling].sum()
        own = np.where(dangling, pi, 0.0)
        pi = (1 - alpha) * (pi @ h + (dsum - own) / (n - 1)) + alpha * pi.sum() / n
    return {v: pi[ix[v]] for v in ids}


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_random_baseline_matches_the_job_and_the_density(spark, request, tables):
    from edgeframe.plans import links, ranking
    from edgeframe.runtime import new_run_dir
    from edgeframe.tables import read_table

    tables_dir = request.getfixturevalue(tables)
    rows = {r["graph"]: r for r in ranking.random_graph_baseline(spark, tables_dir).collect()}
    assert set(rows) == {"links", "random"}

    run = ranking.run_links_pagerank(spark, read_table(spark, tables_dir, "links"), new_run_dir(spark, "t-baseline"))
    ranks = run.ranks.toPandas()
    stats = run.runs.first()
    cleaned = links.cleaned_links(spark, tables_dir)
    has_out = set(cleaned.select("src").distinct().toPandas()["src"])
    best = ranks.sort_values(["rank", "id"], ascending=[False, True]).iloc[0]
    ln = rows["links"]
    assert ln["n_vertices"] == len(ranks) == stats["n_vertices"]
    assert ln["top_id"] == best["id"]
    assert ln["top_rank"] == pytest.approx(best["rank"], rel=1e-9)
    assert ln["dangling_rank"] == pytest.approx(ranks[~ranks["id"].isin(has_out)]["rank"].sum(), rel=1e-9, abs=1e-15)
    assert (ln["steps"], ln["converged"]) == (stats["steps"], stats["converged"])

    n = ln["n_vertices"]
    pairs = cleaned.select("src", "dst").distinct().count()
    assert ln["n_edges"] == pairs

    # The baseline stores each random pair both ways, has no dangling vertex,
    # and its pair count is a binomial draw around the link graph's.
    rnd = rows["random"]
    assert rnd["n_vertices"] <= n and 0 <= rnd["top_id"] < n
    assert rnd["n_edges"] % 2 == 0 and rnd["dangling_rank"] == 0.0
    p = pairs / (n * (n - 1))
    mean, sd = pairs, 2 * np.sqrt(n * (n - 1) / 2 * p * (1 - p))
    assert abs(rnd["n_edges"] - mean) <= 6 * sd + 2
