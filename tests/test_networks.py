"""Network operators and jobs against plain versions of the same rules, on random graphs with a hub and on the landed tables."""

import heapq
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeframe.operators import relaxation, strong_components
from edgeframe.operators.components import connected_components, label_components
from edgeframe.runtime import StepLog
from edgeframe.tables import read_table

SMALLEST, LARGEST = -(2**63), 2**63 - 1


def random_pairs(seed, vertices=60, edges=110, hub=25):
    rng = np.random.default_rng(seed)
    pairs = [(int(a), int(b)) for a, b in rng.integers(-5, vertices, (edges, 2))]
    return pairs + [(7, int(x)) if k % 2 else (int(x), 7) for k, x in enumerate(rng.integers(0, vertices + 9, hub))] + pairs[:9]


def conflict_rows(spark, rows):
    return spark.createDataFrame(rows, "u BIGINT, v BIGINT, delay BIGINT")


def neighbours(pairs):
    out = defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            out[a].add(b)
            out[b].add(a)
    return out


def groups(near):
    """Connected groups of an adjacency, as lists."""
    seen, out = set(), []
    for v in near:
        if v not in seen:
            group, todo = {v}, [v]
            while todo:
                for w in near[todo.pop()] - group:
                    group.add(w)
                    todo.append(w)
            seen |= group
            out.append(sorted(group))
    return out


def plain_clusters(pairs):
    return {(v, g[-1], v == g[-1], len(g)) for g in groups(neighbours(pairs)) for v in g}


def test_a_long_chain_is_one_component(spark):
    ids = np.random.default_rng(3).permutation(10_000).tolist()
    chain = spark.createDataFrame(list(itertools.pairwise(ids)), "a BIGINT, b BIGINT")
    labelled = label_components(connected_components(chain))
    assert labelled.groupBy("root", "largest", "size").count().collect() == [(0, 9_999, 10_000, 10_000)]


def test_components_resume_and_take_empty_tables(spark, scratch):
    none = spark.createDataFrame([(1, 1), (None, 2)], "a BIGINT, b BIGINT")
    assert connected_components(none).count() == 0 and label_components(connected_components(none)).count() == 0
    links = spark.createDataFrame([(1, 2), (2, 3)], "a BIGINT, b BIGINT")
    first, second = (sorted(connected_components(links, f"{scratch}/run").collect()) for _ in range(2))
    assert first == second == [(2, 1), (3, 1)]


def plain_strong(pairs):
    ahead = defaultdict(set)
    for a, b in pairs:
        ahead[a].add(b)
        ahead[b]
    reach = {}
    for v in ahead:
        reach[v], todo = {v}, [v]
        while todo:
            for w in ahead[todo.pop()] - reach[v]:
                reach[v].add(w)
                todo.append(w)
    parts = {v: frozenset(w for w in reach[v] if v in reach[w]) for v in ahead}
    return {(v, min(p), len(p), all(ahead[w] <= p for w in p)) for v, p in parts.items()}


def test_strong_components_of_a_random_graph(spark, key_pieces):
    pairs = random_pairs(2, 70, 140)
    edges = spark.createDataFrame(pairs, "src BIGINT, dst BIGINT")
    found = strong_components.describe_components(strong_components.strong_components(edges), edges)
    assert sorted(map(tuple, found.collect())) == sorted(plain_strong(pairs))


def test_strong_components_of_cycles_chains_and_nothing(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 5), (9, 9)] + [(100 + k, 101 + k) for k in range(12)]
    edges = spark.createDataFrame(pairs, "src BIGINT, dst BIGINT")
    found = strong_components.describe_components(strong_components.strong_components(edges), edges)
    assert {tuple(r) for r in found.collect()} == plain_strong(pairs)
    assert strong_components.strong_components(edges.limit(0)).count() == 0


def plain_arrival(rows, source):
    near = defaultdict(list)
    for a, b, d in rows:
        if None not in (a, b, d) and d >= 0 and a != b:
            near[a].append((b, d))
            near[b].append((a, d))
    best, todo = {}, [(0, 0, source)] if source in near else []
    while todo:
        seconds, hops, v = heapq.heappop(todo)
        if v not in best:
            best[v] = (seconds, hops)
            for w, d in near[v]:
                if seconds + d <= LARGEST:
                    heapq.heappush(todo, (seconds + d, hops + 1, w))
    return {(v, *x) for v, x in best.items()}


def test_relaxing_writes_only_what_got_better(spark, scratch):
    edges = spark.createDataFrame([(k, k + 1) for k in range(6)], "src BIGINT, dst BIGINT")
    found = relaxation.relax(edges, spark.createDataFrame([(0, 0)], "id BIGINT, value BIGINT"), F.col("value") + 2, f"{scratch}/run")
    assert sorted(map(tuple, found.collect())) == [(k, 2 * k) for k in range(7)]
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/run/better").count() == 7


def plain_forest(rows):
    cost = {}
    for a, b, d in rows:
        if None not in (a, b, d) and d >= 0 and a != b:
            pair = (min(a, b), max(a, b))
            cost[pair] = min(d, cost.get(pair, d))
    root, kept = {}, set()

    def find(v):
        while root.get(v, v) != v:
            v = root[v]
        return v

    for d, a, b in sorted((d, *p) for p, d in cost.items()):
        if find(a) != find(b):
            root[find(a)] = find(b)
            kept.add((a, b, d))
    return kept


def plain_cores(pairs):
    near = neighbours(pairs)
    degree, core = {v: len(n) for v, n in near.items()}, {}
    left, k = dict(degree), 0
    while left:
        v = min(left, key=left.get)
        k = max(k, left.pop(v))
        core[v] = k
        for w in near[v]:
            if w in left:
                left[w] -= 1
    return {(v, degree[v], core[v]) for v in near}


def plain_triangles(near):
    out = {}
    for v, mine in near.items():
        n, d = sum(b in near[a] for a, b in itertools.combinations(mine, 2)), len(mine)
        out[v] = (d, n, n / (d * (d - 1) / 2) if d > 1 else 0.0)
    return out


def test_large_strong_component_is_reached_once_each_way(spark, scratch, monkeypatch):
    logs, relax = [], relaxation.relax

    def logged(edges, start, *rest):
        logs.append(StepLog(spark, f"{scratch}/{len(logs)}"))
        return relax(edges, start, *rest, run_dir=logs[-1].folder)

    monkeypatch.setattr(strong_components, "relax", logged)
    n = 8
    ring = spark.createDataFrame([(a, (a + 1) % n) for a in range(n)], "src BIGINT, dst BIGINT")
    assert {tuple(r) for r in strong_components.strong_components(ring).collect()} == {(a, 0) for a in range(n)}
    assert sum(log.read_all("better").count() for log in logs) == 2 * n
