"""Exact top-k search by inner product with M-trees.

An M-tree keeps vectors in pages under routing vectors, with the radius that
covers each page and every entry's distance to its parent. A best-first search
opens the page that could hold the nearest vector first. The stored distances
and the triangle inequality rule out most entries before their distance to the
query is computed.

Inner products become distances by one more coordinate: it lifts all vectors of
a tree to the same length, so the largest product is the smallest distance.

Vectors go to the cell of their nearest pivot, and a cell's rows to blocks with a
tree each. A cell's pivot and radius bound every inner product inside it. So a
query first searches the cell with the highest bound, and then only those that
can still beat what it found there.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeframe import runtime

BLOCK_ROWS, SLICE_ROWS, PAGE, FANOUT = 8192, 16384, 512, 8
CELL_ROWS, MOST_PIVOTS = 8192, 512  # pivots are as many as cells of that size would need, up to a fixed number


class MTree:
    """M-tree over integer vectors; built at once from the rows of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        squares = (self.vectors**2).sum(1)
        self.longest = float(squares.max(initial=0.0))
        self.lift = np.sqrt(self.longest - squares)
        #: Per node: children or None, rows, each row's distance to the node's routing vector.
        self.nodes: list[tuple[np.ndarray | None, np.ndarray, np.ndarray, np.ndarray]] = []
        if len(ids):
            everything = np.arange(len(ids))
            self._node(everything, 0, np.random.default_rng(7))

    def _distance(self, rows: np.ndarray, to: int) -> np.ndarray:
        apart = ((self.vectors[rows] - self.vectors[to]) ** 2).sum(1) + (self.lift[rows] - self.lift[to]) ** 2
        return np.sqrt(apart)

    def _node(self, rows: np.ndarray, parent: int, rng: np.random.Generator) -> int:
        """Add the subtree of ``rows``, whose parent routing vector is row ``parent``; returns its number."""
        at = len(self.nodes)
        self.nodes.append(None)
        to_parent = self._distance(rows, parent)
        if len(rows) <= PAGE:
            self.nodes[at] = (None, rows, to_parent, np.zeros(len(rows)))
            return at
        routing = rng.choice(rows, FANOUT, replace=False)
        apart = np.stack([self._distance(rows, r) for r in routing])
        nearest = apart.argmin(0)
        if np.bincount(nearest, minlength=FANOUT).max() > 0.9 * len(rows):  # hardly any vector stands apart: deal evenly
            nearest = np.arange(len(rows)) % FANOUT
        kept = [k for k in range(FANOUT) if (nearest == k).any()]
        radius = np.array([apart[k][nearest == k].max() for k in kept])
        children = np.array([self._node(rows[nearest == k], int(routing[k]), rng) for k in kept])
        self.nodes[at] = (children, routing[kept], self._distance(routing[kept], parent), radius)
        return at

    def search(self, query: np.ndarray, own: int | None, k: int, least: float = -np.inf) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) without the id ``own``; ties go to smaller ids. Scores below ``least`` aren't looked for."""
        if not len(self.ids):
            return []
        query = query.astype(np.float64)
        length = float(query @ query) + self.longest
        slack = 1e-7 * (1 + np.sqrt(length))  # distances are rounded; equal ones must not be cut off
        best: list[tuple[int, int]] = []  # heap of (score, -id), worst first
        reach = farthest = np.sqrt(max(length - 2 * least, 0))

        def distances(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            scores = self.vectors[rows] @ query
            return scores, np.sqrt(np.maximum(length - 2 * scores, 0))

        first = distances(np.array([0]))[1][0]
        queue = [(0.0, 0, float(first))]  # least possible distance, node, distance of its routing vector
        while queue and queue[0][0] <= reach + slack:
            _, node, from_parent = heapq.heappop(queue)
            children, rows, to_parent, radius = self.nodes[node]
            near = np.abs(from_parent - to_parent) - radius <= reach + slack
            rows = rows[near]
            if not len(rows):
                continue
            scores, apart = distances(rows)
            if children is not None:
                least = np.maximum(apart - radius[near], 0)
                for bound, child, d in zip(least.tolist(), children[near].tolist(), apart.tolist()):
                    if bound <= reach + slack:
                        heapq.heappush(queue, (bound, child, d))
                continue
            ids = self.ids[rows]
            order = np.lexsort((ids, -scores))[: k + 1]
            for score, i in zip(scores[order].tolist(), ids[order].tolist()):
                if i == own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, (int(score), -i))
                elif (int(score), -i) > best[0]:
                    heapq.heapreplace(best, (int(score), -i))
            if len(best) == k:
                reach = min(farthest, np.sqrt(max(length - 2 * best[0][0], 0)))
        return [(score, -i) for score, i in sorted(best, reverse=True)]


def quantised(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """``vec_id`` and ``code``, each component times ``factor`` rounded down; vectors with a missing or non-finite component are left out."""
    fine = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    code = F.transform("embedding", lambda x: F.floor(F.lit(float(factor)) * x.cast("double")))
    return vectors.where(fine & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("bigint"), code.alias("code"))


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), dtype=np.int64).reshape(rows, -1)


class Cells:
    """Pivots of one or more vector lengths; ``radius`` is how far each one's cell reaches."""

    def __init__(self, pivots: list[tuple[int, list[int]]]):
        self.sizes = np.array([size for size, _ in pivots], np.int64)
        self.vectors = {size: np.array([v for s, v in pivots if s == size], np.float64) for size in set(self.sizes.tolist())}
        self.radius = np.zeros(len(pivots))

    def nearest(self, size: int, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell of each vector and its distance to the pivot; -1 for a length without pivots."""
        if size not in self.vectors:
            return np.full(len(vectors), -1), np.zeros(len(vectors))
        pivots, vectors = self.vectors[size], vectors.astype(np.float64)
        cell = ((pivots**2).sum(1) - 2 * vectors @ pivots.T).argmin(1)
        return np.flatnonzero(self.sizes == size)[cell], np.sqrt(((vectors - pivots[cell]) ** 2).sum(1))

    def bounds(self, size: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cells for a query's length, and the most that an inner product inside each can be."""
        if size not in self.vectors:
            return np.array([-1]), np.array([np.inf])
        cells, query = np.flatnonzero(self.sizes == size), query.astype(np.float64)
        bound = self.vectors[size] @ query + np.sqrt(query @ query) * self.radius[cells]
        return cells, bound + 1e-7 * (1 + np.abs(bound))  # distances are rounded


def _by_size(batch: pa.RecordBatch) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Length, row numbers and matrix of a batch's vectors, for each length in it."""
    lengths = np.asarray(pc.list_value_length(batch["code"]))
    rows = [(int(size), np.flatnonzero(lengths == size)) for size in np.unique(lengths)]
    return [(size, at, np.asarray(batch["code"].take(pa.array(at)).flatten(), dtype=np.int64).reshape(len(at), size)) for size, at in rows]


def _placed(index: DataFrame, cells: Cells) -> DataFrame:
    """Add ``cell`` and ``apart``, the distance to its pivot, to ``vec_id`` and ``code``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, apart = np.full(len(batch), -1), np.zeros(len(batch))
            for size, at, vectors in _by_size(batch):
                cell[at], apart[at] = cells.nearest(size, vectors)
            yield pa.record_batch([*batch.columns, pa.array(cell), pa.array(apart)], ["vec_id", "code", "cell", "apart"])

    return index.select("vec_id", "code").mapInArrow(place, "vec_id long, code array<long>, cell long, apart double")


def routed(queries: DataFrame, cells: Cells, rest: bool) -> DataFrame:
    """Rows of ``queries`` (vec_id, code, least) once per ``cell`` to search: the most promising one, or with ``rest`` all others that can reach ``least``."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = np.asarray(batch["least"].fill_null(-np.inf))
            rows, chosen = [], []
            for size, at, vectors in _by_size(batch):
                for row, query in zip(at.tolist(), vectors):
                    found, bound = cells.bounds(size, query)
                    first = bound.argmax()
                    wanted = np.delete(found, first)[np.delete(bound, first) >= least[row]] if rest else found[first : first + 1]
                    rows += [row] * len(wanted)
                    chosen += wanted.tolist()
            some = batch.take(pa.array(rows, pa.int64()))
            yield pa.record_batch([*some.columns, pa.array(chosen, pa.int64())], ["vec_id", "code", "least", "cell"])

    return queries.select("vec_id", "code", "least").mapInArrow(route, "vec_id long, code array<long>, least double, cell long")


def top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best candidates by inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and ``code``, an array of integers; the result is
    exact while products stay below 2**53. A query never finds its own id, ties
    go to the smaller vec_id, and vectors only meet vectors of equal length. Of
    equal candidates only the ``k + 1`` smallest ids can be among the best, so
    the others are left out of the trees, however many copies there are.
    """
    same = Window.partitionBy("code").orderBy("vec_id")
    index = candidates.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).select("vec_id", "code")
    index, queries = runtime.checkpoint(index), runtime.checkpoint(queries.select("vec_id", "code"))
    n = index.count()
    wanted = min(MOST_PIVOTS, -(-n // CELL_ROWS))
    by_chance = index.where(F.shiftrightunsigned(F.xxhash64("vec_id"), 11) < int(min(1.0, 4 * wanted / max(n, 1)) * (1 << 53)))
    cells = Cells([(len(r.code), r.code) for r in by_chance.select("code").distinct().limit(wanted).collect()])

    placed = runtime.checkpoint(_placed(index, cells))
    counts = runtime.checkpoint(placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius")))
    for cell, _, radius in counts.where("cell >= 0").collect():  # at most as many as pivots
        cells.radius[cell] = radius
    pieces = counts.select("cell", F.ceil(F.col("n") / BLOCK_ROWS).alias("pieces"))
    piece = F.pmod(F.xxhash64("vec_id"), F.col("pieces")).cast("long").alias("piece")
    blocks = placed.join(F.broadcast(pieces), "cell").select("vec_id", "code", F.size("code").alias("size"), "cell", piece)

    def build(table: pa.Table) -> pa.Table:
        import pickle

        tree = MTree(np.asarray(table["vec_id"]), _matrix(table["code"], table.num_rows))
        return pa.table([*(table[c][:1] for c in ("size", "cell", "piece")), pa.array([pickle.dumps(tree.__dict__)], pa.binary())], ["size", "cell", "piece", "tree"])

    trees = runtime.checkpoint(blocks.groupBy("size", "cell", "piece").applyInArrow(build, "size int, cell long, piece long, tree binary"))

    def search(trees: pa.Table, asked: pa.Table) -> pa.Table:
        import pickle

        found = []
        if trees.num_rows and asked.num_rows:
            tree = MTree.__new__(MTree)
            tree.__dict__.update(pickle.loads(trees["tree"][0].as_py()))
            least = asked["least"].fill_null(-np.inf).to_pylist()
            for own, query, bound in zip(asked["vec_id"].to_pylist(), _matrix(asked["code"], asked.num_rows), least):
                found += [(own, i, score) for score, i in tree.search(query, own, k, bound)]
        return pa.table({name: pa.array([x[c] for x in found], pa.int64()) for c, name in enumerate(("query_id", "vec_id", "score"))})

    def searched(asked: DataFrame) -> DataFrame:
        """Search every tree of the cells that queries were sent to, in slices of about ``SLICE_ROWS`` queries."""
        asked = runtime.checkpoint(asked.withColumn("size", F.size("code")))
        sent = asked.groupBy("cell").agg(F.ceil(F.count("*") / SLICE_ROWS).alias("slices"))
        per_cell = runtime.checkpoint(sent.join(pieces, "cell"))  # no more rows than cells
        asked = asked.join(F.broadcast(per_cell), "cell").withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("long"))
        asked = asked.select("vec_id", "code", "least", "size", "cell", "slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"))
        many = trees.join(F.broadcast(per_cell.select("cell", "slices")), "cell")
        many = many.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))).drop("slices")
        keys = ("size", "cell", "piece", "slice")
        return many.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    first = runtime.checkpoint(searched(routed(queries.withColumn("least", F.lit(None).cast("double")), cells, rest=False)))
    least = best(first).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    second = searched(routed(queries.join(least, "vec_id", "left"), cells, rest=True))
    return best(first.unionByName(second)).select("query_id", "rank", "vec_id", "score")


runtime.ship_with_tasks(sys.modules[__name__])
