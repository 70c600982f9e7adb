"""Near-duplicate groups: SimHash fingerprints joined by a binary trie.

Two fingerprints link when at most ``max_bits`` of their 64 bits differ. The
fingerprints form a binary trie; the join walks pairs of its nodes, adds up the
differing bits, and drops a pair once it exceeds the error budget.

The budget is tight from the first bit on. Cut the 64 bits, seen as a ring, into
``max_bits + 1`` bands: for any linked pair there is a band to start from such
that the first ``n`` bands from there differ in fewer than ``n`` bits. So the
trie is walked once per starting band, and only fingerprints that agree on that
whole band meet. Agreement on a band also splits the work: it is the key by
which fingerprints go to tasks. Keys with many fingerprints split again by parts
of the next band, of which at least one has to agree as well.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe import runtime
from edgeframe.operators.components import connected_components

BITS = 64


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    import xxhash

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        digests = xxhash.xxh64_digest(joined, 42)
    else:
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
        starts = [0, *ends[:-words].tolist()]
        digest = xxhash.xxh64_digest
        digests = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist())])
    hashes, ones = np.frombuffer(digests, np.uint8).reshape(-1, 8), np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _identity() -> list[Column]:
    """What tells rows apart: ids may repeat with other texts."""
    return [F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("mark")]


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``mark`` (a hash of the text) and ``fp``, the fingerprint as a signed 64-bit integer, of every whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), words) for t in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(values, pa.int64())], ["doc_id", "mark", "fp"])

    return docs.select(*_identity(), "text").mapInArrow(compute, "doc_id long, mark long, fp long")


def bands(max_bits: int) -> list[tuple[int, int]]:
    """First bit (from the top) and width of each of the ``max_bits + 1`` bands."""
    edges = [BITS * k // (max_bits + 1) for k in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges[:-1], edges[1:])]


MOST_LINKS = 1 << 20  # links that may wait before they are thinned out to a forest


def trie_links(cell: np.ndarray, value: np.ndarray, first: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect all values of a cell that differ in at most ``max_bits`` bits.

    Both arrays are sorted by cell and value. ``first`` is how many top bits a
    cell's values share. A trie node is a range of the sorted values; a frontier
    of node pairs moves down one bit at a time. Large frontiers are worked off
    in parts, and links beyond ``MOST_LINKS`` keep only a spanning forest, so
    memory stays bounded in a dense group too, where nearly all pairs are linked.
    """
    limit = np.zeros(BITS, np.int64)
    for n, (start, width) in enumerate(bands(max_bits)):
        limit[start : start + width] = n
    edges = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
    lo, hi = edges[:-1], edges[1:]
    keep = hi - lo > 1
    stack = [(first, np.stack([lo[keep], hi[keep], lo[keep], hi[keep], np.zeros(keep.sum(), np.int64)]))]
    zeros: dict[int, np.ndarray] = {}
    found, held = [], 0
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > 1 << 20:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0][single], pairs[2][single]
        near = (a != b) & (np.bitwise_count(value[a] ^ value[b]) <= max_bits)
        found.append(np.stack([a[near], b[near]]))
        held += found[-1].shape[1]
        if held > MOST_LINKS:
            found = [np.array(forest(*np.concatenate(found, axis=1)), np.int64).reshape(-1, 2).T]
            held = 0
        pairs = pairs[:, ~single]
        if depth == BITS or not pairs.shape[1]:
            continue
        if depth not in zeros:
            bit = (value >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            zeros[depth] = np.concatenate([[0], np.cumsum(bit == 0)])
        z = zeros[depth]
        lo1, hi1, lo2, hi2, differ = pairs
        mid1, mid2 = lo1 + z[hi1] - z[lo1], lo2 + z[hi2] - z[lo2]
        other = lo1 != lo2  # a node paired with itself has one mixed pair, not two
        down = np.concatenate(
            [
                np.stack([lo1, mid1, lo2, mid2, differ]), np.stack([mid1, hi1, mid2, hi2, differ]),
                np.stack([lo1, mid1, mid2, hi2, differ + 1]), np.stack([mid1, hi1, lo2, mid2, differ + 1])[:, other],
            ],
            axis=1,
        )
        alive = (down[1] > down[0]) & (down[3] > down[2]) & (down[4] <= limit[depth])
        stack.append((depth + 1, down[:, alive]))
    links = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return links[0], links[1]


def forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of links: enough to keep every component, at most one link per node."""
    parent: dict[int, int] = {}
    out = []
    for x, y in zip(a.tolist(), b.tolist()):
        p, q = x, y
        while (up := parent.get(p, p)) != p:
            parent[p] = p = parent.get(up, up)
        while (up := parent.get(q, q)) != q:
            parent[q] = q = parent.get(up, up)
        if p != q:
            parent[max(p, q)] = min(p, q)
            out.append((x, y))
    return out


def near_links(nodes: DataFrame, max_bits: int, cell_rows: int = 4096, run_rows: int = 200_000) -> DataFrame:
    """Links between distinct fingerprints: columns ``a`` and ``b``, ids of ``nodes`` (id, fp).

    Within a cell only a spanning forest of its links is kept. Cells of more than
    ``cell_rows`` fingerprints are split further; a task holds about ``run_rows``
    fingerprints, or one cell, at a time.
    """
    parts = bands(max_bits)

    def turned(fp: str, start: int):
        return F.expr(f"shiftleft({fp}, {start}) | shiftrightunsigned({fp}, {BITS - start})") if start else F.col(fp)

    def slice_of(start: int, width: int):
        return F.shiftrightunsigned(F.shiftleft(F.col("value"), start), BITS - width)

    starts = F.explode(F.array(*[F.struct(F.lit(k).alias("turn"), turned("fp", s).alias("value")) for k, (s, _) in enumerate(parts)]))
    rows = nodes.select("id", starts.alias("x")).select("id", "x.turn", "x.value")
    rows = rows.withColumn("cell", F.xxhash64("turn", slice_of(*parts[0])))
    cells = None
    for level, (start, width) in enumerate(parts[1:], 2):
        large = runtime.checkpoint(rows.groupBy("cell").count().where(F.col("count") > cell_rows).select("cell"))
        if large.isEmpty():
            break
        small = rows.join(large, "cell", "left_anti")
        cells = small if cells is None else cells.unionByName(small)
        # fewer than `level` bits differ up to this band's end, so one of `level` parts of it agrees
        cuts = [start + width * k // level for k in range(level + 1)]
        keys = [F.xxhash64("cell", F.lit(k), slice_of(a, b - a)) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
        rows = rows.join(large, "cell", "left_semi").withColumn("cell", F.explode(F.array(*keys)))
    cells = rows if cells is None else cells.unionByName(rows)
    shared = min(w for _, w in parts)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            a, b = trie_links(rows[0], rows[1].view(np.uint64), shared, max_bits)
            kept = forest(rows[2][a], rows[2][b])
            return pa.record_batch([pa.array([x[k] for x in kept], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            held.append(np.stack([np.asarray(batch.column(k)) for k in range(3)]))
            if sum(x.shape[1] for x in held) >= run_rows:
                rows = np.concatenate(held, axis=1)
                cut = int(np.searchsorted(rows[0], rows[0][-1]))  # the last cell may go on
                if cut:
                    yield links(rows[:, :cut])
                held = [rows[:, cut:]]
        if held and (rows := np.concatenate(held, axis=1)).shape[1]:
            yield links(rows)

    # flipping the top bit makes Spark's signed order the order of unsigned values
    ordered = cells.repartition("cell").sortWithinPartitions("cell", F.col("value").bitwiseXOR(F.lit(-(1 << 63))))
    return ordered.select("cell", "value", "id").mapInArrow(join, "a long, b long")


def _grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """All rows' ``doc_id``, ``mark`` and ``fp``, with the ``root`` fingerprint and smallest id (``component_id``) of their group."""
    marked = runtime.checkpoint(fingerprints(docs, words))
    nodes = runtime.checkpoint(marked.groupBy("fp").agg(F.min("doc_id").alias("least")))
    roots = connected_components(near_links(nodes.select(F.col("fp").alias("id"), "fp"), max_bits))
    rooted = nodes.join(roots, nodes["fp"] == roots["node"], "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    # one finished row per group, so that adaptive execution can split a large group in the join
    ids = runtime.checkpoint(rooted.groupBy("root").agg(F.min("least").alias("component_id")))
    return marked.join(rooted.join(ids, "root").drop("least"), "fp")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group near-duplicate documents: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Shingles have ``words`` words; fingerprints link at ``max_bits`` or fewer
    differing bits. ``component_id`` is the smallest doc_id reachable over links.
    Texts without words, null ones too, have fingerprint 0 and link like others.
    So do rows with a null doc_id; a group of such rows alone has a null id.
    """
    fingerprint = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return _grouped(docs, words, max_bits).select("doc_id", fingerprint, "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    It is the one with the smallest doc_id; a null doc_id stays only if its whole
    group has none. Of repeated rows one stays, and of texts that share an id and
    a group too. Texts of different groups that share an id are kept apart.
    """
    first = _grouped(docs, words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = first.groupBy("root", "doc_id").agg(F.min("mark").alias("mark"))
    keys = [F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0).cast("bigint")).alias("id"), F.col("mark")]
    rows = docs.select(F.struct("*").alias("doc"), *_identity()).select("doc", *keys)
    # repeated rows shrink to one before they are shuffled, however many there are
    single = rows.groupBy("no_id", "id", "mark").agg(F.first("doc").alias("doc"))
    return single.join(first.select(*keys), ["no_id", "id", "mark"], "left_semi").select("doc.*")


runtime.ship_with_tasks(sys.modules[__name__])
