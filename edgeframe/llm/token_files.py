"""Training token files: every id in the fewest bits that the vocabulary needs.

A file holds a header, the documents' ids and first positions, the byte offset
of each block, and the packed blocks. Eight ids of ``width`` bits fill exactly
``width`` bytes, so a block unpacks with a few vectorised shifts, and any range
of positions is read from its blocks alone. Spark's own committed writer puts
one file per shard, on any file system it can reach; it ends each file with one
newline byte, which is part of the format.
"""

from __future__ import annotations

import struct
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeframe import runtime
from edgeframe.llm import tokens

MAGIC = b"TOKBITS1"
HEADER = "<8siiiiqq"  # magic, bits per id, ids per block, partition, shard, ids, documents
BLOCK = 4096


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each, lowest bits first; the last group of eight is filled with zeros."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(lanes), width), np.uint8)
    for k in range(8):
        at, shift = divmod(k * width, 8)
        moved = lanes[:, k] << np.uint64(shift)
        for b in range((shift + width + 7) // 8):
            out[:, at + b] |= (moved >> np.uint64(8 * b)).astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes | memoryview, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data."""
    rows = np.frombuffer(data, np.uint8).reshape(-1, width)
    out = np.empty((len(rows), 8), np.uint64)
    for k in range(8):
        at, shift = divmod(k * width, 8)
        value = np.zeros(len(rows), np.uint64)
        for b in range((shift + width + 7) // 8):
            value |= rows[:, at + b].astype(np.uint64) << np.uint64(8 * b)
        out[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return out.reshape(-1)[:count].astype("<u4")


class TokenFile:
    """One shard: its documents, and random access to its ids."""

    def __init__(self, data: bytes):
        magic, self.width, self.block, self.partition, self.shard, self.n_ids, n_docs = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = struct.calcsize(HEADER)
        self.present = np.frombuffer(data, np.uint8, n_docs, at).astype(bool)
        at += n_docs
        self.doc_ids = np.frombuffer(data, "<i8", n_docs, at)
        at += 8 * n_docs
        self.starts = np.frombuffer(data, "<i8", n_docs + 1, at)
        at += 8 * (n_docs + 1)
        n_blocks = -(-self.n_ids // self.block)
        self.offsets = np.frombuffer(data, "<i8", n_blocks + 1, at)
        self.payload = memoryview(data)[at + 8 * (n_blocks + 1) :]

    def read(self, start: int, length: int) -> np.ndarray:
        """Ids at positions ``start`` up to ``start + length``, unpacking only the blocks that hold them."""
        if length <= 0:
            return np.empty(0, "<u4")
        a, b = start // self.block, (start + length - 1) // self.block + 1
        count = min(self.n_ids, b * self.block) - a * self.block
        ids = unpack(self.payload[self.offsets[a] : self.offsets[b]], self.width, count)
        return ids[start - a * self.block :][:length]


def shard_bytes(docs: list[tuple[int | None, np.ndarray]], width: int, partition: int, shard: int) -> bytes:
    starts = np.cumsum([0, *(len(x) for _, x in docs)]).astype("<i8")
    ids = np.concatenate([x for _, x in docs]) if docs else np.empty(0, "<u4")
    blocks = [pack(ids[i : i + BLOCK], width) for i in range(0, len(ids), BLOCK)]
    present = np.array([i is not None for i, _ in docs], np.uint8)
    names = np.array([i or 0 for i, _ in docs], "<i8")
    offsets = np.cumsum([0, *map(len, blocks)]).astype("<i8")
    header = struct.pack(HEADER, MAGIC, width, BLOCK, partition, shard, len(ids), len(docs))
    return b"".join([header, present.tobytes(), names.tobytes(), starts.tobytes(), offsets.tobytes(), *blocks])


def write_token_files(docs: DataFrame, out_dir: str, tokenizer_path: str, end_id: int, shard_ids: int = 4_000_000) -> None:
    """Encode ``docs`` (doc_id, text; null text counts as empty) and write them in ascending doc_id order.

    ``end_id`` follows each document. A shard closes after the document that
    brings it to ``shard_ids``; null ids sort first. ``out_dir`` must not exist.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.TokenEncoder(tokenizer_path)
        width = max(1, (max(encoder.tokenizer.get_vocab_size(), end_id + 1) - 1).bit_length())
        partition, shard, held, size = TaskContext.get().partitionId(), 0, [], 0
        end = np.array([end_id], "<u4")

        def flush() -> pa.RecordBatch:
            return pa.record_batch([pa.array([shard_bytes(held, width, partition, shard)], pa.binary())], ["shard"])

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                held.append((doc, np.concatenate([ids, end])))
                size += len(ids) + 1
                if size >= shard_ids:
                    yield flush()
                    shard, held, size = shard + 1, [], 0
        if held:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(encode, "shard binary").select(F.col("shard").cast("string"))
    shards.write.option("maxRecordsPerFile", 1).text(out_dir)


def read_token_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Documents as the files hold them: doc_id, start (ids before it in all files), n_tokens, ids_crc32."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_py())
                sizes = np.diff(file.starts)
                crcs = np.empty(len(sizes), np.int64)
                step = max(1, len(sizes) // max(1, file.n_ids // (64 * BLOCK)))
                for a in range(0, len(sizes), step):  # a run of documents at a time keeps memory flat
                    b = min(a + step, len(sizes))
                    ids = memoryview(file.read(int(file.starts[a]), int(file.starts[b] - file.starts[a])).tobytes())
                    cuts = (4 * (file.starts[a : b + 1] - file.starts[a])).tolist()
                    crcs[a:b] = [zlib.crc32(ids[x:y]) for x, y in zip(cuts[:-1], cuts[1:])]
                n = len(sizes)
                yield pa.record_batch(
                    [
                        pa.array(np.full(n, file.partition, np.int32)), pa.array(np.full(n, file.shard, np.int32)),
                        pa.array(np.full(n, file.n_ids, np.int64)), pa.array(file.doc_ids, mask=~file.present),
                        pa.array(file.starts[:-1]), pa.array(sizes), pa.array(crcs),
                    ],
                    ["part", "shard", "shard_ids", "doc_id", "local_start", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").load(out_dir).select("content")
    rows = runtime.checkpoint(
        files.mapInArrow(documents, "part int, shard int, shard_ids long, doc_id long, local_start long, n_tokens long, ids_crc32 long")
    )
    shards = rows.groupBy("part", "shard").agg(F.first("shard_ids").alias("n"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per write task
    parts = shards.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_base"))
    bases = shards.select("part", "shard", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("base")).join(parts, "part")
    return rows.join(bases, ["part", "shard"]).select(
        "doc_id", (F.col("part_base") + F.col("base") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32"
    )


runtime.ship_with_tasks(sys.modules[__name__])
runtime.ship_with_tasks(tokens)
