"""Vector bin packing of documents into training sequences.

A sequence has three limits at once: tokens, segments and loss-bearing tokens.
The next piece for an open sequence is the waiting one whose demand vector has
the largest dot product with the room that is left, so that long pieces fill
empty sequences and short ones use up spare segments. Documents may be cut
anywhere: a piece that is too long fills the sequence and its rest waits on.
Each task packs the documents that it reads, without a shuffle; what remains at
its end goes to sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe import runtime
from edgeframe.llm import tokens


class SequencePacker:
    """Packs documents given one by one; pieces are ``(doc, start, length, sequence, offset)``.

    ``limits`` are tokens, segments and loss-bearing tokens per sequence. Every
    token of a document bears loss in the share ``loss`` (0 to 1) given with it.
    At most ``waiting`` pieces are held, so memory doesn't grow with the input.
    """

    def __init__(self, limits: tuple[int, int, int], waiting: int = 512):
        self.limits, self.waiting = np.array(limits, float), waiting
        self.docs: list[int] = []
        self.rest = np.zeros((0, 3), np.int64)  # start, length, parts per million that bear loss
        self.sequence = 0

    def add(self, doc: int, length: int, loss: float = 1.0) -> Iterator[tuple[int, int, int, int, int]]:
        """Take a document's tokens; yields the pieces of all sequences that are full now."""
        start, most = 0, int(self.limits[0])
        share = round(loss * 1e6)
        if share * most <= self.limits[2] * 1e6:
            while length - start >= most:
                yield doc, start, most, self.sequence, 0
                self.sequence, start = self.sequence + 1, start + most
        if start < length:
            self.docs.append(doc)
            self.rest = np.vstack([self.rest, [[start, length - start, share]]])
        while len(self.docs) >= self.waiting:
            yield from self._close(self._fill())

    def finish(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Pack all that waits; a part-filled sequence is cut at powers of two."""
        while self.docs:
            yield from self._close(self._fill())

    def _fill(self) -> list[tuple[int, int, int]]:
        """Choose and remove the pieces of one sequence."""
        room, taken = self.limits.copy(), []
        while self.docs and room[0] >= 1 and room[1] >= 1:
            share = self.rest[:, 2] / 1e6
            fits = np.minimum(self.rest[:, 1], room[0])  # a piece may be cut to the room that is left
            fits = np.where(share > 0, np.minimum(fits, np.floor(room[2] / np.maximum(share, 1e-9))), fits)
            demand = np.stack([fits / self.limits[0], np.full(len(fits), 1 / self.limits[1]), fits * share / self.limits[2]], 1)
            score = np.where(fits >= 1, demand @ (room / self.limits), -1.0)
            if room[1] > 1:  # whole pieces first while segments are left
                score -= np.where(fits < self.rest[:, 1], 1e-3, 0)
            k = int(score.argmax())
            if score[k] < 0 and fits[k] < 1:
                break
            use = int(fits[k])
            taken.append((self.docs[k], int(self.rest[k, 0]), use))
            room -= [use, 1, use * share[k]]
            if use == self.rest[k, 1]:
                del self.docs[k]
                self.rest = np.delete(self.rest, k, 0)
            else:
                self.rest[k, :2] += [use, -use]
        if not taken:
            raise ValueError("the limits leave no room for a single token")
        return taken

    def _close(self, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
        left, most = sum(x[2] for x in taken), int(self.limits[0])
        size, offset = (most if left == most else 1 << (left.bit_length() - 1)), 0
        for doc, start, length in taken:
            while length:
                use = min(length, size - offset)
                yield doc, start, use, self.sequence, offset
                start, length, left, offset = start + use, length - use, left - use, offset + use
                if offset == size:
                    self.sequence, offset = self.sequence + 1, 0
                    size = 1 << max(0, left.bit_length() - 1)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = 1024, max_segments: int = 64, max_loss_tokens: int = 1024,
    loss: str | None = None,
) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences; one row per piece.

    A document is its ids followed by ``end_id``; a null text counts as empty
    and a null doc_id stays null. ``start`` and ``doc_tokens`` count the
    document's ids, ``sequence_id`` and ``offset`` place the piece, gapless from
    0, and ``ids_crc32`` is the CRC-32 of its ids as unsigned 32-bit integers.
    ``loss`` names a column with the share of a document's tokens that bear loss
    (0 to 1; null counts as 1), as in instruction data whose prompts are masked;
    without it all do. Repeated rows are packed one by one. Other columns of
    ``docs`` are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = tokens.TokenEncoder(tokenizer_path), SequencePacker((max_tokens, max_segments, max_loss_tokens))
        held: dict[int, list] = {}  # ids of documents that are not placed to their end
        base, end, number = TaskContext.get().partitionId() << 32, np.array([end_id], "<u4"), 0
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

        def rows(pieces) -> list[tuple]:
            out = []
            for key, start, length, sequence, offset in pieces:
                doc, ids, left = held[key]
                crc = zlib.crc32(ids[start : start + length].tobytes())
                out.append((doc, start, length, crc, len(ids), base + sequence, offset))
                if left == length:
                    del held[key]
                else:
                    held[key][2] = left - length
            return out

        def table(found: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names)

        for batch in batches:
            found = []
            for doc, share, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.concatenate([ids, end])
                held[number] = [doc, ids, len(ids)]
                found += rows(packer.add(number, len(ids), share))
                number += 1
            if found:
                yield table(found)
        if found := rows(packer.finish()):
            yield table(found)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    share = F.coalesce(F.col(loss).cast("double"), F.lit(1.0)) if loss else F.lit(1.0)
    return docs.select(F.col("doc_id").cast("bigint"), "text", share.alias("share")).mapInArrow(pack, schema)


runtime.ship_with_tasks(sys.modules[__name__])
runtime.ship_with_tasks(tokens)
