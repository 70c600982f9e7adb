"""Align the tokens of two tokenizers over the same texts, by pointer jumping.

Both tokenizers cut the same bytes, each in its own places. Every token points
to the token that reaches farthest right among those of the other tokenizer that
overlap it. Replacing each pointer by its target's pointer doubles the distance
covered, so after a few rounds every token points to the last token of its
group: the smallest stretch at whose ends both tokenizers cut.

Tokens that overlap are linked. How many documents link a pair of token ids
tells which ids stand for each other, for example to carry embeddings over from
one vocabulary to another.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe import runtime
from edgeframe.llm import texts, tokens
from edgeframe.llm.texts import expand, raw, slices, squeeze
from edgeframe.operators.skew import balanced_lookup_join, find_hot_keys

BLOCK_BYTES = 3 << 20
SPACE = "▁"  # stands for a space in piece vocabularies
PAIR_BITS = 24  # a pair of ids is one number: the first id above these bits, the second below

_ALIGNED = "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>"
_COUNTED = "pairs array<long>, n_docs array<long>, held binary, times binary, sizes binary"
_RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def byte_level_bytes(path: str) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary, in which every byte has a printable character of its own."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    out = [b""] * (1 + max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]))
    for token, k in spec["model"]["vocab"].items():
        out[k] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return out


class PieceEncoder:
    """Encodes texts with a sentencepiece model, each different word of a batch once.

    That is exact because no piece of the vocabulary has a space after another
    character, so none reaches over the start of a run of spaces; a vocabulary
    with such pieces encodes whole texts.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(n[3:5], 16)]) if self.model.is_byte(k) else n.replace(SPACE, " ").encode() for k, n in enumerate(names)]
        self.space = [self.model.piece_to_id(SPACE)]
        self.by_word = not any(SPACE in n.lstrip(SPACE) for n in names)

    def encode(self, spaced: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start in it, with the end. Texts begin with a space, which the model adds itself."""
        data, stops = raw(spaced)
        starts = data == 0x20
        starts[1:] &= ~starts[:-1] if self.by_word else False
        starts[stops[:-1]] = True
        cuts = np.flatnonzero(starts)
        words = pa.Array.from_buffers(pa.large_string(), len(cuts), [None, pa.py_buffer(np.append(cuts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        ids = self.model.encode([w[1:] for w in words.dictionary.to_pylist()], num_threads=1)
        ids = [x or self.space for x in ids]  # the model adds no space to an empty text
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        pool, first = np.fromiter((x for word in ids for x in word), np.int64, sizes.sum()), np.cumsum(sizes) - sizes
        code = np.asarray(words.indices)
        ends = np.cumsum(np.append(0, sizes[code]))
        flat = pool[np.repeat(first[code] - ends[:-1], sizes[code]) + np.arange(ends[-1])]
        return flat, ends[np.searchsorted(cuts, stops)]


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of A, then each of B, the B token at whose end its group ends.

    ``ends_*`` are the byte offsets at which tokens end; both sequences cover the same bytes.
    """
    n = len(ends_a)
    starts_a, starts_b = (np.append(0, e[:-1]) for e in (ends_a, ends_b))
    reach_b = np.searchsorted(starts_b, ends_a) - 1  # the last B token that starts inside
    reach_a = np.searchsorted(starts_a, ends_b) - 1
    farther = ends_a[reach_a] > ends_b
    pointer = np.append(n + reach_b, np.where(farther, reach_a, n + np.arange(len(ends_b))))
    while True:
        doubled = pointer[pointer]
        if np.array_equal(doubled, pointer):
            return pointer - n
        pointer = doubled


def links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of an A and a B token that share a byte, in order of A."""
    starts_a, starts_b = (np.append(0, e[:-1]) for e in (ends_a, ends_b))
    low, high = np.searchsorted(ends_b, starts_a, "right"), np.searchsorted(starts_b, ends_a)
    n = high - low
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)


class Aligner:
    """Aligns blocks of texts; built once per task."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self.a, self.b = tokens.TokenEncoder(byte_level_path), PieceEncoder(piece_path)
        known = byte_level_bytes(byte_level_path), self.b.bytes
        self.bytes = [pa.array(x, pa.large_binary()) for x in known]
        # the decimal id with the mark that follows it: inside its group, then at the end of its side of the group
        self.names = pa.array([f"{k}{mark}".encode() for x, marks in zip(known, (",|", ",;")) for mark in marks for k in range(len(x))], pa.large_binary())

    def encode(self, spaced: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """Per tokenizer: ids of all texts, where each text's ids start, and the byte offsets at which tokens end.

        A text that either tokenizer doesn't give back byte by byte has no ids.
        """
        ids = list(self.a.encode(spaced))
        coded = [(np.concatenate(ids).astype(np.int64), np.cumsum([0, *map(len, ids)])), self.b.encode(spaced)]
        data, stops = raw(spaced)
        same, found = np.ones(len(spaced), bool), []
        for (flat, cut), table in zip(coded, self.bytes):
            text, ends = raw(table.take(pa.array(flat)))
            found.append(ends)
            if not np.array_equal(text, data) or not np.array_equal(ends[cut], stops):
                same &= [np.array_equal(text[ends[a] : ends[b]], data[c:d]) for a, b, c, d in zip(cut[:-1], cut[1:], stops[:-1], stops[1:])]
        out = []
        for (flat, cut), ends in zip(coded, found):
            keep = np.repeat(same, np.diff(cut))
            out.append((flat[keep], np.append(0, np.cumsum(np.diff(cut) * same)), np.cumsum(np.diff(ends)[keep])))
        return tuple(map(list, zip(*out)))

    def align(self, block: int, doc_ids: list, spaced: pa.Array) -> dict:
        """One row: per document the sizes and the digest of its groups, and the id pairs that its links hold."""
        (a, b), (cut_a, cut_b), (ends_a, ends_b) = self.encode(spaced)
        last = last_tokens(ends_a, ends_b)
        final = np.flatnonzero(last[len(a) :] == np.arange(len(b)))  # one B token per group
        group = np.searchsorted(final, last)
        group_a, group_b = group[: len(a)], group[len(a) :]
        n_groups = np.diff(np.searchsorted(final, cut_b))
        # written order: a group's A tokens, then its B tokens
        per_a, per_b = np.bincount(group_a, minlength=len(final)), np.bincount(group_b, minlength=len(final))
        order = np.empty(len(a) + len(b), np.int64)
        n_a, n_b = (len(x) for x in self.bytes)
        order[np.arange(len(a)) + (np.cumsum(per_b) - per_b)[group_a]] = a + n_a * np.append(np.diff(group_a) > 0, True)[: len(a)]
        order[np.arange(len(b)) + np.cumsum(per_a)[group_b]] = 2 * n_a + b + n_b * np.append(np.diff(group_b) > 0, True)[: len(b)]
        written, ends = raw(self.names.take(pa.array(order)))
        cuts = ends[cut_a + cut_b].tolist()
        digests = [hashlib.sha256(written[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(cuts[:-1], cuts[1:])]

        left, right = links(ends_a, ends_b)
        pairs, code = np.unique((a[left] << PAIR_BITS) + b[right], return_inverse=True)
        doc = np.searchsorted(cut_a, left, "right") - 1
        held, times = np.unique(doc * max(len(pairs), 1) + code, return_counts=True)
        of, held = held // max(len(pairs), 1), held % max(len(pairs), 1)
        return {
            "block": block, "doc_ids": doc_ids, "n_a": np.diff(cut_a), "n_b": np.diff(cut_b), "n_groups": n_groups,
            "n_links": np.bincount(doc, minlength=len(doc_ids)), "groups_sha256": digests, "pairs": pairs,
            "n_docs": np.bincount(held, minlength=len(pairs)), "held": squeeze(held), "times": squeeze(times),
            "sizes": squeeze(np.bincount(of, minlength=len(doc_ids))),
        }


def _blocks(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    columns = f"{_ALIGNED}, {_COUNTED}"
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(byte_level_path, piece_path), TaskContext.get().partitionId() << 32
        for part in slices(batches, BLOCK_BYTES):
            some = part.filter(pc.greater(pc.binary_length(part["text"]), 0))
            if len(some):
                row = aligner.align(number, some["doc_id"].to_pylist(), pc.binary_join_element_wise("", some["text"], " "))
                yield pa.record_batch([pa.array([row[f.name]], f.type) for f in schema], schema=schema)
                number += 1

    return docs.select("doc_id", "text").mapInArrow(align, columns)


def align_documents(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Align every document's tokens under a byte-level (A) and a sentencepiece (B) vocabulary.

    ``docs`` has doc_id and text; a space goes before each text. Returns per
    document its numbers of tokens, groups and links, how many links are the most
    frequent of their A id (``n_best``, ties included), the links' summed
    frequencies (``count_sum``) and the digest of its groups. A pair's frequency
    is the number of documents that link it. Null and empty texts, and texts
    that a tokenizer doesn't give back byte by byte, have no tokens: zeros and
    an empty digest. Repeated rows and ids count one by one; other columns are
    left out. An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    folder = runtime.new_run_dir(docs.sparkSession, "alignment")
    _blocks(rows, byte_level_path, piece_path).write.parquet(f"{folder}/blocks")
    blocks = docs.sparkSession.read.schema(f"{_ALIGNED}, {_COUNTED}").parquet(f"{folder}/blocks")

    sent = blocks.select(F.col("block").alias("asker"), F.explode(F.arrays_zip("pairs", "n_docs")).alias("x")).select("asker", F.col("x.pairs").alias("pair"), "x.n_docs")
    counts = runtime.checkpoint(sent.groupBy("pair").agg(F.sum("n_docs").alias("total"), F.count("*").alias("n_blocks")))
    first = F.shiftright("pair", PAIR_BITS).alias("first")
    highest = counts.groupBy(first).agg(F.max("total").alias("highest"))
    ranked = counts.select("*", first).join(highest, "first").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    hot = find_hot_keys(counts, ["pair"], "n_blocks")
    answers = balanced_lookup_join(sent.select("asker", "pair"), ranked, ["pair"], spread=["asker"], hot=hot)

    def total(block: pa.Table, answer: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        order = np.argsort(np.asarray(answer["pair"]))
        doc = np.repeat(np.arange(len(row["doc_ids"])), expand(row["sizes"]))
        held, times = expand(row["held"]), expand(row["times"])
        values = [np.asarray(answer[c]).astype(np.int64)[order] for c in ("best", "total")]
        sums = np.zeros((2, len(row["doc_ids"])), np.int64)
        for k, value in enumerate(values):
            np.add.at(sums[k], doc, times * value[held])
        columns = [pa.array(row["doc_ids"], pa.int64()), row["n_a"], row["n_b"], row["n_groups"], row["n_links"], *sums, row["groups_sha256"]]
        return pa.table([pa.array(c) for c in columns], names)

    names = [c.split()[0] for c in _RESULT.split(", ")]
    packed = blocks.drop("pairs", "n_docs")
    aligned = packed.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(total, _RESULT)
    zeros = [F.lit(0).cast("bigint").alias(n) for n in names[1:-1]]
    empty = rows.where("coalesce(text, '') = ''").select("doc_id", *zeros, F.lit("").alias(names[-1]))
    return aligned.unionByName(empty)


runtime.ship_with_tasks(sys.modules[__name__])
runtime.ship_with_tasks(texts)
runtime.ship_with_tasks(tokens)
