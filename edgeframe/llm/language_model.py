"""Score documents by a word-pair language model with deleted interpolation.

A word's probability after the word before it mixes two estimates: the share of
that pair among all pairs with the same first word (maximum likelihood), and the
word's own smoothed frequency. How far the first can be trusted depends on how
often the first word was seen, so each such frequency bucket has a weight of its
own. The weights are learned by expectation-maximisation on documents whose
counts were deleted from the estimates.

Documents travel in blocks of coded words. The counts of all words and pairs
are added up in shards and returned to the blocks (see :mod:`.packed_counts`), so
neither a vocabulary nor a table of pairs has to fit anywhere.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe import runtime
from edgeframe.llm import packed_counts
from edgeframe.llm.packed_counts import add_up, mix, packs, totals
from edgeframe.llm.texts import WHITE_SPACE, expand, slices, split_words, squeeze

BLOCK_BYTES = 8 << 20
BUCKETS = 48  # of how often the first word of a pair was seen, by powers of two
STEPS_PER_OCTAVE = 8  # how finely likelihood ratios are told apart when weights are learned
START, END = 0, 1  # codes of the marks around every document

_BLOCKS = (
    "block long, deleted boolean, n_tokens long, n_trained long, doc_ids array<long>, held_out array<boolean>, "
    "sizes binary, codes binary, marks binary, names binary"
)
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents (``doc_id, text, held_out, deleted``) as blocks of word codes; a block is deleted from estimates as a whole or not."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        number = TaskContext.get().partitionId() << 32
        halves = (batch.filter(batch["deleted"] if x else pc.invert(batch["deleted"])) for batch in batches for x in (True, False))
        for part in slices(halves, BLOCK_BYTES):
            words = split_words(part["text"], WHITE_SPACE)
            sizes = np.bincount(words.text, minlength=len(part)) + 2
            stops = np.cumsum(sizes)
            codes = np.full(stops[-1], -1)
            codes[stops - sizes], codes[stops - 1] = START, END
            codes[codes < 0] = words.code + 2
            names = np.array([START, END, *map(xxhash.xxh3_64_intdigest, words.distinct.to_pylist())], np.uint64)
            trained = int((sizes - 1)[~np.asarray(part["held_out"])].sum())
            row = {
                "block": number, "deleted": part["deleted"][0].as_py(), "n_tokens": int(stops[-1]), "n_trained": trained,
                "doc_ids": part["doc_id"].to_pylist(), "held_out": part["held_out"].to_pylist(), "sizes": squeeze(sizes),
                "codes": squeeze(codes), "marks": squeeze(names >> np.uint64(48)), "names": names.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], schema)
            number += 1

    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, _BLOCKS.split(", "))])
    return docs.select("doc_id", "text", "held_out", "deleted").mapInArrow(code, _BLOCKS)


class Pairs:
    """A block's different words and word pairs, and the shard that counts each: words in even shards, pairs in odd ones."""

    def __init__(self, row: dict, n_shards: int):
        self.codes, marks = expand(row["codes"]), expand(row["marks"])
        follows = np.flatnonzero(self.codes[1:] != START)  # places of first words; a new document follows no word
        self.size = len(marks)
        self.pairs, self.pair = np.unique(self.codes[follows] * self.size + self.codes[follows + 1], return_inverse=True)
        spread = (marks[self.pairs // self.size] * 40503 + marks[self.pairs % self.size]) * 2654435761 >> 16
        self.shards = 2 * (marks * 2654435761 >> 16) % (2 * n_shards), 2 * spread % (2 * n_shards) + 1
        self.follows = follows


def _sent(blocks: DataFrame, n_shards: int) -> DataFrame:
    """What each block adds to the counts, kept and deleted ones apart; held-out documents ask but add nothing."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                p = Pairs(row, n_shards)
                names = np.frombuffer(row["names"], np.uint64)
                adds = np.repeat(~np.array(row["held_out"]), expand(row["sizes"])).astype(np.float64)
                pair_names = mix(names[p.pairs // p.size] * np.uint64(0x9E3779B97F4A7C15) + names[p.pairs % p.size])
                counted = np.bincount(p.codes, adds, p.size), np.bincount(p.pair, adds[p.follows], len(p.pairs))
                for shard, keys, n in zip(p.shards, (names, pair_names), counted):
                    n = n.astype(np.int64)
                    sums = (n * 0, n) if row["deleted"] else (n, n * 0)
                    yield from map(lambda x: pa.RecordBatch.from_pylist([x], schema), packs(row["block"], shard, keys, *sums))

    schema = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("amounts", pa.binary())])
    return blocks.select("block", "deleted", "held_out", "sizes", "codes", "marks", "names").mapInArrow(send, packed_counts.PACKS)


def bucket(seen: np.ndarray) -> np.ndarray:
    """Frequency bucket of a first word: 0 unseen, then one per power of two."""
    return np.frexp(seen.astype(np.float64))[1].clip(0, BUCKETS - 1)


@dataclass
class Model:
    """What scoring needs beside the counts: totals, and the trust in pairs for each bucket."""

    n_shards: int
    tokens: int  # training tokens
    words: int  # different ones
    trust: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))

    def estimates(self, p: Pairs, words: np.ndarray, pairs: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token but the start marks: its smoothed frequency, its share after the word before, and that word's bucket."""
        seen = words[p.codes[p.follows]]
        base = (words[p.codes[p.follows + 1]] + 1) / (tokens + self.words + 1)
        return base, pairs[p.pair] / np.maximum(seen, 1), bucket(seen)


def learn_trust(bucket: np.ndarray, ratio: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights of the pair estimate per bucket, by expectation-maximisation.

    ``ratio`` is how much likelier the pair estimate makes a token than its
    frequency does, ``n`` how many tokens have it. Buckets without any token
    take the weight of the nearest lower one.
    """
    trust = np.full(BUCKETS, 0.5)
    total = np.bincount(bucket, n, BUCKETS)
    for _ in range(200):
        mixed = trust[bucket] * ratio
        share = np.bincount(bucket, n * mixed / (mixed + 1 - trust[bucket]), BUCKETS) / np.maximum(total, 1)
        moved = np.abs(share - trust)[total > 0].max(initial=0)
        trust = np.where(total > 0, share.clip(0, 1 - 1e-6), trust)
        if moved < 1e-6:
            break
    trust[0] = 0.0  # an unseen word has no pairs
    filled = np.maximum.accumulate(np.where((total > 0) | (np.arange(BUCKETS) == 0), np.arange(BUCKETS), 0))
    return trust[filled]


def _fit(blocks: DataFrame, answers: DataFrame, model: Model, kept_tokens: int) -> np.ndarray:
    """Learn the trust in pairs from the deleted blocks, whose own counts are left out of the estimates."""

    def ratios(block: pa.Table, answer: pa.Table) -> pa.Table:
        p = Pairs(block.to_pylist()[0], model.n_shards)
        words, pairs = (totals(answer.filter(pc.equal(pc.bit_wise_and(answer["shard"], 1), k)), p.shards[k], 2)[0] for k in (0, 1))
        base, share, seen = model.estimates(p, words, pairs, kept_tokens)
        with np.errstate(divide="ignore"):
            step = np.where(share > 0, np.round(np.log2(share / base) * STEPS_PER_OCTAVE), -(1 << 20)).astype(np.int64)
        cells, n = np.unique(np.stack([seen, step]), axis=1, return_counts=True)
        return pa.table([*cells, n], ["bucket", "step", "n"])

    rows = blocks.where("deleted").select("block", "codes", "marks").groupBy("block").cogroup(answers.groupBy("block"))
    found = rows.applyInArrow(ratios, "bucket long, step long, n long").groupBy("bucket", "step").agg(F.sum("n")).collect()
    seen, step, n = np.array(found, np.int64).reshape(-1, 3).T
    return learn_trust(seen, np.where(step > -(1 << 20), np.exp2(step / STEPS_PER_OCTAVE), 0.0), n.astype(np.float64))


def score_documents(docs: DataFrame, held_out: Column, deleted: Column) -> DataFrame:
    """Log10 probability of every document under a model of those that aren't ``held_out``.

    ``docs`` has doc_id and text. A-Z count as a-z, words end at white space, and
    each text ends with an end token. Returns ``doc_id, held_out, n_tokens,
    n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (by
    smoothed word frequency alone) and ``score``. ``deleted`` marks the part of
    the training documents whose counts are left out while the mixture weights
    are learned; the finished model counts them too. Null and empty texts score
    their end token. Repeated rows and ids are scored one by one, other columns
    left out. Without a training document, every token is unknown.
    """
    spark = docs.sparkSession
    out, test = F.coalesce(held_out, F.lit(False)), F.coalesce(deleted, F.lit(False))
    marked = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", out.alias("held_out"), (test & ~out).alias("deleted"))
    folder = runtime.new_run_dir(spark, "language-model")
    _blocks(marked).write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    size, trained, kept = blocks.agg(F.sum("n_tokens"), F.sum("n_trained"), F.sum(F.when(~F.col("deleted"), F.col("n_trained")))).first()
    n_shards = 1 + (size or 0) // packed_counts.SHARD_KEYS
    add_up(_sent(blocks, n_shards)).write.parquet(f"{folder}/answers")
    answers = spark.read.schema(packed_counts.ANSWERS).parquet(f"{folder}/answers")
    words = answers.where("shard % 2 = 0").agg(F.sum("n_keys")).first()[0] or 0
    model = Model(n_shards, trained or 0, words - 1 if trained else 0)  # start marks aren't words
    answers = answers.select("block", "shard", "totals")
    model.trust = _fit(blocks, answers.join(blocks.where("deleted").select("block"), "block", "left_semi"), model, kept or 0)

    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        p = Pairs(row, model.n_shards)
        words, pairs = (totals(answer.filter(pc.equal(pc.bit_wise_and(answer["shard"], 1), k)), p.shards[k], 2).sum(0) for k in (0, 1))
        base, share, seen = model.estimates(p, words, pairs, model.tokens)
        trust = model.trust[seen]
        sizes = expand(row["sizes"]) - 1
        first = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x, first) for x in (np.log10(base), np.log10(trust * share + (1 - trust) * base))]
        known = np.add.reduceat((words[p.codes[p.follows + 1]] > 0).astype(np.int64), first)
        doc_ids = pa.array(row["doc_ids"], pa.int64())
        return pa.table([doc_ids, *map(pa.array, (row["held_out"], sizes, known, *sums))], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    rows = blocks.select("block", "doc_ids", "held_out", "sizes", "codes", "marks").groupBy("block").cogroup(answers.groupBy("block"))
    scored = rows.applyInArrow(score, _SCORES)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


runtime.ship_with_tasks(sys.modules[__name__])
