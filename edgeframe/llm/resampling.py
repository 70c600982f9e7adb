"""Draw the documents of a corpus that look most like a target set, by importance resampling.

Texts are bags of hashed n-grams. An n-gram's bucket gains what it is likelier
under the target than under the corpus, a document weighs the mean gain of its
n-grams, and Gumbel noise on top of the weights turns "the highest scores" into
a sample without replacement.

Corpora repeat lines (headers, notices, navigation), so lines are the unit of
work: texts are cut at newlines, the n-grams of each distinct line are counted
once and multiplied by how often the line occurs, and n-grams that reach over a
newline are added from the whole texts.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeframe import runtime
from edgeframe.llm.texts import byte_set, raw, slices, split_words

#: Words are runs of digits, letters and everything beyond ASCII.
OUTSIDE_WORDS = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
SLICE_BYTES = 8 << 20


def features(texts: pa.Array, longest: int, buckets: int, across: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every run of 1 to ``longest`` words; with ``across`` of those that span a newline alone."""
    words = split_words(texts, OUTSIDE_WORDS)
    names = words.distinct.to_pylist()
    line = np.searchsorted(np.flatnonzero(raw(texts)[0] == 10), words.at) if across else None
    run, grams, found = words.code, names, []  # grams: the text of each different run
    for size in range(1, longest + 1):
        if size > 1:
            pair, first, run = np.unique(run[:-1] * len(names) + words.code[size - 1 :], return_index=True, return_inverse=True)
            grams = [grams[a] + b" " + names[b] for a, b in zip((pair // max(len(names), 1)).tolist(), (pair % max(len(names), 1)).tolist())]
        whole = words.text[: len(run)] == words.text[size - 1 :]
        if across:
            whole &= line[: len(run)] != line[size - 1 :]
        bucket = np.fromiter((crc32(g) % buckets for g in grams), np.int64, len(grams))
        found.append((bucket[run][whole], words.text[: len(run)][whole]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _counted(rows: DataFrame, longest: int, buckets: int, across: bool) -> DataFrame:
    """``bucket`` and ``n`` of the rows' ``text``, each times the row's ``times``; at most one row a bucket leaves a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in slices(batches, SLICE_BYTES):
            bucket, text = features(part["text"], longest, buckets, across)
            np.add.at(total, bucket, np.asarray(part["times"])[text])
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    return rows.select("text", "times").mapInArrow(count, "bucket long, n long")


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; only these ``buckets`` sums reach Spark's driver."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).where("text <> ''")
    counts = _counted(lines.groupBy("text").agg(F.count("*").alias("times")), longest, buckets, False)
    if longest > 1:
        counts = counts.unionByName(_counted(docs.select("text", F.lit(1).cast("bigint").alias("times")), longest, buckets, True))
    out = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-likelihood ratio of target to corpus per bucket, each count smoothed by one, rounded down."""
    size, wanted = float(corpus.sum()) + len(corpus), float(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * size / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())])


def weigh(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down, 0 without a feature."""

    def measure(texts: pa.Array, across: bool) -> np.ndarray:
        bucket, text = features(texts, longest, len(gain), across)
        sums = [np.bincount(text, w, len(texts)) for w in (gain[bucket], None)]
        return np.stack(sums).astype(np.int64)

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            lines = pc.split_pattern(part["text"], "\n")
            coded = lines.flatten().dictionary_encode()
            words = np.bincount(split_words(coded.dictionary, OUTSIDE_WORDS).text, minlength=len(coded.dictionary))
            known = np.vstack([measure(coded.dictionary, False), words])[:, np.asarray(coded.indices)]
            running = np.concatenate([np.zeros((3, 1), np.int64), np.cumsum(known, axis=1)], axis=1)
            stops = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(lines)))])
            total, n, n_words = running[:, stops[1:]] - running[:, stops[:-1]]
            if longest > 1:
                total, n = np.stack([total, n]) + measure(part["text"], True)
            yield pa.record_batch([part["doc_id"], *map(pa.array, (n_words, n, total // np.maximum(n, 1)))], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(weights, "doc_id long, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, seed: int, share: float, least_words: int) -> DataFrame:
    """Add ``score`` (weight plus Gumbel noise) and ``rank`` among the documents drawn, null for the others.

    Scores are whole thousandths of a logarithm, so there are some ten thousand
    different ones at any corpus size. Counting documents per score tells where
    each score's ranks start, and no task orders more than the documents of one.
    """
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    scored = runtime.checkpoint(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    able = F.col("n_words") >= least_words
    levels = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    wanted = round(share * 1e6) * (levels.agg(F.sum("n")).first()[0] or 0) // 1_000_000
    higher = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = levels.select("score", higher.alias("higher")).where(F.col("higher") < wanted)
    columns = ["doc_id", "n_features", "weight", "score"]
    placed = scored.join(F.broadcast(levels), "score", "left").withColumn("higher", F.when(able, F.col("higher")))
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "weight", "n_features"))
    near = placed.where("higher IS NOT NULL").select(*columns, F.when(place <= wanted, place).alias("rank"))
    return near.unionByName(placed.where("higher IS NULL").select(*columns, F.lit(None).cast("bigint").alias("rank")))


def resample(
    docs: DataFrame, target: DataFrame, seed: int, share: float = 0.1, longest: int = 2, buckets: int = 10_000, least_words: int = 20
) -> DataFrame:
    """Draw ``share`` of the documents with at least ``least_words`` words so that they resemble ``target``.

    ``docs`` has doc_id and text, ``target`` has text. Returns every document
    with ``n_features``, ``weight``, ``score`` and ``rank``, 1 for the first
    drawn. Null and empty texts have no features, weigh 0 and count only if
    ``least_words`` is 0. Ties go to the smaller doc_id. Noise comes from seed
    and doc_id, so repeated rows are drawn side by side; a null doc_id is a
    value of its own. Other columns are left out. An empty corpus gives no
    rows, an empty target favours rare n-grams.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    return draw(weigh(docs, gain, longest), seed, share, least_words)


runtime.ship_with_tasks(sys.modules[__name__])
