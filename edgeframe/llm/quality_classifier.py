"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every passage
is encoded, gated attention weighs the passages, and the weighted sum gives the
score. So a few telling passages can decide, in texts of any length.

Passages are encoded by what they look like: kinds of characters, word lengths
and repetition. No language, source or id takes part.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe import runtime

PASSAGE_WORDS, BATCH_BYTES, HIDDEN = 64, 4 << 20, 12
CHARACTERS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b".,;:!?", b"_=+/\\^~@{}[]()", bytes(range(128, 256)))
FEATURES = len(CHARACTERS) + 6


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of ``texts``, and the first passage of each text (and the end).

    A passage has up to 64 words. A text without words has one passage of zeros.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    ends = np.asarray(split.offsets, dtype=np.int64)
    size = np.asarray(pc.binary_length(words), dtype=np.int64)
    real = np.concatenate([[0], np.cumsum(size > 0)])
    counts = np.diff(real[ends - ends[0]])
    words, size = words.filter(pa.array(size > 0)), size[size > 0]
    bags = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(bags)])
    out = np.zeros((first[-1], FEATURES), np.float32)
    if not len(size):
        return out, first
    before = np.repeat(np.cumsum(counts) - counts, counts)
    of = np.repeat(first[:-1], counts) + (np.arange(len(size)) - before) // PASSAGE_WORDS
    n, chars = np.bincount(of, minlength=len(out)), np.bincount(of, size, len(out))
    some = np.maximum(n, 1)
    code = np.asarray(words.dictionary_encode().indices).astype(np.int64)
    data = np.frombuffer(pc.binary_join(pa.array([words], pa.list_(words.type)), "")[0].as_buffer(), np.uint8)
    starts = np.cumsum(size) - size
    for k, kind in enumerate(CHARACTERS):
        table = np.zeros(256, np.uint8)
        table[list(kind)] = 1
        held = np.add.reduceat(table[data], starts, dtype=np.int64)
        out[:, k] = np.bincount(of, held, len(out)) / np.maximum(chars, 1)
    again = (code[1:] == code[:-1]) & (of[1:] == of[:-1])
    pairs = np.unique(of * (code.max() + 1) + code) // (code.max() + 1)
    out[:, -6] = np.bincount(of[1:], again, len(out)) / some
    out[:, -5] = np.bincount(pairs, minlength=len(out)) / some
    out[:, -4] = np.log1p(chars / some)
    out[:, -3] = np.log1p(n)
    out[:, -2] = np.bincount(of, size <= 3, len(out)) / some
    out[:, -1] = n > 0
    return out, first


def batches_of(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of about 4 MB of text, so that memory doesn't follow the batch."""
    size = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    edges = np.flatnonzero(np.diff(np.cumsum(size) // BATCH_BYTES)) + 1
    for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(texts)]):
        yield texts[a:b]


@dataclass
class Attention:
    """Gated attention over passages: encoder, two gates, attention and output weights."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, first[:-1]
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = (t * g) @ w["attend"]
        bag = np.repeat(np.arange(len(starts)), np.diff(first))
        e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["out_bias"], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "bag": bag, "score": score}

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, f = self.weights, self.forward(x, first)
        h, t, g, a, bag = f["h"], f["t"], f["g"], f["a"], f["bag"]
        miss = (f["score"] - label) / len(label)
        dz = miss[:, None] * w["out"]
        da = (dz[bag] * h).sum(1)
        de = a * (da - np.add.reduceat(a * da, first[:-1])[bag])
        dtg = de[:, None] * w["attend"]
        dt, dg = dtg * g * (1 - t**2), dtg * t * g * (1 - g)
        dh = (a[:, None] * dz[bag] + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - h**2)
        return {
            "encode": f["x"].T @ dh, "encode_bias": dh.sum(0), "tanh": h.T @ dt, "gate": h.T @ dg,
            "attend": (t * g).T @ de, "out": f["z"].T @ miss, "out_bias": miss.sum(),
        }


def train(bags: list[np.ndarray], labels: np.ndarray, steps: int = 1500, batch: int = 128, seed: int = 1) -> Attention:
    """Fit the network with Adam on mini-batches of bags."""
    rng = np.random.default_rng(seed)
    every = np.concatenate(bags).astype(np.float64)
    make = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    weights = {
        "encode": make(FEATURES, HIDDEN), "encode_bias": np.zeros(HIDDEN), "tanh": make(HIDDEN, HIDDEN), "gate": make(HIDDEN, HIDDEN),
        "attend": make(HIDDEN), "out": make(HIDDEN), "out_bias": np.zeros(()),
    }
    model = Attention(every.mean(0), every.std(0) + 1e-3, weights)
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(bags), min(batch, len(bags)))
        edges = np.cumsum([0, *(len(bags[k]) for k in chosen)])
        found = model.gradients(np.concatenate([bags[k] for k in chosen]), edges, labels[chosen])
        for k, d in found.items():
            first[k] = 0.9 * first[k] + 0.1 * d
            second[k] = 0.999 * second[k] + 0.001 * d * d
            move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
            weights[k] = weights[k] - 0.01 * (1 - step / (steps + 1)) * move
    return model


def sample_labels(labels: DataFrame, most_rows: int = 8_000) -> DataFrame:
    """About ``most_rows`` distinct rows of ``labels`` (doc_id, quality) at most, chosen by hash.

    The result is small enough to broadcast, so labelled texts are picked out of
    a corpus without shuffling it. Rows without an id or a label are left out.
    """
    labels = runtime.checkpoint(labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IS NOT NULL").distinct())
    share = min(1.0, most_rows / max(labels.count(), 1))
    return labels.where(F.shiftrightunsigned(F.xxhash64("doc_id", "quality"), 11) < int(share * (1 << 53)))


def fit(labelled: DataFrame, most_rows: int = 8_000) -> Attention | float:
    """Train on ``labelled`` (text, quality 0 or 1; null labels are left out).

    At most about ``most_rows`` different documents are used, chosen by hash, each with
    all its passages. With one kind of label only, the score is that label for every text, and 0.5 without any.
    """
    labelled = labelled.where("quality IS NOT NULL").select("text", F.col("quality").cast("double").alias("quality"))
    share = min(1.0, most_rows / max(labelled.count(), 1))
    chosen = labelled.where(F.shiftrightunsigned(F.xxhash64("text", "quality"), 11) < int(share * (1 << 53))).distinct()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in batches_of(batch.column(0)):
                x, first = passages(texts)
                bags = [x[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.record_batch([pa.array(bags, pa.binary()), batch.column(1)[done : done + len(texts)]], ["bag", "quality"])
                done += len(texts)

    rows = chosen.mapInArrow(encode, "bag binary, quality double").toArrow()
    labels = np.asarray(rows["quality"])
    if len(set(labels.tolist())) < 2:
        return float(labels[0]) if len(labels) else 0.5
    order = sorted(range(len(labels)), key=lambda k: (rows["bag"][k].as_py(), labels[k]))  # the same model, however rows arrive
    bags = [np.frombuffer(rows["bag"][k].as_py(), np.float32).reshape(-1, FEATURES) for k in order]
    return train(bags, labels[order])


def score_documents(docs: DataFrame, model: Attention | float, column: str = "score") -> DataFrame:
    """Add the probability of quality 1 to every row of ``docs``, from all passages of ``text``.

    A null text counts as empty; empty texts have a score too. A column named
    like the new one is replaced.
    """
    docs = docs.drop(column)
    at, names = docs.columns.index("text"), [*docs.columns, column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for texts in batches_of(batch.column(at)):
                if len(texts):
                    known = model if isinstance(model, float) else None
                    scores.append(np.full(len(texts), known) if known is not None else model.forward(*passages(texts))["score"])
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())], names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, `{column}` double")


runtime.ship_with_tasks(sys.modules[__name__])
