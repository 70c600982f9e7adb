"""Corpus-wide counts of keys, returned to the blocks of documents that hold them.

Statistics such as word pairs have nearly as many keys as the corpus has tokens.
As rows they would cost more to shuffle and join than all other work. So a block
of documents sends its distinct keys in packs, one for each shard of the key
space; a shard adds up what all blocks sent and answers each pack in its own
order. A key is sent once per block, so a frequent one is no heavier than others.

A shard holds about ``SHARD_KEYS`` keys at a time, however large the corpus is.
Larger blocks and shards send fewer packs; raise both where tasks have memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgeframe import runtime
from edgeframe.llm import texts
from edgeframe.llm.texts import expand, squeeze

SHARD_KEYS = 1_000_000
KEY_BYTES = 6  # with the shard, which other bits choose, enough to tell a shard's keys apart
PACKS = "shard int, block long, keys binary, amounts binary"
ANSWERS = "shard int, block long, totals binary, n_keys long"


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes once more, so that sums of them are hashes too."""
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def packs(block: int, shard: np.ndarray, keys: np.ndarray, *amounts: np.ndarray) -> Iterator[dict]:
    """One row per shard with the block's keys and what it adds to each; ``shard`` says where each key goes."""
    order = np.argsort(shard, kind="stable")
    edges = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1))
    low = keys[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
    sums = np.stack(amounts)[:, order]
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield {"shard": int(shard[order[a]]), "block": block, "keys": low[a:b].tobytes(), "amounts": squeeze(sums[:, a:b].ravel())}


def _add_up(packs: pa.Table) -> pa.Table:
    """Totals of one shard: each pack's ``totals`` in its own order, and with the first pack how many keys have any."""
    low = [np.frombuffer(k, np.uint8).reshape(-1, KEY_BYTES) for k in packs["keys"].to_pylist()]
    stops = np.cumsum([0, *map(len, low)])
    keys = np.zeros((stops[-1], 8), np.uint8)
    keys[:, :KEY_BYTES] = np.concatenate(low)
    found, place = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    amounts = np.concatenate([expand(x).reshape(-1, b - a) for x, a, b in zip(packs["amounts"].to_pylist(), stops[:-1], stops[1:])], axis=1)
    totals = np.stack([np.bincount(place, row, len(found)).astype(np.int64) for row in amounts])
    held = [int(np.count_nonzero(totals.sum(0))), *[0] * (len(low) - 1)]
    answers = [squeeze(totals[:, place[a:b]].ravel()) for a, b in zip(stops[:-1], stops[1:])]
    return pa.table([packs["shard"], packs["block"], pa.array(answers, pa.binary()), pa.array(held)], ["shard", "block", "totals", "n_keys"])


def add_up(packs: DataFrame) -> DataFrame:
    """Answer every pack: ``totals`` over all blocks for its keys, and ``n_keys``, whose sum is the number of different keys with a total above 0."""
    return packs.groupBy("shard").applyInArrow(_add_up, ANSWERS)


def totals(answers: pa.Table, shard: np.ndarray, n_amounts: int) -> np.ndarray:
    """The totals of a block's keys, one row per amount, in the order in which ``shard`` listed them for :func:`packs`."""
    out = np.zeros((n_amounts, len(shard)), np.int64)
    parts = sorted(zip(answers["shard"].to_pylist(), answers["totals"].to_pylist()))
    if parts:
        out[:, np.argsort(shard, kind="stable")] = np.concatenate([expand(t).reshape(n_amounts, -1) for _, t in parts], axis=1)
    return out


runtime.ship_with_tasks(sys.modules[__name__])
runtime.ship_with_tasks(texts)
