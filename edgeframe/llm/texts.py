"""Whole texts of an Arrow batch, cut into words without a Python loop over them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z alone


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Flags of the bytes in the given ranges, both ends included."""
    out = np.zeros(256, bool)
    for first, last in ranges:
        out[first : last + 1] = True
    return out


WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that no part has much more than ``most_bytes`` of text; null texts become empty."""
    for batch in batches:
        texts = pc.fill_null(batch[column], "")
        batch = batch.set_column(batch.schema.get_field_index(column), column, texts)
        part = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64)) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges[:-1], edges[1:]) if b > a)


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text starts in it, with the end of the last."""
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    stops = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[stops[0] : stops[-1]], stops - stops[0]


class Words(NamedTuple):
    code: np.ndarray  # of each word in turn: its place in ``distinct``
    distinct: pa.Array  # binary
    text: np.ndarray  # of each word: the number of its text
    at: np.ndarray  # of each word: its first byte among those of all texts


def split_words(texts: pa.Array, outside: np.ndarray) -> Words:
    """Lower-case A-Z, then take the runs of bytes that aren't ``outside`` words."""
    data, stops = raw(texts)
    data = LOWER[data]
    inside = ~outside[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = stops[:-1][stops[:-1] < len(data)]
    first[edges] = inside[edges]  # the text before may end in a word
    at = np.flatnonzero(first)
    place = np.append(np.cumsum(inside)[at] - 1, np.count_nonzero(inside))
    letters = data[inside]
    found = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(place), pa.py_buffer(letters)]).dictionary_encode()
    return Words(np.asarray(found.indices, dtype=np.int64), found.dictionary, np.searchsorted(stops, at, "right") - 1, at)


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers from 0 up as compressed bytes of the narrowest width."""
    narrow = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    head = f"{narrow.dtype.char}{len(narrow)} ".encode()
    return head + pa.compress(narrow.tobytes(), "zstd", asbytes=True)


def expand(data: bytes) -> np.ndarray:
    """The numbers that :func:`squeeze` packed, as 64-bit integers."""
    head, _, body = data.partition(b" ")
    kind, size = np.dtype(head[:1].decode()), int(head[1:])
    return np.frombuffer(pa.decompress(body, size * kind.itemsize, "zstd"), kind).astype(np.int64)
