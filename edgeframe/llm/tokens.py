"""Token ids of whole texts, encoding each repeated word only once per task.

Byte-pair encoding works word by word, and most words of a corpus repeat. A
batch of texts is cut before every run of white space, the distinct pieces are
encoded, and the ids of each text are gathered from them. That is exact for the
two tokenizer layouts recognised below, because neither joins characters across
such a cut; any other tokenizer file encodes whole texts.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space beyond the six ASCII characters below: such texts are encoded whole.
UNUSUAL = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
MARKS = ".,;:!?#*$%&|<>"
BATCH_BYTES = 8 << 20
MAX_WORDS = 600_000


def layout(tokenizer) -> str:
    """``spaced`` if a word's leading space is part of it, ``words`` if white space is dropped, else ``other``."""
    spec = json.loads(tokenizer.to_str())
    pre, norm = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    if spec["model"]["type"] != "BPE":
        return "other"
    if pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"] and norm is None:
        return "spaced"
    steps = [x["type"] for x in pre.get("pretokenizers", [])]
    rules = [x["type"] for x in (norm or {}).get("normalizers", [])]
    if steps == ["Split", "ByteLevel"] and pre["pretokenizers"][0]["behavior"] == "Removed" and rules == ["NFC", "Replace", "Lowercase"]:
        return "words"
    return "other"


class TokenEncoder:
    """Encodes Arrow string arrays with one ``tokenizers`` file; special tokens' strings count as plain text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.layout = layout(self.tokenizer)
        self.model = self.tokenizer.model
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [c for c in map(chr, range(0x80, 0x100)) if c.isalpha()]
        self.letters = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in letters}
        self.space = byte_level.pre_tokenize_str(" ")[0][0]
        self.words: dict[str, bytes] = {}

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _word(self, word: str) -> bytes:
        """Ids of one piece: plain Latin words go straight to the merge table, everything else through the tokenizer."""
        found = self.words.get(word)
        if found is not None:
            return found
        body = word[1:] if word[:1] == " " else word
        stem = body.rstrip(MARKS)
        if word[0] == "\n" and word[1:2].isalpha():
            ids = self._word("\n") + self._word(word[1:])
        elif len(stem) < len(body) and stem.isalpha():  # a run of marks is a piece of its own for both layouts
            ids = self._word(word[: len(stem) - len(body)]) + self._word(body[len(stem) :])
        elif body.isalpha() and (body.isascii() or max(body) < "Ā"):
            plain = body.lower() if self.layout == "words" else body
            plain = plain if plain.isascii() else plain.translate(self.letters)
            lead = self.space if self.layout == "spaced" and len(body) < len(word) else ""
            ids = array("I", [t.id for t in self.model.tokenize(lead + plain)]).tobytes()
        else:
            ids = self.whole(word).tobytes()
        if len(self.words) >= MAX_WORDS:
            self.words.clear()
        self.words[word] = ids
        return ids

    def _batch(self, texts: pa.Array) -> list[np.ndarray]:
        _, offsets, data = texts.buffers()
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        ends = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
        ends -= ends[0]
        space = SPACES[data]
        starts = space.copy()  # a piece starts with each run of white space and with each text
        starts[1:] &= ~space[:-1]
        starts[ends[:-1][ends[:-1] < len(data)]] = True
        cuts = np.flatnonzero(starts)
        pieces = pa.LargeStringArray.from_buffers(len(cuts), pa.py_buffer(np.append(cuts, len(data))), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        known = self.words.get
        ids = [known(w) or self._word(w) for w in coded.dictionary.to_pylist()]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, first = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(size) - size
        code = np.asarray(coded.indices)
        runs = size[code]
        stop = np.concatenate([[0], np.cumsum(runs)])
        flat = pool[np.repeat(first[code] - stop[:-1], runs) + np.arange(stop[-1])]
        cut = stop[np.searchsorted(cuts, ends)]
        return [flat[a:b] for a, b in zip(cut[:-1], cut[1:])]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the ids of each text in order (null counts as empty)."""
        texts = pc.fill_null(texts, "")
        if self.layout == "other":
            yield from (self.whole(t.as_py()) for t in texts)
            return
        unusual = np.asarray(pc.match_substring_regex(texts, UNUSUAL))
        done = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64)) // BATCH_BYTES
        edges = [0, *(np.flatnonzero(np.diff(done)) + 1).tolist(), len(texts)]
        for a, b in zip(edges[:-1], edges[1:]):
            if b > a:
                part = texts[a:b]
                for k, ids in enumerate(self._batch(part)):
                    yield self.whole(part[k].as_py()) if unusual[a + k] else ids
