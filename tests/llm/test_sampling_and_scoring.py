"""Resampling, language-model scores and token alignment against plain versions of the same rules."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from edgeframe.llm import alignment, language_model, packed_counts, resampling, texts

#: Made up: empty and blank texts, repeated lines, marks, letters outside ASCII, special tokens' strings and long runs.
ODD = [
    None, "", " ", "\n\n", "one two\nthree ONE two\nthree", "one two\nthree ONE two\nthree", "  a  b\tc \r\n a", "it's 3.5 É é é 中文 字",
    "<|endoftext|> </s> <0x41>", "x\x00y z", "▁ lost", "word " * 700, "x" * 5000, "ends\n", "\nstarts one", "one",
]


def documents(spark, rows):
    """Documents with columns of their own that operators may also use inside."""
    return spark.createDataFrame([(i, t, i, "kept") for i, t in rows], "doc_id long, text string, score long, block string")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_split_words_finds_every_word_of_every_text():
    for outside, pattern in ((texts.WHITE_SPACE, r"[^\x20\x09-\x0D]+"), (resampling.OUTSIDE_WORDS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        batch = pa.record_batch([pa.array(ODD)], ["text"])
        for most in (1, 50, 1 << 20):
            found = []
            for part in texts.slices(iter([batch.slice(0, 3), batch.slice(3)]), most):
                words = texts.split_words(part["text"], outside)
                per_text = [[] for _ in range(len(part))]
                for code, text in zip(words.code, words.text):
                    per_text[text].append(words.distinct[int(code)].as_py().decode())
                found += per_text
            assert found == [re.findall(pattern, lower(t)) for t in ODD]


def plain_resample(rows, target, seed, share, longest, buckets, least_words):
    def bag(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        grams = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(g.encode()) % buckets for g in grams]

    bags = [bag(t) for _, t in rows]
    corpus, wanted = (Counter(b for _, grams in part for b in grams) for part in (bags, [bag(t) for t in target]))
    s, t = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    out, able = {}, []
    for (i, _), (n_words, grams) in zip(rows, bags):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in grams) // max(len(grams), 1)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(grams), weight, score, None]
        if n_words >= least_words:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: math.floor(share * len(able))], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("longest, least_words", [(1, 2), (3, 0)])
def test_resampling_equals_the_plain_rule(spark, longest, least_words):
    rows = list(enumerate(ODD * 3))
    target = ["one two three", "three one", None, "é\nthree one two"]
    got = resampling.resample(documents(spark, rows), documents(spark, enumerate(target)), 7, 0.5, longest, 100, least_words).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == plain_resample(rows, target, 7, 0.5, longest, 100, least_words)


def test_resampling_of_empty_tables_and_missing_ids(spark):
    docs = documents(spark, [(None, "one two"), (1, "one two"), (1, "one two")])
    assert resampling.resample(docs.limit(0), docs, 1).count() == 0
    got = resampling.resample(docs, docs.limit(0), 1, share=1.0, least_words=1).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3] and len({r.weight for r in got}) == 1


def test_resampling_prefers_documents_like_the_target(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(["alpha", "beta", "gamma"] if i % 10 == 0 else ["delta", "eps", "zeta", "alpha"], 30))) for i in range(600)]
    target = [(i, " ".join(rng.choice(["alpha", "beta", "gamma"], 30))) for i in range(100)]
    got = resampling.resample(documents(spark, rows), documents(spark, target), 3, share=0.1, buckets=1000)
    assert got.where("rank IS NOT NULL AND doc_id % 10 = 0").count() > 40


def plain_scores(rows, held_out, trust):
    """The language model's definition, one token at a time; ``trust`` are the mixture weights to use."""
    docs = {i: [None, *re.findall(r"[^\x20\x09-\x0D]+", lower(t)), ""] for i, t in rows}
    train = [d for i, d in docs.items() if not held_out(i)]
    words, pairs = Counter(w for d in train for w in d), Counter(p for d in train for p in zip(d, d[1:]))
    n, v = sum(words.values()) - words[None], len([w for w in words if w is not None])
    out = {}
    for i, d in docs.items():
        base = score = 0.0
        for a, b in zip(d, d[1:]):
            p = (words[b] + 1) / (n + v + 1)
            t = trust[int(language_model.bucket(np.array([words[a]]))[0])]
            base, score = base + math.log10(p), score + math.log10(t * pairs[a, b] / max(words[a], 1) + (1 - t) * p)
        out[i] = (held_out(i), len(d) - 1, sum(words[w] > 0 for w in d[1:]), n, pytest.approx(base), pytest.approx(score))
    return out


@pytest.mark.parametrize("shard_keys", [40, 1_000_000])
def test_language_model_equals_the_plain_rule(spark, monkeypatch, shard_keys):
    learned = []
    monkeypatch.setattr(packed_counts, "SHARD_KEYS", shard_keys)
    monkeypatch.setattr(language_model, "learn_trust", lambda *a, fit=language_model.learn_trust: learned.append(fit(*a)) or learned[0])
    rows = list(enumerate(ODD * 3))
    docs = documents(spark, rows).repartition(5)
    got = language_model.score_documents(docs, F.col("doc_id") % 4 == 1, F.col("doc_id") % 3 == 0).collect()
    assert {r.doc_id: tuple(r[1:]) for r in got} == plain_scores(rows, lambda i: i % 4 == 1, learned[0])
    assert 0 < learned[0].max() < 1


def test_language_model_beats_word_frequencies_on_held_out_text(spark):
    rng = np.random.default_rng(4)
    follows = {w: rng.choice(40, 3) for w in range(40)}

    def text():
        w, out = 0, []
        for _ in range(60):
            w = int(rng.choice(follows[w]))
            out.append(f"w{w}")
        return " ".join(out)

    docs = documents(spark, [(i, text()) for i in range(200)])
    total = language_model.score_documents(docs, F.col("doc_id") % 5 == 0, F.col("doc_id") % 7 == 0).where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert total[1] > 0.6 * total[0]  # both are negative; a pair has 3 outcomes, a word 40


def test_mixture_weights_reach_the_largest_likelihood():
    rng = np.random.default_rng(1)
    ratio, n = np.exp(rng.normal(0, 2, 50)), rng.integers(1, 9, 50).astype(float)
    trust = language_model.learn_trust(np.full(50, 3), ratio, n)
    grid = np.linspace(0, 1, 1001)
    likelihood = (n * np.log(grid[:, None] * ratio + 1 - grid[:, None])).sum(1)
    assert abs(trust[3] - grid[likelihood.argmax()]) < 2e-3 and trust[0] == 0 and trust[9] == trust[3]


def test_language_model_without_training_or_documents(spark):
    docs = documents(spark, [(1, "a b"), (None, None)])
    assert language_model.score_documents(docs.limit(0), F.lit(False), F.lit(False)).count() == 0
    got = language_model.score_documents(docs, F.lit(True), F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.score) for r in got) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]


def plain_alignment(rows, a_path, b_path):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    a_bytes, out, linked = alignment.byte_level_bytes(a_path), {}, {}
    for i, text in rows:
        out[i], linked[i] = [0, 0, 0, 0, 0, 0, ""], []
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        pieces = [b.id_to_piece(k) for k in ids[1]]
        spelled = [a_bytes[k] for k in ids[0]], [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(ids[1], pieces)]
        if not text or any(b"".join(x) != (" " + text).encode() for x in spelled):
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in spelled]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = ["|".join(",".join(str(k) for k, e in zip(side, end) if low < e <= high) for side, end in zip(ids, ends)) for low, high in zip([0, *cuts], cuts)]
        linked[i] = [
            (x, y) for x, ex, bx in zip(ids[0], ends[0], spelled[0]) for y, ey, by in zip(ids[1], ends[1], spelled[1]) if ex - len(bx) < ey and ey - len(by) < ex
        ]
        out[i] = [len(ids[0]), len(ids[1]), len(groups), len(linked[i]), 0, 0, hashlib.sha256(";".join(groups).encode()).hexdigest()]
    count = Counter(p for pairs in linked.values() for p in set(pairs))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for i, pairs in linked.items():
        out[i][4:6] = sum(count[p] == best[p[0]] for p in pairs), sum(count[p] for p in pairs)
    return out


def test_alignment_equals_the_plain_rule(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = list(enumerate([t[:400] if t else t for t in ODD] * 2 + ["Tokenization of unbelievable   things, naïvely\n\n\tdone"]))
    got = alignment.align_documents(documents(spark, rows).repartition(4), *paths).collect()
    assert {r.doc_id: list(r[1:]) for r in got} == plain_alignment(rows, *paths)
    assert alignment.align_documents(documents(spark, []), *paths).count() == 0


def test_pointers_lead_to_the_last_token_of_each_group():
    rng = np.random.default_rng(8)
    for _ in range(50):
        a, b = (np.append(np.flatnonzero(rng.random(60) < rng.random()), 60) + 1 for _ in range(2))
        common = np.intersect1d(a, b)
        want = [np.searchsorted(b, common[np.searchsorted(common, end)]) for end in (*a, *b)]
        assert alignment.last_tokens(a, b).tolist() == want
