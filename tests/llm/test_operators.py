"""Each operator on small rows that the tests build, against a brute-force version or an exact round trip."""

import hashlib
import itertools
import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from edgeframe import runtime
from edgeframe.llm import (
    chat_format, license_scan, mixing, mtree, packing, quality_classifier, quality_rules, simhash, token_files, tokens, url_filter,
)
from edgeframe.operators.components import connected_components

PROSE = "the cat and the dog of it"
#: Made up: odd texts with white space, marks and letters that tokenizers treat apart.
ODD = [None, "", " ", "\n\n a  b\tc ", "it's don't 'S x", "É é ﬁ <|endoftext|> 12a3,b.c ... a.. b,, x\x01z", "中文 字", "a  b", "word " * 3000]


def documents(spark, texts):
    rows = [(i, t, "en", "s", 5, f"kept{i}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, _score string")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return tokens.TokenEncoder(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_token_ids_are_those_of_the_whole_text(encoder):
    whole = encoder.tokenizer.encode_batch([t or "" for t in ODD], add_special_tokens=False)
    assert [x.tolist() for x in encoder.encode(pa.array(ODD))] == [x.ids for x in whole]


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(width):
    ids = np.random.default_rng(1).integers(0, 1 << width, 1001).astype("<u4")
    assert (token_files.unpack(token_files.pack(ids, width), width, len(ids)) == ids).all()
    file = token_files.TokenFile(token_files.shard_bytes([(1, ids), (None, np.tile(ids, 9))], width, 0, 0) + b"\n")
    assert (file.read(4000, 5000) == np.concatenate([ids, np.tile(ids, 9)])[4000:9000]).all()


def test_token_files_hold_every_document_in_order(spark, scratch, encoder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(documents(spark, ODD).repartition(3), f"{scratch}/t", path, end_id=2, shard_ids=50)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/t").collect())
    ids = [np.append(x, 2).astype("<u4") for x in tokens.TokenEncoder(path).encode(pa.array(ODD))]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    assert [tuple(r) for r in rows] == [(i, starts[i], len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)]


def test_packing_places_every_token_once_within_all_limits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(documents(spark, ODD * 5), path, end_id=0, max_tokens=64, max_segments=4, max_loss_tokens=64).toPandas()
    for _, doc in rows.sort_values("start").groupby("doc_id"):
        assert doc.start.tolist() == [0, *doc.length.cumsum()[:-1]] and doc.length.sum() == doc.doc_tokens.iloc[0]
    for _, one in rows.sort_values("offset").groupby("sequence_id"):
        size = one.length.sum()
        assert one.offset.tolist() == [0, *one.length.cumsum()[:-1]] and len(one) <= 4 and size & (size - 1) == 0
    assert rows.doc_id.nunique() == 45


def test_loss_column_closes_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, [f"{PROSE} {k}" for k in range(60)]).withColumn("answer", F.when(F.col("doc_id") % 2 == 0, 0.0).when(F.col("doc_id") % 3 == 0, 0.5)).coalesce(1)
    rows = packing.pack_documents(docs, path, end_id=0, max_tokens=64, max_segments=8, max_loss_tokens=24, loss="answer").toPandas()
    share = {k: 0.0 if k % 2 == 0 else 0.5 if k % 3 == 0 else 1.0 for k in range(60)}
    rows["loss"] = rows.length * rows.doc_id.map(share)
    sums = rows.groupby("sequence_id").loss.sum()
    assert rows.length.sum() == rows.groupby("doc_id").doc_tokens.first().sum() and 20 < sums.max() <= 24


def test_packer_respects_loss_tokens():
    packer = packing.SequencePacker((100, 8, 50))
    pieces = [p for k in range(30) for p in packer.add(k, 40, loss=1.0 if k % 2 else 0.0)] + list(packer.finish())
    loss = {}
    for doc, _, length, sequence, _ in pieces:
        loss[sequence] = loss.get(sequence, 0) + length * (doc % 2)
    assert max(loss.values()) <= 50 and sum(p[2] for p in pieces) == 1200


def test_trie_join_finds_the_groups_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    values = [0, 0b1111, -1, *rng.integers(-(2**63), 2**63 - 1, 60).tolist()]
    for v in values[3:40]:
        for _ in range(3):
            values.append(int(np.int64(v) ^ np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 63, rng.integers(1, 8)))))
    values = sorted(set(values))
    nodes = spark.createDataFrame(list(enumerate(values)), "id long, fp long")
    for cell_rows in (4096, 1):
        found = {r.node: r.root for r in connected_components(simhash.near_links(nodes, 4, cell_rows, run_rows=40)).collect()}
        root = list(range(len(values)))
        for _ in root:
            for i, a in enumerate(values):
                for j in range(i):
                    if ((a ^ values[j]) & (2**64 - 1)).bit_count() <= 4:
                        root[i] = root[j] = min(root[i], root[j])
        assert [found.get(i, i) for i in range(len(values))] == root


def test_dense_groups_keep_few_links(monkeypatch):
    bits = np.array(list(itertools.combinations(range(12), 2)))
    values = np.unique(np.concatenate([[0], (np.uint64(1) << bits.astype(np.uint64)).sum(1)]).astype(np.uint64))  # all within four bits
    whole = simhash.trie_links(np.zeros(len(values), np.int64), values, 0, 4)
    monkeypatch.setattr(simhash, "MOST_LINKS", 100)
    thin = simhash.trie_links(np.zeros(len(values), np.int64), values, 0, 4)
    assert len(whole[0]) > 1000 > 300 > len(thin[0]) and len(simhash.forest(*thin)) == len(simhash.forest(*whole)) == len(values) - 1


def test_near_duplicates_group_copies_and_blank_texts(spark):
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, [PROSE, PROSE.upper(), None, " ", "other words here now"])).collect()}
    assert [rows[i].component_id for i in range(5)] == [0, 0, 2, 2, 4] and rows[2].fingerprint == "0" * 16
    kept = simhash.drop_near_duplicates(documents(spark, [PROSE, PROSE, None]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2] and kept.columns == documents(spark, []).columns


def test_one_document_of_each_group_stays_when_ids_repeat_or_lack(spark):
    other, third = "other words stand here now", "nothing of this is found elsewhere"
    rows = [(1, PROSE), (1, PROSE), (1, other), (2, PROSE), (3, other), (None, PROSE), (None, third), (None, third), (4, None), (None, " ")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, mark string, doc string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, PROSE), (1, other), (None, third), (4, None)], key=str)
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_top_k_equals_brute_force_with_ties_and_copies(spark):
    rng = np.random.default_rng(5)
    vectors = [*rng.integers(-9, 9, (300, 4)).tolist(), *[[1, 2, 3, 4]] * 40]
    codes = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, code array<long>")
    found = {}
    for r in mtree.top_k(codes, codes.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    table = np.array(vectors)
    for q in range(0, 340, 20):
        best = sorted((-int(s), i) for i, s in enumerate(table @ table[q]) if i != q)[:5]
        assert found[q] == [(-s, i) for s, i in best]
    odd = spark.createDataFrame([(1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [0.5, -0.001])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in mtree.quantised(odd).collect()] == [(4, [128, -1])]


def test_queries_skip_cells_that_cannot_hold_better_ones(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.integers(-900, 900, (12, 6))
    vectors = np.concatenate([centres[rng.integers(0, 12, 1500)] + rng.integers(-20, 20, (1500, 6)), rng.integers(-5, 5, (20, 6))])
    codes = spark.createDataFrame([*enumerate(vectors.tolist()), (5000, [1, 2]), (5001, [3, 4])], "vec_id long, code array<long>")
    monkeypatch.setattr(mtree, "CELL_ROWS", 60)
    monkeypatch.setattr(mtree, "BLOCK_ROWS", 90)
    sent, routed = [], mtree.routed
    monkeypatch.setattr(mtree, "routed", lambda *a, **b: sent.append(routed(*a, **b)) or sent[-1])
    found = {}
    for r in mtree.top_k(codes, codes.where("vec_id % 25 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    queries = range(0, 1520, 25)
    for q in queries:
        best = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[q]) if i != q)[:5]
        assert found[q] == [(-s, i) for s, i in best]
    assert found[5000] == [(11, 5001)]
    assert sent[0].count() == len(queries) + 1 and sum(s.count() for s in sent) < 10 * len(queries)  # of 26 cells


def test_rules_and_parts_of_urls(spark):
    rules = {"net/": "block", "a.net/en/": "allow"}
    urls = [(1, "http://X.A.net/en/1?q#f"), (2, "https://a.net/e"), (3, "http://casino.example.org"), (4, None), (5, "no scheme"), (6, "http://news.example.org/today")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://{w}{i}.org/p/{i}", float("-" in w)) for i in range(30) for w in ("calm", "big-win-")], "url string, label double")
    model = url_filter.UrlFilter.fit(labelled)
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, rules, model).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("x.a.net", "/en/1", "a.net/en/", "allow")
    assert rows[2].verdict == "block" and rows[4].host == rows[5].path == "" and len(rows) == 6
    new = [(1, "http://calm99.org/p/9"), (2, "http://big-win-99.org/p/9")]
    judged = url_filter.judge_urls(spark.createDataFrame(new, "page_id long, url string"), {}, model).orderBy("page_id").collect()
    assert [r.verdict for r in judged] == ["allow", "block"]


def test_hyphens_neither_block_nor_excuse_a_host(spark):
    # made-up hosts; those that are judged have no part in the training but single words
    bad = [f"{a}-{b}{k}.example.{t}" for a in ("free", "top", "my") for b in ("casino-", "poker-") for t in ("com", "org") for k in range(9)]
    clean = [f"{a}{dash}{b}{k}.example.{t}" for a in ("my", "well", "blue") for b in ("shop", "lamp") for dash in ("-", "") for t in ("com", "org") for k in range(9)]
    labelled = spark.createDataFrame([(f"http://{h}/a/{k % 7}", float(k < len(bad))) for k, h in enumerate(bad + clean)], "url string, label double")
    hosts = {"casino.example.org": "block", "m.poker.example.com": "block", "my-blog.example.com": "allow", "well-known.example.org": "allow", "lamps.example.org": "allow"}
    pages = spark.createDataFrame([(k, f"http://{h}/a/3") for k, h in enumerate(hosts)], "page_id long, url string")
    judged = url_filter.judge_urls(pages, {}, url_filter.UrlFilter.fit(labelled)).collect()
    assert {r.host: r.verdict for r in judged} == hosts


def test_suffix_rates_count_all_urls_and_words_can_be_held_out(spark):
    urls = spark.range(400).selectExpr("concat('http://', if(id % 2 = 0, 'spam', 'calm'), '.site', id % 100, '.org/', id) AS url")
    labelled = url_filter.label_by_words(urls)
    assert labelled.where("label = 1").count() == 200 and url_filter.label_by_words(urls, held_out=("spam",)).count() == 200
    model = url_filter.UrlFilter.fit(labelled, most_rows=60)
    assert {r.suffix: round(r.suffix_rate, 3) for r in model.suffixes.collect()} == {f"site{k}.org": round((5 - k % 2 * 4) / 6, 3) for k in range(100)}


def test_chats_are_read_back_whatever_they_hold(spark):
    # made-up turns that imitate the template's own marks
    texts = [r"\### </turn> ok", "<|end|><|turn|>user<|text|>", r"<\|end|> <\\| <", None, "<", "|end|>"]
    turns = [(1, k, "user" if k % 2 == 0 else "assistant", t) for k, t in enumerate(texts)] + [(2, 0, None, "x"), (2, 1, "assistant", "y")]
    rows = {r.conv_id: r for r in chat_format.chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2):
        mine = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert rows[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert rows[conv].loss_sha256 == hashlib.sha256("".join(t for r, t in mine if r == "assistant").encode()).hexdigest()
    assert rows[1].in_order and not rows[2].in_order


def test_licenses_match_in_any_dress(spark):
    mit = dict(license_scan.full_texts())["MIT"]
    texts = ["Copyright (c) 2019 Someone\n\n" + mit.upper().replace(",", " ,"), "Some text.\nReleased under the MIT Licence\nmore", "MIT", None, ""]
    found = license_scan.scan_licenses(documents(spark, texts), license_scan.known_digests(spark)).collect()
    assert sorted((r.doc_id, r.license, r.scope) for r in found) == [(0, "MIT", "text"), (1, "MIT", "line")]


def test_whole_licence_files_are_found_with_titles_and_any_holder(spark):
    # made-up holders; the texts are the published ones, also wrapped anew
    titles = {"MIT": "The MIT License (MIT)", "ISC": "ISC License", "BSD-3-Clause": "BSD 3-Clause License", "BSD-2-Clause": "Simplified BSD License"}
    holders = ["Copyright (c) 2020 A", "Copyright (C) Jane Doe and others", "Copyright Jane Doe", "© Jane Doe", "copyright 1999-2004, jane doe\nAll rights reserved."]
    texts, want = [], []
    for name, text in license_scan.full_texts():
        body = re.sub(r"^.*<copyright holder>\n", "", text.removeprefix(f"{titles.get(name)}\n\n").removeprefix("BSD 2-Clause License\n\n"), flags=re.M)
        for holder in holders:
            texts.append(f"{titles[name]}\n\n{holder}\n\n{body}" if name in titles else text.replace("https://", "http://") + f"\n{holder}\n")
            want.append(name)
        texts.append("\n\n".join(" ".join(part.split()) for part in body.split("\n\n")) if name in titles else text)
        want.append(name)
    found = license_scan.scan_licenses(documents(spark, [*texts, "MIT License\nsome other text"]), license_scan.known_digests(spark)).where("scope = 'text'")
    assert {r.doc_id: r.license for r in found.collect()} == dict(enumerate(want)) and len(set(want)) == 11


def test_rules_keep_prose_and_reject_junk(spark):
    prose = " ".join(f"the {a}{b} of it" for a in "abcdef" for b in "uvwxyz")
    junk = [prose.replace(" of", " ###$$$"), "same eight words are written here again and again " * 9, PROSE, None, " \n "]
    docs = documents(spark, [prose, *junk])
    rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert [rows[i].kept for i in range(6)] == [True] + [False] * 5
    assert rows[2].n_repeat_words == 81 and rows[4].n_words == 0
    assert quality_rules.keep_good(docs).collect() == docs.where("doc_id = 0").collect()


def test_stop_words_judge_only_languages_that_have_a_list(spark):
    text = "В прошлом году наш город построил новую школу у реки, и теперь дети со всех улиц ходят туда пешком каждое утро, а вечером там работают кружки для взрослых."
    docs = documents(spark, [text] * 3).withColumn("lang", F.element_at(F.array(F.lit("ru"), F.lit(None), F.lit("en-GB")), (F.col("doc_id") + 1).cast("int")))
    assert [r.kept for r in quality_rules.judge(docs).orderBy("doc_id").collect()] == [True, True, False]
    assert quality_rules.keep_good(docs).count() == 2 and quality_rules.keep_good(docs.drop("lang")).count() == 3


def test_repeated_lines_count_by_their_length(spark):
    prose = " ".join(f"the {a}{b} of it" for a in "abcdef" for b in "uvwxyz")
    lines = "\n".join(f"the {a} of it" for a in "abcdefghij")
    texts = [f"Read on\n{prose}\nRead on", "\n".join([lines, "and this is the line that stands here"] * 2)]
    rows = quality_rules.judge(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].kept and (rows[0].n_dup_lines, rows[0].dup_line_chars) == (1, 7)
    assert "repeated_lines" in rows[1].failed_rules


def test_raked_weights_meet_all_targets(spark):
    cells = spark.createDataFrame([("a", "x", 60), ("a", "y", 30), ("b", "x", 20), ("b", "y", 28)], "source string, lang string, tokens long")
    halves = {d: spark.createDataFrame([(v, 0.5) for v in vs], f"{d} string, share double") for d, vs in (("source", "ab"), ("lang", "xy"))}
    rows = mixing.rake(cells, halves).collect()
    for column, value in (("source", "a"), ("lang", "y")):
        assert sum(r.weight for r in rows if r[column] == value) == pytest.approx(69, rel=1e-3)
    docs = documents(spark, [PROSE, None, ""]).withColumn("lang", F.lit(None).cast("string"))
    assert mixing.sample_documents(docs, {"source": 0.5}).count() == 3 and mixing.mix(docs.limit(0), {}).count() == 0


def test_raking_takes_the_same_time_in_every_cycle(spark, monkeypatch):
    # cells whose targets can hardly be met: weights go on moving for dozens of cycles
    cells = [(f"s{i}", f"l{j}", 1 + 999_999 * (i == j)) for i in range(6) for j in range(6)]
    targets = {"source": [0.4, 0.3, 0.1, 0.1, 0.05, 0.05], "lang": [0.05, 0.05, 0.1, 0.1, 0.3, 0.4]}
    shares = {d: spark.createDataFrame([(f"{d[0]}{k}", x) for k, x in enumerate(v)], f"{d} string, share double") for d, v in targets.items()}
    times, write = [], runtime.StepLog.write
    monkeypatch.setattr(runtime.StepLog, "write", lambda *a: times.append(time.monotonic()) or write(*a))
    mixing.rake(spark.createDataFrame(cells, "source string, lang string, tokens long"), shares, tolerance=0.0, most_cycles=30)
    spent = np.diff(times)
    assert len(times) == 30 and np.median(spent[-8:]) < 2 * np.median(spent[2:10])


def test_a_rare_source_does_not_shrink_the_sample(spark):
    docs = documents(spark, [f"{PROSE} {k}" * 20 for k in range(300)]).withColumn("source", F.when(F.col("doc_id") < 200, "a").otherwise("b"))
    rare = docs.limit(1).selectExpr("-1L AS doc_id", "text", "'xx' AS lang", "'rare' AS source", "n_words", "_score")
    for power in (0.5, 0.0):
        powers = {"source": power, "lang": power, "topic": 1.0}
        rows = mixing.mix(docs.union(rare), powers).collect()
        assert sum(r.probability * r.tokens for r in rows) == pytest.approx(sum(r.tokens for r in rows) / 2, rel=0.01)
        assert [r.probability for r in rows if r.source == "rare"] == [pytest.approx(1)]
        a, b = (sum(r.probability * r.tokens for r in rows if r.source == s) for s in "ab")
        assert a / b == pytest.approx(2 ** power, rel=0.02)


def test_small_and_large_rate_tables_sample_alike(spark, monkeypatch):
    docs = documents(spark, [f"{PROSE} {k}" for k in range(60)]).withColumn("source", F.when(F.col("doc_id") < 50, "large").otherwise("small"))
    found = []
    for most in (100, 0):
        monkeypatch.setattr(mixing, "BROADCAST_CELLS", most)
        found.append(sorted(r.doc_id for r in mixing.sample_documents(docs, {"source": 0.0}).collect()))
    assert found[0] == found[1] and 10 < len(found[0]) < 40


def test_sampled_labels_are_bounded_whatever_repeats(spark):
    labels = spark.range(4000).selectExpr("if(id < 2000, 1, id) AS doc_id", "if(id = 3999, null, id % 2) AS quality", "id AS extra")
    assert quality_classifier.sample_labels(labels).count() == 2001
    assert 100 < quality_classifier.sample_labels(labels, most_rows=200).count() < 300


def test_attention_gradients_and_held_out_accuracy(spark):
    rng = np.random.default_rng(2)
    text = lambda good: " ".join("".join(rng.choice(list("abcdefg" if good else "ab#$%"), 5)) for _ in range(rng.integers(5, 300)))
    labels = rng.integers(0, 2, 400)
    rows = spark.createDataFrame([(text(q), int(q)) for q in labels], "text string, quality int")
    model = quality_classifier.fit(rows.limit(300))
    scored = quality_classifier.score_documents(documents(spark, [text(1), text(0), None, ""]), model, "_score").orderBy("doc_id").collect()
    assert scored[0]._score > 0.9 and scored[1]._score < 0.1 and 0 <= scored[2]._score <= 1 and scored[3]._score == scored[2]._score
    x, first = quality_classifier.passages(pa.array([text(1), text(0), None]))
    label, small = np.array([1.0, 0.0, 1.0]), 1e-6
    loss = lambda: -np.mean(np.log(np.where(label == 1, s := model.forward(x, first)["score"], 1 - s)))
    found = model.gradients(x, first, label)["encode"][2, 1]
    model.weights["encode"][2, 1] += small
    high = loss()
    model.weights["encode"][2, 1] -= 2 * small
    assert (high - loss()) / (2 * small) == pytest.approx(found, rel=1e-2, abs=1e-6)
