"""Fingerprints, tokens, likelihoods, near duplicates, mixes and nearest codes against plain versions."""

import hashlib
import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from lectern.llm import bpe, class_lm, fingerprint, hamming, mixing, near_dup, queries


def texts_of(spark, base):
    return dict(map(tuple, queries.table(spark, base, "documents").select("doc_id", "text").collect()))


def test_fingerprints_follow_edits(spark, mid_dir):
    texts = texts_of(spark, mid_dir)
    rows = queries.document_fingerprints(spark, mid_dir).toPandas().set_index("doc_id")
    ids = sorted(texts)
    for i, k in enumerate(ids):
        own, after = texts[k] or "", texts[ids[(i + 1) % len(ids)]] or ""
        cut = len(own) // 4
        edited = own[:len(own) - cut] + after[:cut]
        assert rows.edited_sha256[k] == hashlib.sha256(edited.encode()).hexdigest() and rows.n_chars[k] == len(own)
    assert rows.near_edited.median() > 0.7 and rows.near_next.quantile(0.9) == 0
    assert rows.near_edited.between(0, 1).all() and rows.near_next.between(0, 1).all()


@pytest.mark.parametrize("text", [None, "", "a", "a" * 100_000, "ab cd " * 9, "\U0001f600é" * 40])
def test_fingerprint_of_odd_texts(text):
    f = fingerprint.fingerprint(text)
    assert f == fingerprint.fingerprint(text) and len(f) < 150 and fingerprint.likeness(f, f) == 1.0


def test_next_row_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprint, "BUCKET_DOCS", 3)
    rows = spark.createDataFrame([(k * k, str(k)) for k in range(40)], "k long, v string").repartition(5)
    got = dict(map(tuple, fingerprint.with_next(rows, "k", {"v": "w"}).select("v", "w").collect()))
    assert got == {str(k): str((k + 1) % 40) for k in range(40)}
    lone = spark.createDataFrame([(None, "x")], "k long, v string")
    assert fingerprint.with_next(lone, "k", {"v": "w"}).first()["w"] == "x"
    assert fingerprint.with_next(lone.limit(0), "k", {"v": "w"}).count() == 0


ODD = [None, "", " ", "\n \n  x", "don't we'll 'LL it's", "a" * 700, " " * 900 + "b", "x1 2y 33\t\t¿é\U0001f600 z", "end  ", "ab " * 300, "ab " * 300]


@pytest.mark.parametrize("chunk,overlap", [(65_536, 2_048), (50, 12), (7, 5)])
def test_tokens_equal_the_plain_encoder(spark, monkeypatch, chunk, overlap):
    monkeypatch.setattr(bpe, "CHUNK", chunk)
    monkeypatch.setattr(bpe, "OVERLAP", overlap)
    ranks = queries.tokenizer_ranks()
    docs = spark.createDataFrame([(i, x, i) for i, x in enumerate(ODD)], "doc_id int, text string, ids int")
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    plain = bpe.codec(ranks)
    assert {r["doc_id"]: r["ids"] for r in rows} == {i: plain.encode_ordinary(x or "") for i, x in enumerate(ODD)}
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in rows)


def test_class_model_beats_word_counts(spark, mid_dir):
    texts = texts_of(spark, mid_dir)
    rows = queries.document_likelihoods(spark, mid_dir).toPandas().set_index("doc_id")
    counts = Counter()
    for k, x in texts.items():
        if zlib.crc32(str(k).encode()) % 7 != 2:
            counts.update([*class_lm.tokens(x), None])
    n, v = sum(counts.values()), len(counts)
    for k in list(texts)[::17]:
        line = [*class_lm.tokens(texts[k]), None]
        assert math.isclose(rows.base_score[k], sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in line), rel_tol=1e-9)
        assert rows.n_known[k] == sum(counts[w] > 0 for w in line) and rows.n_tokens[k] == len(line)
    held = rows[rows.held_out]
    assert (rows.train_tokens == n).all() and held.score.sum() > held.base_score.sum()


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((9, 9))
    for a in range(1, 9):
        for b in range(1, 9):
            pairs[a, b] = 50 if (a + b) % 2 else 1
    own = class_lm.exchange(pairs, classes=3)
    assert len(set(own[1::2])) == 1 and len(set(own[2::2])) == 1 and own[1] != own[2] and own[0] == 0


def test_likelihoods_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "CARRIED", 2)
    docs = spark.createDataFrame([(1, "a a a b b c"), (2, None), (None, "zzz"), (2, None)], "doc_id int, text string").withColumn("score", F.lit("x"))
    rows = class_lm.score(docs, class_lm.fit(docs.limit(2))).collect()
    assert sorted((r["n_tokens"], r["n_known"]) for r in rows) == [(1, 1), (1, 1), (2, 1), (7, 7)]
    assert all(r["score"] < 0 for r in rows)
    empty = class_lm.fit(docs.limit(0))
    assert {r["n_known"] for r in class_lm.score(docs, empty).collect()} == {0}


def test_rare_words_are_classed_by_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "SINGLE", 4)
    monkeypatch.setattr(class_lm, "KINDS", 5 + class_lm.ENDINGS)
    lines = [f"the n{i}xx of v{i}xx to" for i in range(300)] * 2
    docs = spark.createDataFrame([(" ".join(lines[i:i + 20]),) for i in range(0, 600, 20)], "text string")
    model = class_lm.fit(docs)
    of = {bytes(r["word"]).decode(): r["class"] for r in model.vocabulary.collect()}
    nouns, verbs = ({of[f"{k}{i}xx"] for i in range(300)} for k in "nv")
    assert len(of) == 603 and not nouns & verbs
    joined = replace(model, words=model.words[:3], counts=model.counts[:3], word_class=model.word_class[:3])
    sums = [class_lm.score(docs, m).agg(F.sum("score")).first()[0] for m in (model, joined)]
    assert math.isclose(*sums, rel_tol=1e-9)


def components(texts):
    sets, found = {}, {}
    for k, x in texts.items():
        w = (x or "").encode().lower().split()
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    holders = {}
    for k, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(k)
    for k, s in sets.items():
        for j, common in Counter(j for x in s for j in holders[x] if j < k).items():
            if 100 * common >= 75 * (len(s) + len(sets[j]) - common):
                a, b = sorted((top(j), top(k)))
                root[b] = a
    for k in sets:
        found[k] = (len(sets[k]), top(k))
    return found


def test_groups_equal_all_pairs(spark, mid_dir):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in queries.document_groups(spark, mid_dir).collect()}
    assert got == components(texts_of(spark, mid_dir))


def test_groups_compared_in_parts(spark, monkeypatch):
    for name, value in (("NODE", 8), ("CLUSTER", 20), ("HUBS", 6)):
        monkeypatch.setattr(near_dup, name, value)
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for k in range(90):
        words = list(base)
        for i in rng.integers(0, 120, k % 4):
            words[i] = f"x{k}"
        texts[k] = " ".join(words)
    texts |= {90: None, 91: "", 92: "one two", 93: "ONE two", 94: "one two three", 95: "y " * 30, 96: "y " * 40}
    docs = spark.createDataFrame([(k, x, "z") for k, x in texts.items()], "doc_id long, text string, id string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dup.near_duplicates(docs.union(docs.limit(3))).collect()}
    assert got == components(texts)
    assert near_dup.near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_among_texts_of_one_template(spark, monkeypatch):
    for name, value in (("NODE", 60), ("CLUSTER", 100), ("HUBS", 6)):
        monkeypatch.setattr(near_dup, name, value)
    template, texts = [f"t{i}" for i in range(180)], {}
    for k in range(0, 600, 2):
        own = [f"o{k}-{i}" for i in range(120)]
        texts[k] = " ".join(template + own)
        if k % 6 == 0:
            texts[k + 1] = " ".join(template + own[:84] + [f"p{k}-{i}" for i in range(36)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dup.near_duplicates(docs).collect()}
    assert got == components(texts) and sum(k != root for k, (_, root) in got.items()) == 100


def test_highest_quotients():
    rng = np.random.default_rng(5)
    for _ in range(50):
        w, seats = rng.integers(0, 50, 6), int(rng.integers(0, 60))
        cap = rng.integers(0, 20, 6)
        held = np.zeros(6, int)
        for _ in range(min(seats, int(cap[w > 0].sum()))):
            quotient = np.where((held < cap) & (w > 0), w / (2 * held + 1), -1)
            held[quotient.argmax()] += 1
        got = mixing.sainte_lague(w, seats, cap)
        assert got.sum() == held.sum() and np.allclose(sorted(w / (2 * got + 1)), sorted(w / (2 * held + 1)))


def test_mix_meets_its_targets(spark, mid_dir):
    rows = queries.document_mix(spark, mid_dir).toPandas()
    texts = texts_of(spark, mid_dir)
    assert {k: len((x or "").encode().split()) for k, x in texts.items()} == dict(zip(rows.doc_id, rows["size"]))
    assert (rows.taken <= 2 * rows["size"]).all()
    docs = queries.table(spark, mid_dir, "documents").select("doc_id", "source").toPandas()
    by = rows.merge(docs, on="doc_id").groupby("source", dropna=False)
    assert ((by.taken.sum() - by.target.first()).abs() <= 2 * mixing.BLOCK_WORDS + 0.01 * by.target.first()).all()
    assert math.isclose(by.target.first().sum(), 1.5 * rows["size"].sum(), rel_tol=1e-6)


def test_taken_texts_hold_the_taken_words(spark):
    docs = spark.createDataFrame([(i, s, "w x  y\nz " * i) for i in range(30) for s in ("a", None)], "doc_id int, source string, text string")
    sized = docs.withColumn("size", mixing.word_count(F.col("text"))).withColumn("target", F.lit("old"))
    mixed = mixing.mix(sized, (3, 1))
    words = mixing.taken_texts(mixed).groupBy("doc_id", "source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n"))
    want = {(r["doc_id"], r["source"]): r["taken"] for r in mixed.collect() if r["taken"]}
    assert {(r["doc_id"], r["source"]): r["n"] for r in words.collect()} == want
    assert mixing.mix(sized.limit(0), (1,)).count() == 0


def test_nearest_codes_equal_all_distances(spark, monkeypatch):
    monkeypatch.setattr(hamming, "PART_ROWS", 120)
    monkeypatch.setattr(hamming, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(2)
    codes = [int(x) for x in rng.integers(-2 ** 63, 2 ** 63, 300)]
    codes += codes[:5] * 9 + [c ^ 5 for c in codes[:20]]
    rows = spark.createDataFrame([*enumerate(codes), (999, None), (3, codes[3])], "id long, code long")
    got = sorted(tuple(r) for r in hamming.search(rows.where("id % 50 = 0"), rows, 7).collect())
    want = []
    for q in range(0, len(codes), 50):
        near = sorted(((codes[q] ^ c) & (2 ** 64 - 1)).bit_count() * 10_000 + i for i, c in enumerate(codes) if i != q)[:7]
        want += [(q, n, x % 10_000, x // 10_000) for n, x in enumerate(near, 1)]
    assert got == want
    assert hamming.search(rows.limit(0), rows).count() == 0 and hamming.search(rows, rows.limit(0)).count() == 0


def test_codes_of_odd_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0] * 64), (2, None), (3, []), (4, [1.0, None]), (5, [0.5] * 3), (6, [-1.0] * 64)], "id int, embedding array<float>")
    got = {r["id"]: r["code"] for r in hamming.binary_codes(rows).collect()}
    assert got[1] == -1 and got[6] == 0 and got[5] is not None and {got[2], got[3], got[4]} == {None}
