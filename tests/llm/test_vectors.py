"""Vector codes and nearest vectors against plain versions over all pairs; every vector is made up for the tests."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from lectern.llm import queries, vector_codes, vector_search

NAN, INF = float("nan"), float("inf")
ODD = [(900, None, 1), (901, [1.0, None, 0.0, 0.0] * 2, 1), (902, [NAN] * 8, None), (903, [0.0, INF] * 4, 2), (904, [1.0], 2), (905, [], 2)]
SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up(n, width=8, seed=1):
    rng = np.random.default_rng(seed)
    found = rng.standard_normal((n, width)).astype(np.float32)
    found[n // 3: n // 2] = found[0]  # a group of copies
    return found


def plain_books(numbers):
    """Four rounds of nearest entries and means by the full table of distances."""
    books = [numbers[:256, p].copy() for p in range(4)]
    apart = lambda p: ((numbers[:, p, None] - books[p][None]) ** 2).sum(2)
    for _ in range(4):
        for p in range(4):
            own = apart(p).argmin(1)
            for e in np.unique(own):
                books[p][e] = numbers[own == e, p].sum(0) // (own == e).sum()
    return books, [apart(p) for p in range(4)]


def test_codes_equal_a_plain_search(spark):
    vectors = made_up(700)
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*ODD, *rows[::-1]], SCHEMA).repartition(5).withColumn("code", F.lit("old"))
    numbers = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64).reshape(700, 4, -1)
    want, apart = plain_books(numbers)
    books = vector_codes.fit(table)
    assert all((b.entries == w).all() for b, w in zip(books, want))
    got = {r["vec_id"]: r for r in vector_codes.encode(table, books).collect()}
    assert got.keys() == set(range(700)) and got[0].asDict().keys() == {"vec_id", "label", "code", "error"}
    for i in range(700):
        assert got[i]["code"] == bytes(int(a[i].argmin()) for a in apart).hex() and got[i]["error"] == sum(a[i].min() for a in apart)
    flat = ",".join(str(x) for w in want for x in w.ravel())
    assert vector_codes.digest(books) == hashlib.sha256(flat.encode()).hexdigest()


def test_codes_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, -0.5, 2.0, 1e30], 1), (1, [0.5, -0.5, 2.0, 1e30], 1)], SCHEMA)
    assert [(r["code"], r["error"]) for r in vector_codes.encode(few, vector_codes.fit(few)).collect()] == [("00000000", 0)] * 2
    none = spark.createDataFrame(ODD[:4], SCHEMA)
    assert vector_codes.fit(none) == [] and vector_codes.encode(none, []).columns == ["vec_id", "label", "code", "error"]
    assert vector_codes.encode(none, vector_codes.fit(few)).count() == 0


def test_embedding_codes_sum_up_by_label(spark, small_dir):
    rows = queries.embedding_codes(spark, small_dir).toPandas()
    assert len(rows) == queries.table(spark, small_dir, "embeddings").count()
    assert (rows.label_error == rows.groupby(queries.table(spark, small_dir, "embeddings").toPandas().set_index("vec_id").label
                                             .reindex(rows.vec_id).to_numpy()).error.transform("sum")).all()


def all_pairs(ids, vectors, asked, k):
    for i in asked:
        scores = (vectors * vectors[i]).sum(1)
        yield ids[i], [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:k]


def test_search_finds_nine_in_ten(spark, monkeypatch):
    """Vectors of different lengths in several cells, a third of them or so equal."""
    monkeypatch.setattr(vector_search, "CELL", 300)
    vectors = (made_up(2000, 16, 2) * np.random.default_rng(3).uniform(0.5, 2, (2000, 1))).astype(np.float32)
    vectors[600:1000] = vectors[0]
    ids = np.arange(2000) * 3
    table = spark.createDataFrame([*ODD, (906, [0.0] * 16, 1), *((int(i), v.tolist(), 1) for i, v in zip(ids, vectors))], SCHEMA).where("vec_id != 900 or embedding is not null")
    got = vector_search.search(table.where("vec_id % 20 = 0"), table, 10).toPandas()
    held, found, exact = dict(list(got.groupby("query_id"))), 0, vectors.astype(np.float64)
    asked = np.flatnonzero(ids % 20 == 0)
    for i, best in all_pairs(ids, exact, asked, 10):
        own = held[i].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and i not in set(own.vec_id) and own.vec_id.is_unique
        order = list(zip(-own.score, own.vec_id))
        assert order == sorted(order)
        assert np.allclose(own.score, exact[own.vec_id // 3] @ exact[i // 3], rtol=1e-12)
        found += len(set(own.vec_id) & set(ids[best]))
    assert len(held) == len(asked) and found >= 0.9 * 10 * len(asked)


def test_search_among_few_and_none(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.5, 0.0], 1), (2, [0.5, 0.0], 1)], SCHEMA)
    got = [tuple(r) for r in vector_search.search(two.where("vec_id = 0"), two, 20).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert vector_search.search(two, two.limit(0), 3).count() == 0 and vector_search.search(two.limit(0), two, 3).count() == 0
