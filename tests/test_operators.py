"""Operators on small hand-built rows, including odd ones (NULLs, repeats, clashes)."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lectern.operators import changes, dedup, dimension, merge, readership, snapshots
from lectern.operators.changes import change_feed

T1 = dt.datetime(2024, 3, 4, 2, 0, 5)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_text_dedup_keeps_smallest_id_and_maps_copies(spark):
    bt = spark.createDataFrame(
        [("b", " x", T1, "f1", 1), ("a", "x", T1, "f2", 1), ("c", "X", T1, "f3", 1), ("d", None, T1, "f4", 1)],
        "id string, text string, etl_created_at timestamp, etl_source string, load_id bigint")
    clean = dedup.clean_texts(bt)
    assert rows(clean, "id", "text") == [("a", "x"), ("c", "X")]
    assert rows(dedup.text_id_map(bt), "id", "kept_id") == [("a", "a"), ("b", "a"), ("c", "c")]


def test_snapshot_delta_null_safe_and_distinct(spark):
    cur = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (3, "c")], "k int, v string")
    prev = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    assert rows(snapshots.snapshot_delta(cur, prev, ignore=())) == [(3, "c")]
    assert snapshots.snapshot_delta(cur, cur, ignore=()).count() == 0


def test_snapshot_delta_ignores_lineage_unless_asked(spark):
    cur = spark.createDataFrame([(1, "a", T1), (2, "b", T1)], "k int, v string, etl_created_at timestamp")
    later = cur.withColumn("etl_created_at", F.lit(dt.datetime(2024, 3, 11)))
    assert snapshots.snapshot_delta(later, cur, ignore=("etl_created_at",)).count() == 0
    assert snapshots.snapshot_delta(later, cur, ignore=()).count() == 2


def test_deltas_by_load_full_empty_full(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (3, "a"), (3, "b"), (4, "a"), (4, "b")], "load_id bigint, v string")
    # load 2 is empty: load 3 is compared with nothing and reports all; load 4 repeats load 3.
    got = rows(snapshots.deltas_by_load(df, ["v"]))
    assert got == [(1, "a"), (1, "b"), (3, "a"), (3, "b")]


def test_removed_by_load(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "a"), (3, "a"), (3, "c")], "load_id bigint, id string")
    assert rows(snapshots.removed_by_load(df, ["id"])) == [(2, "b")]


def test_upsert_updates_only_label_and_inserts_new(spark):
    target = spark.createDataFrame([("a", "old", "got", "f1"), ("z", "keep", "hp", "f0")],
                                   "id string, text string, universo_literario string, etl_source string")
    source = spark.createDataFrame([("a", "new", None, "f9"), ("b", "t", "lotr", "f2")],
                                   "id string, text string, universo_literario string, etl_source string")
    out = merge.upsert(target, source, ["id"], ["universo_literario"])
    assert rows(out) == [("a", "old", None, "f1"), ("b", "t", "lotr", "f2"), ("z", "keep", "hp", "f0")]
    again = merge.upsert(out, source, ["id"], ["universo_literario"])
    assert rows(again) == rows(out)


def test_upsert_rejects_duplicate_source_keys(spark):
    source = spark.createDataFrame([("a", "x"), ("a", "y")], "id string, v string")
    with pytest.raises(merge.DuplicateKeyError):
        merge.require_unique_key(source, ["id"])


def test_change_feed_images(spark):
    before = spark.createDataFrame([("a", "got"), ("b", "lotr"), ("d", None)], "id string, l string")
    after = spark.createDataFrame([("a", "hp"), ("b", "lotr"), ("c", "hp"), ("d", None)], "id string, l string")
    got = rows(change_feed(before, after, ["id"], ["l"]))
    assert got == [("a", "DELETE", True, "got"), ("a", "INSERT", True, "hp"), ("c", "INSERT", False, "hp")]
    assert rows(changes.filter_changes(change_feed(before, after, ["id"], ["l"]), updates_only=True)) == [
        ("a", "INSERT", True, "hp")]


def test_surrogate_keys_equal_global_row_number(spark):
    ids = [(k, f"{(i * 7919) % 4096:03x}{i:05d}") for k in (1, 2) for i in range(300)]
    df = spark.createDataFrame(ids, "load_id bigint, id string")
    got = dimension.assign_surrogate_keys(df, start=10)
    want = df.withColumn("sk", F.row_number().over(Window.orderBy("load_id", "id")) + 10)
    assert rows(got, "load_id", "id", "sk") == rows(want, "load_id", "id", "sk")


def test_scd2_multi_batch_scenario(spark):
    dim = dimension.empty_dimension(spark)
    t = {k: dt.datetime(2024, 3, k) for k in (1, 2, 3)}
    img = lambda data: spark.createDataFrame(data, "id string, text string, universo_literario string")
    dim = dimension.scd2_apply(dim, img([("a", "ta", "got"), ("b", "tb", "lotr")]), 1, t[1])
    dim = dimension.scd2_apply(dim, img([("a", "ta", "hp"), ("b", "tb", "lotr"), ("c", "tc", "hp")]), 2, t[2])
    dim = dimension.scd2_apply(dim, img([("a", "ta", "got")]), 3, t[3])
    replay = dimension.scd2_apply(dim, img([("a", "ta", "got")]), 3, t[3])
    want = [(1, "a", "got", False), (2, "b", "lotr", True), (3, "a", "hp", False), (4, "c", "hp", True),
            (5, "a", "got", True)]
    assert rows(dim, "sk", "id", "universo_literario", "is_effective") == want
    assert rows(replay, "sk", "id", "universo_literario", "is_effective") == want
    old = dimension.scd2_apply(dim, img([("a", "ta", "got"), ("b", "tb", "lotr")]), 1, t[1])
    old = dimension.scd2_apply(old, img([("a", "ta", "hp"), ("b", "tb", "lotr"), ("c", "tc", "hp")]), 2, t[2])
    assert rows(old, "sk", "id", "universo_literario", "is_effective") == want
    cur = dim.where("is_effective").groupBy("id").count()
    assert cur.where("count <> 1").count() == 0


def test_orphan_reads_kept_in_hourly_totals(spark):
    r = spark.createDataFrame(
        [(T1, 5, "x", 0, T1, "e0", 1), (T1, 7, "x", 0, T1, "e1", 1), (T1, 9, "x", 0, T1, "e1", 2),
         (T1, None, "x", 0, T1, "e0", 2), (T1, 3, "unknown", 0, T1, "e0", 1)],
        "datetime timestamp, readers bigint, text_id string, __index_level_0__ bigint, "
        "etl_created_at timestamp, etl_source string, load_id bigint")
    got = rows(readership.hourly_readers(r), "text_id", "readers", "n_files")
    assert got == [("unknown", 3, 1), ("x", 14, 2)]


def test_replace_column_moves_it_last_and_source_counts(spark):
    from lectern.functions import strip_text
    from lectern.operators.columns import replace_column, source_counts
    df = spark.createDataFrame([(" a ", 1)], "text string, n int")
    out = replace_column(df, "text", strip_text("text"))
    assert out.columns == ["n", "text"] and out.first()["text"] == "a"
    counts = {r.source: r.rows for r in source_counts({"x": df, "y": df.limit(0)}).collect()}
    assert counts == {"x": 1, "y": 0}
