"""The readership fact when texts arrive after their reads, and when a load's reads arrive in parts."""

from datetime import datetime

import pytest

from lectern.plans import gold, warehouse
from lectern.schemas import SOURCES
from tests.compare import diff, rows_of_spark

HOURS = [datetime(2010, 8, 1, h) for h in range(4)]
LOADED = {k: datetime(2011, 1, 9 + k) for k in (1, 2, 3)}
FACT = ("text_sk", "text_id", "datetime", "readers")


@pytest.fixture(scope="module")
def late_copy(spark, tmp_path_factory):
    """Made up for the test: ``x`` is read from load 1 on, but its text, a copy of ``y``, comes with load 2."""
    base = str(tmp_path_factory.mktemp("late-copy"))
    texts = [("y", "the same words", 1), ("y", "the same words", 2), (" x", " the same words", 2), ("x", "the same words ", 2),
             ("z", "other words", 2), ("z", "other words", 3)]
    reads = [(0, 5, "x", "a", 1), (0, 7, "x", "b", 1), (1, 3, "y", "a", 1), (1, 4, "z", "a", 1), (2, 1, "unknown", "a", 1),
             (0, 5, "x", "a", 2), (0, 7, "x", "b", 2), (1, 6, "y", "a", 2), (3, 2, "z", "a", 2), (1, None, "z", "a", 2),
             (0, 5, "x", "a", 3), (3, 9, "z", "a", 3)]
    rows = {
        "book_texts": [(i, t, LOADED[k], f"file:///{i.strip()}.json", k) for i, t, k in texts],
        "text_reads": [(HOURS[h], n, i, h, LOADED[k], f"file:///{f}.parquet", k) for h, n, i, f, k in reads],
        "entity_names": [("Ana", LOADED[1], "file:///entities.txt", 1)],
        "text_labels": [("y", "got", LOADED[1])],
        "text_predictions": [("y", 1, 0, LOADED[1]), ("y", 2, 2, LOADED[2]), ("z", 2, 1, LOADED[2]), ("z", 3, 0, LOADED[3])],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SOURCES[name]).write.parquet(f"{base}/{name}.parquet")
    return base


def test_reads_take_the_key_of_a_text_that_arrives_later(spark, late_copy):
    fact = warehouse.fact_reads_run(spark, late_copy)
    key = gold.dim_text_as_of(spark, late_copy).where("load_id = 1 and id = 'y'").first()["sk"]
    assert {r["text_sk"] for r in fact.where("text_id = 'x'").collect()} == {key}
    got, want = rows_of_spark(fact), rows_of_spark(gold.fact_reads(spark, late_copy))
    assert got == want, diff(got, want)


def test_the_feed_reports_a_key_found_later(spark, late_copy):
    feed = warehouse.fact_reads_change_feed_run(spark, late_copy)
    found = feed.where("text_id = 'x' and load_id = 2").orderBy("change_action").collect()
    assert [(r["change_action"], r["is_update"], r["text_sk"] is None) for r in found] == [
        ("DELETE", True, True), ("INSERT", True, False)]
    got, want = rows_of_spark(feed), rows_of_spark(gold.fact_reads_change_feed(spark, late_copy))
    assert got == want, diff(got, want)
