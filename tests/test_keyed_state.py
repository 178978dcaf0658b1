"""Buckets of the keyed tables and additions to readership reports: small loads write little."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lectern.plans import gold
from lectern.plans.warehouse import Warehouse
from lectern.schemas import SOURCES
from lectern.session import list_subdirs
from tests.compare import diff, rows_of_spark

FACT = ("text_sk", "text_id", "datetime", "readers")


@pytest.fixture(scope="module")
def small_load(spark, tmp_path_factory):
    """Made up for the test: load 1 brings 300 texts and their reads; load 2 adds one text, relabels none and changes one report."""
    base = str(tmp_path_factory.mktemp("small-load"))
    at = {k: datetime(2011, 1, 9 + k) for k in (1, 2, 3)}
    texts = [(f"{i:040x}", f"text number {i}", k) for k in (1, 2, 3) for i in range(300 + (k > 1))]
    reads = [(datetime(2010, 8, 1 + i % 20), 5 + (k > 1 and i == 7), f"{i:040x}", i, at[k], "file:///a.parquet", k)
             for k in (1, 2, 3) for i in range(300)]
    rows = {
        "book_texts": [(i, t, at[k], f"file:///{i}.json", k) for i, t, k in texts],
        "text_reads": reads,
        "entity_names": [("Ana", at[1], "file:///entities.txt", 1)],
        "text_labels": [(texts[0][0], "got", at[1])],
        "text_predictions": [(i, k, 0, at[k]) for i, _, k in texts],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SOURCES[name]).write.parquet(f"{base}/{name}.parquet")
    return base


def test_a_small_load_writes_a_small_share(spark, small_load, tmp_path):
    wh = Warehouse(spark, str(tmp_path), small_load, sources=("texts", "reads"), buckets=64, merge_every=2)
    wh.run(until="fact")
    for table in ("silver/texts_stream", "gold/dim_text"):
        written = {k: [x for x in list_subdirs(spark, wh.path(table, k, "batch")) if x.startswith("bucket=")] for k in (1, 2, 3)}
        assert len(written[1]) > 50 and len(written[2]) == 1 and written[3] == []
        assert wh.read_state(table, 1).count() == 300 and wh.read_state(table, 3).count() == 301
    added = {r["load_id"]: r["count"] for r in wh.read_loads("silver/reads_reports").groupBy("load_id").count().collect()}
    assert added == {1: 300, 2: 1}
    assert wh.report_additions(4).count() == 300
    assert wh.report_additions(4).agg(F.sum("change")).first()[0] == 300 * 5 + 1
    got, want = rows_of_spark(wh.read_fact().select(*FACT)), rows_of_spark(gold.fact_reads(spark, small_load))
    assert got == want, diff(got, want)


def test_a_root_keeps_its_number_of_buckets(spark, small_load, tmp_path):
    first = Warehouse(spark, str(tmp_path), small_load, sources=("texts",), buckets=4)
    first.run(loads=[1], until="dim")
    later = Warehouse(spark, str(tmp_path), small_load, sources=("texts",), buckets=32)
    later.run(until="dim")
    assert later.buckets == 4
    got, want = rows_of_spark(later.text_versions(3)), rows_of_spark(gold.dim_text_scd2(spark, small_load))
    assert got == want, diff(got, want)
