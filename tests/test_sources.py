"""Raw files in, delivered-table shape out; bronze snapshots skip empty loads."""

import datetime as dt
import hashlib
import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lectern.schemas import BOOK_TEXTS, ENTITY_NAMES
from lectern.sources.files import read_delivery

T = dt.datetime(2024, 3, 4, 2, 0, 5)


def _write_raw(tmp_path):
    texts = tmp_path / "texts"
    texts.mkdir()
    # Invented sample excerpts, made up for this test; one file is pretty-printed over several lines.
    bodies = ["  The wind rose over Bramor.", "Herley walked home, Mr. Grey said."]
    for body in bodies:
        ident = hashlib.sha1(body.encode()).hexdigest()
        (texts / f"{ident}.json").write_text(json.dumps({"id": ident, "text": body}, indent=2))
    (tmp_path / "entities.txt").write_text(" Bramor\nMR. GREY \n\nbramor\n")
    table = pa.table({"datetime": pa.array([dt.datetime(2010, 7, 24)], pa.timestamp("us", tz="UTC")),
                      "readers": pa.array([3], pa.int64()), "text_id": ["x" * 40],
                      "__index_level_0__": pa.array([0], pa.int64())})
    pq.write_table(table, tmp_path / "export-000-00.parquet")
    return bodies


def test_raw_files_round_trip(spark, tmp_path):
    bodies = _write_raw(tmp_path)
    d = read_delivery(spark, 1, T, texts=str(tmp_path / "texts"), reads=str(tmp_path / "export-000-00.parquet"),
                      entities=str(tmp_path / "entities.txt"))
    bt = d["book_texts"]
    assert bt.drop("malformed").columns == [f.name for f in BOOK_TEXTS.fields]
    assert all(r.malformed is None for r in bt.collect())
    assert sorted(r.text for r in bt.collect()) == sorted(bodies)
    assert all(r.id == hashlib.sha1(r.text.encode()).hexdigest() for r in bt.collect())
    assert all(r.etl_source.startswith("file:") and r.etl_source.endswith(".json") for r in bt.collect())
    en = d["entity_names"]
    assert en.columns == [f.name for f in ENTITY_NAMES.fields]
    assert [r.name for r in en.collect()] == [" Bramor", "MR. GREY ", "", "bramor"]
    assert d["text_reads"].select(F.max("load_id")).first()[0] == 1
