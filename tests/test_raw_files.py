"""A folder of raw files goes to the gold tables in one call, labelled by a trained model."""

import json
from datetime import datetime
from urllib.parse import unquote

from lectern.operators.classify import train_classifier
from lectern.plans import warehouse
from lectern.plans.warehouse import Delivery, run_deliveries, run_from_files, text_overview, unreadable_text_files
from lectern.schemas import SOURCES


def test_raw_files_reach_gold(spark, tmp_path):
    """Made up for the test: two texts, one of them read, a broken file and a list of names; the load is then run again."""
    raw = tmp_path / "raw"
    (raw / "texts").mkdir(parents=True)
    ids = {"a" * 40: " Ana went home.", "b" * 40: "Nobody stayed."}
    for i, text in ids.items():
        (raw / "texts" / f"{i[0]}.json").write_text(json.dumps({"id": i, "text": text}, indent=2))
    (raw / "texts" / "broken.json").write_text('{"id": "d", \n "text')
    model = train_classifier(spark.createDataFrame([("Ana went home", "got"), ("Nobody stayed", "hp")], "text string, label string"))
    (raw / "names.txt").write_text("Ana\n\nBo\n")
    hour = datetime(2010, 8, 1, 5)
    spark.createDataFrame([(hour, 4, "a" * 40, 197), (hour, 2, "c" * 40, 197)],
                          "datetime timestamp, readers long, text_id string, `__index_level_0__` long").write.parquet(f"{raw}/reads")
    for _ in range(2):
        wh = run_from_files(spark, f"{tmp_path}/tables", f"{tmp_path}/warehouse", 1, datetime(2011, 1, 9),
                            texts=f"{raw}/texts", reads=f"{raw}/reads", entities=f"{raw}/names.txt", model=model)
        dim = {r["id"]: r for r in wh.text_versions(1).collect()}
        assert {i: r["text"] for i, r in dim.items()} == {i: t.strip() for i, t in ids.items()}
        assert {i[0]: r["universo_literario"] for i, r in dim.items()} == {"a": "got", "b": "hp"}
        assert [r["malformed"] for r in spark.read.parquet(wh.path("quarantine/texts", 1)).collect()] == ['{"id": "d", \n "text']
        fact = {(r["text_id"], r["readers"], r["text_sk"]) for r in wh.read_fact().collect()}
        assert fact == {("a" * 40, 4, dim["a" * 40]["sk"]), ("c" * 40, 2, None)}
        assert {r["name"] for r in wh.read_upto("silver/entities_clean", 1).collect()} == {"ANA", "BO"}


def test_unreadable_files_are_kept_character_for_character(spark, tmp_path):
    """Made up for the test: files of two loads that hold no JSON, among them an empty one, and readable ones."""
    broken = {"a b%20c.json": "{{ \tdos l\u00edneas\r\nund\n\n \u2003\U0001f600 \n", "cut.json": '{"id": "d", \n "text', "plain.json": "no object"}
    for k in (1, 2):
        folder = tmp_path / f"in coming/{k}/texts"
        folder.mkdir(parents=True)
        for name, body in broken.items():
            (folder / name).write_bytes(body.encode())
        (folder / "fine.json").write_text(json.dumps({"id": "f" * 40, "text": "{{ fine"}))
        (folder / "null.json").write_text(json.dumps({"id": "e" * 40, "text": None}))
    loads = [Delivery(k, datetime(2011, 1, k), f"{tmp_path}/in coming/{k}") for k in (1, 2)]
    for _ in range(2):
        found = unreadable_text_files(spark, f"{tmp_path}/out", loads, "file:///books").collect()
        want = {(k, f"file:///books/texts/{name}"): body for k in (1, 2) for name, body in broken.items()}
        assert {(r.load_id, unquote(r.etl_source)): r.body for r in found} == want
        assert len(found) == len(want)
    landed = spark.read.parquet(f"{tmp_path}/out/warehouse/bronze/texts").select("load_id", "text").collect()
    assert sorted(map(tuple, landed)) == [(1, "{{ fine"), (2, "{{ fine")]


def test_deliveries_without_labels_or_readership(spark, tmp_path):
    """Texts alone, made up for the test: nothing has a label, entities or readers; a second load changes nothing else."""
    labels = spark.createDataFrame([], "id string, universo_literario string, labeled_at timestamp")
    loads = []
    for k, text in ((1, " Ana"), (2, "Bo ")):
        folder = tmp_path / f"{k}/texts"
        folder.mkdir(parents=True)
        (folder / "t.json").write_text(json.dumps({"id": str(k) * 40, "text": text}))
        loads.append(Delivery(k, datetime(2011, 1, k), f"{tmp_path}/{k}"))
        rows = text_overview(run_deliveries(spark, f"{tmp_path}/out", loads, labels, "file:///books")).collect()
        assert sorted(map(tuple, rows)) == [(str(i) * 40, None, 0, 0) for i in range(1, k + 1)]
