"""The load-by-load warehouse run equals the whole-history queries, also after a stop and restart."""

import pytest
from pyspark.sql import functions as F

from lectern.plans import gold, reads, streams, warehouse
from lectern.plans.warehouse import StopRequested, Warehouse, incremental_load_run
from tests.compare import diff, rows_of_spark
from tests.conftest import odd_dir


def _outputs(wh):
    last = max(wh.loads())
    return {
        "state": wh.stored_texts(last),
        "feed": wh.read_loads("silver/texts_stream_changes").select(
            "load_id", "id", "change_action", "is_update", "universo_literario"),
        "enriched": wh.read_loads("silver/texts_enriched").select(
            "load_id", "id", "text", "etl_created_at", "etl_source", "universo_literario"),
        "dim": wh.text_versions(last),
        "fact": wh.read_fact().select("text_sk", "text_id", "datetime", "readers"),
        "fact_feed": wh.read_loads("gold/fact_reads_changes").select(
            "load_id", "text_id", "datetime", "change_action", "is_update", "readers", "text_sk"),
    }


def _closed_forms(spark, base):
    return {
        "state": gold.texts_upsert(spark, base),
        "feed": gold.texts_change_feed(spark, base),
        "enriched": gold.enriched_texts(spark, base),
        "dim": gold.dim_text_scd2(spark, base),
        "fact": gold.fact_reads(spark, base),
        "fact_feed": gold.fact_reads_change_feed(spark, base),
    }


@pytest.fixture(scope="module")
def stopped_then_resumed(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("wh-restart"))
    wh = Warehouse(spark, root, small_dir)
    with pytest.raises(StopRequested):
        wh.run(stop_after=("upsert", 2))
    wh.run()
    return wh


def test_restarted_run_equals_whole_history(spark, small_dir, stopped_then_resumed):
    got = {k: rows_of_spark(v) for k, v in _outputs(stopped_then_resumed).items()}
    want = {k: rows_of_spark(v) for k, v in _closed_forms(spark, small_dir).items()}
    for name in want:
        assert got[name] == want[name], f"{name}: {diff(got[name], want[name])}"


def test_rerun_of_finished_loads_changes_nothing(spark, stopped_then_resumed):
    before = {k: rows_of_spark(v) for k, v in _outputs(stopped_then_resumed).items()}
    stopped_then_resumed.run()
    after = {k: rows_of_spark(v) for k, v in _outputs(stopped_then_resumed).items()}
    assert before == after


def test_one_current_version_per_id(spark, stopped_then_resumed):
    dim = stopped_then_resumed.read_state("gold/dim_text", 3)
    assert dim.where("is_effective").groupBy("id").count().where("count <> 1").count() == 0
    assert dim.select("sk").distinct().count() == dim.count()


def test_incremental_deltas_match_snapshot_deltas(spark, small_dir, tmp_path):
    got = {(r.load_id, r.source): r.delta_rows for r in incremental_load_run(spark, small_dir, str(tmp_path)).collect()}
    from lectern.plans import entities, texts
    assert got[(1, "texts")] == texts.snapshot_delta_texts(spark, small_dir).where("load_id = 1").count()
    assert got[(3, "entities")] == entities.snapshot_delta_entities(spark, small_dir).where("load_id = 3").count()


@pytest.mark.skipif(odd_dir() is None, reason="no odd tables")
def test_warehouse_on_odd_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), odd_dir())
    wh.run()
    got = {k: rows_of_spark(v) for k, v in _outputs(wh).items()}
    want = {k: rows_of_spark(v) for k, v in _closed_forms(spark, odd_dir()).items()}
    for name in ("state", "dim", "fact"):
        assert got[name] == want[name], f"{name}: {diff(got[name], want[name])}"


def test_upsert_stream_equals_batch_upsert(spark, small_dir, tmp_path):
    got = rows_of_spark(streams.texts_upsert_stream(spark, small_dir, str(tmp_path)))
    assert got == rows_of_spark(gold.texts_upsert(spark, small_dir))


def test_dimension_stream_equals_batch_dimension(spark, small_dir, tmp_path):
    got = rows_of_spark(streams.dim_text_stream_consume(spark, small_dir, str(tmp_path)))
    assert got == rows_of_spark(gold.dim_text_scd2(spark, small_dir))
    again = rows_of_spark(streams.dim_text_stream_consume(spark, small_dir, str(tmp_path)))
    assert again == got


def test_rescored_run_equals_whole_history(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path), small_dir, sources=("texts",), rescore=True)
    wh.run(until="dim")
    got = rows_of_spark(wh.text_versions(max(wh.loads())))
    assert got == rows_of_spark(gold.dim_text_rescored(spark, small_dir))


def test_unusual_ids_and_vanished_files(spark, small_dir, tmp_path):
    """A text whose id is no content hash reaches silver and gold; a file that a load lacks is reported."""
    for table in ("book_texts", "text_reads", "entity_names", "text_labels", "text_predictions"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        if table == "book_texts":
            # Made up for the test: one more text under an id of another form.
            extra = rows.where("text is not null").limit(1).withColumns({"id": F.lit("draft-7"), "text": F.lit("a new draft")})
            rows = rows.unionByName(extra)
        if table == "text_reads":
            name = rows.where("load_id = 1").agg(F.min("etl_source")).first()[0]
            rows = rows.where((F.col("load_id") != 2) | (F.col("etl_source") != name))
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    base = str(tmp_path)
    assert warehouse.enrich_texts_run(spark, base).where("id = 'draft-7'").count() == 1
    current = warehouse.dim_text_scd2_run(spark, base).where("is_effective").select("id", "universo_literario")
    assert current.where("id = 'draft-7'").count() == 1
    assert current.exceptAll(gold.dim_text_current(spark, base).select("id", "universo_literario")).count() == 0
    gone = reads.export_file_coverage(spark, base).where((F.col("load_id") == 2) & (F.col("etl_source") == name)).first()
    assert gone["rows"] == 0 and gone["vanished_keys"] > 0
