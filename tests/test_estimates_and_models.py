"""Queries without reference SQL, checked by held-out accuracy, brute force or exact counts."""
from pyspark.sql import functions as F

from lectern.functions.keys import utc_date
from lectern.plans import entities, gold, reads, texts, warehouse


def test_approx_distinct_texts_within_tolerance(spark, mid_dir):
    est = {r.read_date: r.n_texts for r in reads.approx_distinct_texts_per_day(spark, mid_dir).collect()}
    hourly = reads.hourly_readers(spark, mid_dir)
    exact = {r.d: r.n for r in hourly.groupBy(utc_date("datetime").alias("d")).agg(
        F.countDistinct("text_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= max(0.05 * n, 2)


def test_approx_quantiles_rank_within_one_percent(spark, mid_dir):
    kept = texts.text_id_map(spark, mid_dir).toDF("text_id", "id")
    current = gold.dim_text_current(spark, mid_dir).select("id", "universo_literario")
    f = gold.fact_reads(spark, mid_dir).join(kept, "text_id", "left").join(current, "id", "left")
    got = {r.universo_literario: r for r in gold.approx_reader_quantiles_by_label(spark, mid_dir).collect()}
    values = {}
    for r in f.select("universo_literario", "readers").collect():
        values.setdefault(r.universo_literario, []).append(r.readers)
    assert got.keys() == values.keys()
    for label, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[label].n_rows == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[label][col]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_row_fingerprint_on_delivered_rows(spark, mid_dir):
    fp = texts.row_fingerprint_query(spark, mid_dir)
    assert fp.count() == fp.select("id", "text").distinct().count()
    assert fp.select("fingerprint").distinct().count() == fp.count()
    assert fp.where(F.col("fingerprint").isNull() | (F.length("fingerprint") != 32)).count() == 0


def test_flag_columns_agree_with_mentions(spark, small_dir):
    wide = entities.entity_flags_wide(spark, small_dir)
    arrays = {r.id: set(r.entities) for r in entities.entity_mentions_array(spark, small_dir).collect()}
    flag_cols = [c for c in wide.columns if c.startswith(entities.FLAG_PREFIX)]
    names = {c[len(entities.FLAG_PREFIX):] for c in flag_cols}
    assert names == {r.name for r in entities.clean_entities(spark, small_dir).collect()}
    for r in wide.collect():
        d = r.asDict()
        assert {c[len(entities.FLAG_PREFIX):] for c in flag_cols if d[c]} == arrays[r.id]
    literal = entities.entity_flags_literal(spark, small_dir)
    assert literal.where(" OR ".join(f"`{c}`" for c in flag_cols)).count() == 0


def test_warehouse_sizes_equal_query_sizes(spark, small_dir, tmp_path):
    got = {(r.layer, r.table_name): r.rows for r in warehouse.warehouse_run(spark, small_dir, str(tmp_path)).collect()}
    last = max(r.load_id for r in texts.snapshot_delta_literal(spark, small_dir).select("load_id").collect())
    assert got[("silver", "texts_clean")] == texts.clean_texts(spark, small_dir).count()
    assert got[("silver", "entities_clean")] == entities.clean_entities(spark, small_dir).count()
    assert got[("silver", "texts_stream")] == gold.texts_upsert(spark, small_dir).count()
    assert got[("gold", "dim_text")] == gold.dim_text_scd2(spark, small_dir).count()
    assert got[("gold", "fact_reads")] == reads.hourly_readers(spark, small_dir).count()
    assert got[("silver", "texts_enriched")] == gold.enriched_texts(spark, small_dir).where(
        F.col("load_id") == last).count()
