"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from lectern.plans import entities, gold, reads, streams, texts, warehouse
from lectern.plans.oracles import ORACLES
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import DATA_DIR, odd_dir

QUERIES = {
    "strip_text": texts.strip_text_query, "clean_texts": texts.clean_texts, "text_id_map": texts.text_id_map,
    "duplicate_text_groups": texts.duplicate_text_groups, "text_quality_report": texts.text_quality_report,
    "merge_key_check": texts.merge_key_check, "snapshot_delta_texts": texts.snapshot_delta_texts,
    "snapshot_delta_literal": texts.snapshot_delta_literal, "snapshot_removed_texts": texts.snapshot_removed_texts,
    "hourly_readers": reads.hourly_readers, "snapshot_delta_reads": reads.snapshot_delta_reads,
    "hourly_profile": reads.hourly_profile, "late_reads": reads.late_reads, "revised_reads": reads.revised_reads,
    "reads_growth_by_load": reads.reads_growth_by_load, "reads_quality_report": reads.reads_quality_report,
    "orphan_reads": reads.orphan_reads, "texts_without_reads": reads.texts_without_reads,
    "daily_readers_per_text": reads.daily_readers_per_text, "rolling_7day_readers": reads.rolling_7day_readers,
    "text_read_span": reads.text_read_span, "peak_hour_per_text": reads.peak_hour_per_text,
    "normalize_entity_names": entities.normalize_entity_names, "clean_entities": entities.clean_entities,
    "entity_quality_report": entities.entity_quality_report,
    "snapshot_delta_entities": entities.snapshot_delta_entities, "entity_mentions": entities.entity_mentions,
    "entity_mentions_array": entities.entity_mentions_array,
    "entity_mention_counts": entities.entity_mention_counts,
    "entity_cooccurrence": entities.entity_cooccurrence, "readers_by_entity": entities.readers_by_entity,
    
    "enrich_texts": gold.enriched_texts, "texts_upsert": gold.texts_upsert,
    "texts_change_feed": gold.texts_change_feed, "filter_changes": gold.filter_changes_query,
    "dim_text_scd2": gold.dim_text_scd2, "dim_text_current": gold.dim_text_current,
    "dim_text_as_of": gold.dim_text_as_of, "rescore_texts": gold.rescore_texts,
    "dim_text_rescored": gold.dim_text_rescored, "fact_reads": gold.fact_reads,
    "daily_readers_by_label": gold.daily_readers_by_label, "top_texts_by_readers": gold.top_texts_by_readers,
    "text_length_stats_by_label": gold.text_length_stats_by_label,
    
    "incremental_load_run": warehouse.incremental_load_run,
    "warehouse_run": warehouse.warehouse_run, "texts_upsert_stream": streams.texts_upsert_stream,
    "dim_text_stream_consume": streams.dim_text_stream_consume,
    "fact_reads_change_feed": gold.fact_reads_change_feed,
    "entity_first_mentions": entities.entity_first_mentions,
    "text_revisions": texts.text_revisions, "label_entity_conflicts": entities.label_entity_conflicts,
    "missing_entity_names": entities.missing_entity_names,
    "export_file_coverage": reads.export_file_coverage,
}

DIRS = [f"{DATA_DIR}/sf0.001"] + ([odd_dir()] if odd_dir() else [])


def test_every_reference_statement_has_a_query():
    assert set(ORACLES) == set(QUERIES)


@pytest.mark.parametrize("base", DIRS, ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, base, name):
    got = rows_of_spark(QUERIES[name](spark, base))
    want = rows_of_duck(duck(base), ORACLES[name])
    assert got == want, diff(got, want)
