"""Physical-plan properties that matter on large data."""

import re

import pytest

from lectern.plans import entities, reads, texts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [texts.strip_text_query, texts.clean_texts, texts.text_id_map,
                                   entities.clean_entities, entities.entity_mentions, reads.hourly_readers])
def test_no_python_evaluation(spark, small_dir, query):
    p = _plan(query(spark, small_dir))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_mentions_use_an_equi_join(spark, small_dir):
    p = _plan(entities.entity_mentions(spark, small_dir))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BroadcastHashJoin" in p


@pytest.mark.parametrize("query", [reads.hourly_readers, reads.snapshot_delta_reads, texts.clean_texts,
                                   reads.daily_readers_per_text, reads.rolling_7day_readers,
                                   entities.entity_mention_counts])
def test_no_single_partition_exchange(spark, small_dir, query):
    assert "SinglePartition" not in _plan(query(spark, small_dir))


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    p = _plan(reads.hourly_readers(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert "__index_level_0__" not in schema and "etl_created_at" not in schema
    assert "GreaterThanOrEqual(readers,0)" in p


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    from lectern.plans import gold
    p = _plan(gold.top_texts_by_readers(spark, small_dir))
    assert "WindowGroupLimit" in p
