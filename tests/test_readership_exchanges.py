"""Readership rows move once, by text, before they are grouped: exports are large and repeat long names."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lectern.operators import readership
from lectern.plans import reads
from lectern.plans.warehouse import Warehouse
from lectern.schemas import BOOK_TEXTS, TEXT_READS

AT = datetime(2024, 3, 4, 5, tzinfo=timezone.utc)


def plan_of(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def moves_rows_as_read(df) -> bool:
    """True when the plan has one exchange by text, and no aggregate below it."""
    plan = plan_of(df)
    at = [i for i, line in enumerate(plan) if "Exchange hashpartitioning(text_id" in line]
    return len(at) == 1 and not any("Aggregate" in line for line in plan[at[0]:])


@pytest.fixture()
def base(spark, tmp_path):
    """Two loads made up for the test: a repeated row, a revised report, rows without a text and a second file."""
    def row(load, text, readers, source="a", index=0):
        return (AT, readers, text, index, AT, source, load)

    rows = [row(1, "t", 5), row(1, "t", 5), row(1, None, 1), row(1, None, 1), row(1, None, -2), row(2, "t", 6), row(2, "t", 3, "b", 1), row(2, "u", None)]
    columns = ["datetime", "readers", "text_id", "__index_level_0__", "etl_created_at", "etl_source", "load_id"]
    schema = ", ".join(f"`{c}` {TEXT_READS[c].dataType.simpleString()}" for c in columns)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/text_reads.parquet")
    spark.createDataFrame([("t", "x", AT, "f", 1)], "id string, text string, etl_created_at timestamp, etl_source string, load_id bigint").write.parquet(
        f"{tmp_path}/book_texts.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("query", [reads.hourly_readers, reads.hourly_profile, reads.revised_reads, reads.late_reads, reads.snapshot_delta_reads])
def test_rows_are_moved_once_by_text(spark, base, query):
    assert moves_rows_as_read(query(spark, base))


@pytest.mark.parametrize("query", [reads.late_reads, reads.hourly_profile, reads.hourly_readers, reads.reads_growth_by_load, reads.snapshot_delta_reads])
def test_no_task_takes_over_the_rows_of_others(spark, base, query):
    """Adaptive execution joins small partitions, unless their number is given."""
    moved = [line for line in plan_of(query(spark, base)) if "Exchange hashpartitioning" in line and "datetime" not in line]
    assert any("REPARTITION_BY_NUM" in line for line in moved) and not any("REPARTITION_BY_COL" in line for line in moved)


def test_readers_of_surviving_texts_move_by_day(spark, base):
    moved = [line for line in plan_of(reads.text_read_span(spark, base)) if "Exchange hashpartitioning(id" in line and "read_date" in line]
    assert len(moved) == 1 and "REPARTITION_BY_NUM" in moved[0]


def test_daily_additions_move_rows_once(spark, base):
    assert moves_rows_as_read(readership.daily_additions(spark.read.parquet(f"{base}/text_reads.parquet")))


def test_daily_additions_use_every_partition(spark, base):
    added = plan_of(readership.daily_additions(spark.read.parquet(f"{base}/text_reads.parquet")))
    assert any("Exchange hashpartitioning(text_id" in line and "REPARTITION_BY_NUM" in line for line in added)


def test_quality_report_counts_each_defect_in_one_pass(spark, base):
    report = reads.reads_quality_report(spark, base)
    assert sum("Exchange" in line and "datetime" in line for line in plan_of(report)) == 0
    assert sorted(map(tuple, report.collect())) == [(1, 5, 2, 0, 3, 0, 1, 0, 0), (2, 3, 0, 1, 0, 0, 0, 1, 1)]


def test_a_load_is_compared_in_one_exchange(spark, base, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh", base, sources=("reads",))
    wh.run(loads=[1, 2], until="reports")
    assert moves_rows_as_read(wh._compare_reads(2))
    changed = wh.compared_reads(2).select("text_id", F.array_sort("readers"), "in_delta", F.array_sort("reports")).collect()
    assert [tuple(r) for r in changed] == [("t", [3, 6], True, [("a", 1), ("b", 3)])]


@pytest.fixture()
def interrupted(spark, tmp_path):
    """Three loads made up for the test: load 2 lacks two reports of load 1, which load 3 delivers again, one of them changed."""
    reads = [(AT, n, text, 0, AT, "a", load) for load, text, n in [(1, "t", 5), (1, "u", 5), (1, "v", 5), (2, "v", 5), (3, "t", 5), (3, "u", 7), (3, "v", 5)]]
    texts = [(f"{i:040x}", body, AT, source, load) for i, body, source, load in [(1, "x", "f", 1), (1, "x", "f", 2), (2, "y", "g", 2), (2, "y", "h", 2)]]
    spark.createDataFrame(reads, TEXT_READS).write.parquet(f"{tmp_path}/text_reads.parquet")
    spark.createDataFrame(texts, BOOK_TEXTS).write.parquet(f"{tmp_path}/book_texts.parquet")
    return str(tmp_path)


def test_known_reports_are_read_only_where_the_last_load_lacks_them(spark, interrupted, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh", interrupted, sources=("reads",))
    wh.run(loads=[1, 2], until="reports")
    assert sorted(r["text_id"] for r in wh.missing_reports(2).collect()) == ["t", "u"]
    assert not any("reads_reports" in f for f in wh._compare_reads(3).inputFiles())
    wh.run(loads=[3], until="reports")
    assert [tuple(r) for r in wh.read_load("silver/reads_reports", 3).select("text_id", "change").collect()] == [("u", 2)]
    assert wh.missing_reports(3).count() == 0


def test_text_deltas_move_digests_of_the_load_before(spark, interrupted, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh", interrupted, sources=("texts",))
    wh.run(until="delta")
    assert [tuple(r) for r in wh.read_load("silver/texts_delta", 2).collect()] == [(f"{2:040x}", "y")]
    delta = wh._new_texts(wh.read_load("bronze/texts", 2), wh.read_load("bronze/texts", 1))
    assert not any("Exchange" in line and "text#" in line for line in plan_of(delta))


def stages_of(spark, work) -> int:
    """Stages of the longest job that ``work`` runs: one more than the exchanges in a row."""
    group = f"stages-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    return max(len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup(group))


def hours_of_days(spark, columns, *rest):
    """Rows made up for the test: one hour of three days for two texts."""
    return spark.createDataFrame([(text, AT + timedelta(days=d), d, *rest) for text in ("t", "u") for d in range(3)], columns)


def test_changed_dates_are_written_by_the_tasks_that_read_them(spark, interrupted, tmp_path):
    wh, staging = Warehouse(spark, f"{tmp_path}/wh", interrupted), f"{tmp_path}/staged"
    rows = hours_of_days(spark, "text_id string, datetime timestamp, readers bigint, text_sk bigint, load_id bigint", 1, 1)
    rows.write.parquet(staging)
    assert stages_of(spark, lambda: wh._replace_dates(staging)) == 1
    assert sorted(wh.read_fact().select(*rows.columns).collect()) == sorted(rows.collect())
    assert len(wh.read_fact().inputFiles()) == 3
