"""Readership: validated rows, per-file reports and hourly totals.

A report key is (etl_source, text_id, datetime).  Each load is a full export,
so later loads repeat earlier rows; the latest load holding a key carries its
current value, and a text's readers in an hour is the sum over files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.keys import utc_date
from lectern.sources.landing import valid_read

REPORT_KEY = ["etl_source", "text_id", "datetime"]


def spread_evenly(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with those equal in ``columns`` in one task, over all ``spark.sql.shuffle.partitions``.

    Readership compresses so well that adaptive execution, which looks at
    bytes, would give a task millions of rows to hold.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def by_text(rows: DataFrame, *spread: str) -> DataFrame:
    """``rows`` with all those of a text in one task, in the order they came.

    Exports list a text's hours one after another, so rows moved like this
    compress well, and groupings by ``text_id`` and more need no other
    exchange.  No task has to hold a table of all its input before it.  Where
    ``text_id`` may be NULL, ``spread`` names columns by which such rows are
    spread; group by ``part`` as well then.
    """
    if not spread:
        return spread_evenly(rows, "text_id")
    part = F.when(F.col("text_id").isNull(), F.pmod(F.xxhash64(*spread), F.lit(1024)))
    return spread_evenly(rows.withColumn("part", part), "text_id", "part")


def valid_reads(text_reads: DataFrame) -> DataFrame:
    return text_reads.where(valid_read())


def report_values(valid: DataFrame) -> DataFrame:
    """One value per report key and load: the largest readers among its rows.

    Compared as structs, rows are grouped by one sort, which windows over a key's loads can use too.
    """
    return by_text(valid).groupBy(*REPORT_KEY, "load_id").agg(F.max(F.struct("readers"))["readers"].alias("readers"))


def latest_reports(valid: DataFrame) -> DataFrame:
    """Per report key, the value of the largest load holding it (largest readers on ties)."""
    g = by_text(valid).groupBy(*REPORT_KEY).agg(F.max(F.struct("load_id", "readers")).alias("m"))
    return g.select(*REPORT_KEY, F.col("m.load_id").alias("load_id"), F.col("m.readers").alias("readers"))


def hourly_from_reports(reports: DataFrame) -> DataFrame:
    return reports.groupBy("text_id", "datetime").agg(
        F.sum("readers").alias("readers"), F.count(F.lit(1)).alias("n_files"))


def hourly_readers(text_reads: DataFrame) -> DataFrame:
    """Readers per (text_id, datetime) after all loads: text_id, datetime, readers, n_files."""
    return hourly_from_reports(latest_reports(valid_reads(text_reads)))


def attribute_to_texts(hourly: DataFrame, id_map: DataFrame) -> DataFrame:
    """Hourly rows credited to the surviving text id; rows of unknown texts are dropped.

    A text has one row an hour at most, so no text outweighs the others much.
    """
    m = id_map.select(F.col("id").alias("text_id"), F.col("kept_id").alias("id"))
    return hourly.join(m, "text_id").drop("text_id")


def daily_additions(text_reads: DataFrame) -> DataFrame:
    """What each load adds to a text's readers on a day: text_id, read_date, load_id, change.

    A later load's report replaces that of its file, text and hour, so it adds
    the difference.  Readers as of load k are the sum over loads up to k.
    """
    values = report_values(valid_reads(text_reads))
    before = F.lag("readers", 1, 0).over(Window.partitionBy(*REPORT_KEY).orderBy("load_id"))
    return (values.withColumn("change", F.col("readers") - before)
            .groupBy("text_id", utc_date("datetime").alias("read_date"), "load_id").agg(F.sum("change").alias("change")))


def dates_of(rows: DataFrame) -> list[date]:
    """The UTC dates of ``rows``: one value a day of history at most."""
    return [r[0] for r in rows.select(utc_date("datetime")).distinct().collect()]
