"""Readership export: hourly totals, late and revised reports, per-text summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.keys import hour_of_day, utc_date
from lectern.operators import dedup, forecast, readership
from lectern.operators.readership import REPORT_KEY
from lectern.operators.snapshots import deltas_by_load, removed_by_load
from lectern.sources.tables import read_source

READ_TUPLE = ["datetime", "readers", "text_id", "__index_level_0__"]


def _reads(spark: SparkSession, base: str) -> DataFrame:
    return read_source(spark, base, "text_reads")


def _attributed(spark: SparkSession, base: str) -> DataFrame:
    """Hourly rows credited to surviving text ids: id, read_date, datetime, readers (summed per id and hour).

    They move by text and day, so that a text with many copies is no single task's work.
    """
    hourly = readership.hourly_readers(_reads(spark, base))
    id_map = dedup.text_id_map(read_source(spark, base, "book_texts"))
    att = readership.attribute_to_texts(hourly, id_map).withColumn("read_date", utc_date("datetime"))
    return readership.spread_evenly(att, "id", "read_date").groupBy("id", "read_date", "datetime").agg(F.sum("readers").alias("readers"))


def hourly_readers(spark: SparkSession, base: str) -> DataFrame:
    """Readers per text and hour after all loads, summing export files' latest reports."""
    return readership.hourly_readers(_reads(spark, base))


def snapshot_delta_reads(spark: SparkSession, base: str) -> DataFrame:
    """Per load, distinct readership tuples new or changed since the previous load, lineage ignored."""
    rows = readership.by_text(_reads(spark, base), *READ_TUPLE)
    return deltas_by_load(rows, [*READ_TUPLE, "part"]).drop("part")


def hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Readers per UTC hour of day and their share of all readers."""
    hourly = readership.hourly_readers(_reads(spark, base))
    g = hourly.groupBy(hour_of_day("datetime").alias("hour_of_day")).agg(F.sum("readers").alias("readers"))
    total = F.sum("readers").over(Window.partitionBy())
    return g.select("hour_of_day", "readers",
                    F.when(total == 0, F.lit(None)).otherwise(F.col("readers") / total).alias("share"))


def _cutoffs(valid: DataFrame) -> dict[int, object]:
    """Largest valid hour per load (one row per load)."""
    return {r[0]: r[1] for r in valid.groupBy("load_id").agg(F.max("datetime")).collect()}


def late_reads(spark: SparkSession, base: str) -> DataFrame:
    """Report keys first delivered after a load whose export already covered their hour."""
    valid = readership.valid_reads(_reads(spark, base))
    cut = _cutoffs(valid)
    first = readership.by_text(valid).groupBy(*REPORT_KEY).agg(F.min("load_id").alias("first_load_id"))
    prev_cut = F.lit(None).cast("timestamp")
    for k, c in sorted(cut.items()):
        prev_cut = F.when(F.col("first_load_id") - 1 == k, F.lit(c).cast("timestamp")).otherwise(prev_cut)
    covering = F.least(*[F.when(F.col("datetime") <= F.lit(c).cast("timestamp"), F.lit(k))
                         for k, c in sorted(cut.items())], F.lit(None).cast("bigint"))
    late = first.where(F.col("datetime") <= prev_cut)
    return late.select(*REPORT_KEY, "first_load_id",
                       (F.col("first_load_id") - covering).cast("bigint").alias("loads_late"))


def revised_reads(spark: SparkSession, base: str) -> DataFrame:
    """Report keys whose value changed between consecutive loads."""
    values = readership.report_values(readership.valid_reads(_reads(spark, base)))
    by_key = values.groupBy(*REPORT_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("load_id", "readers"))).alias("_m"))
    loads = F.map_keys("_m")
    changed = F.filter(loads, lambda k: F.array_contains(loads, k - 1)
                       & (F.element_at("_m", k) != F.element_at("_m", k - 1)))
    ex = by_key.select(*REPORT_KEY, "_m", F.explode(changed).alias("load_id"))
    return ex.select("load_id", *REPORT_KEY,
                     F.element_at("_m", F.col("load_id") - 1).alias("old_readers"),
                     F.element_at("_m", F.col("load_id")).alias("new_readers"))


def reads_growth_by_load(spark: SparkSession, base: str) -> DataFrame:
    """Per load: valid rows, report keys, cut-off hour, reported total and keys new since the load before."""
    valid = readership.valid_reads(_reads(spark, base))
    size = valid.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows"), F.max("datetime").alias("cutoff"))
    values = readership.report_values(valid).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("report_keys"), F.sum("readers").alias("readers"))
    new = deltas_by_load(readership.by_text(valid), REPORT_KEY).groupBy("load_id").agg(F.count(F.lit(1)).alias("new_keys"))
    out = size.join(values, "load_id", "left").join(new, "load_id", "left")
    return out.select("load_id", "rows", F.coalesce("report_keys", F.lit(0)).alias("report_keys"), "cutoff",
                      "readers", F.coalesce("new_keys", F.lit(0)).alias("new_keys"))


def reads_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per load: repeated rows, NULL and negative values, orphan ids and hours shared by files."""
    tr = _reads(spark, base)
    ids = read_source(spark, base, "book_texts").select(F.col("id").alias("text_id"), F.lit(True).alias("known")).distinct()
    hour = ["load_id", "text_id", "part", "datetime"]
    others = [c for c in tr.columns if c not in hour]
    # The struct has rows grouped by one sort, which serves the hours as well.
    distinct = readership.by_text(tr, *READ_TUPLE).groupBy(*hour, *others).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("readers"))["readers"].alias("reported"))

    def rows_where(failing: Column) -> Column:
        return F.sum(F.when(failing, F.col("n")).otherwise(0))

    hours = distinct.groupBy(*hour).agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeat_rows"),
        rows_where(F.col("reported").isNull()).alias("null_readers"), rows_where(F.col("reported") < 0).alias("negative_readers"),
        (F.min("etl_source") != F.max("etl_source")).alias("shared"))
    texts = hours.groupBy("load_id", "text_id", "part").agg(
        *[F.sum(c).alias(c) for c in ("rows", "repeat_rows", "null_readers", "negative_readers")],
        F.sum(F.when(F.col("datetime").isNull(), F.col("rows")).otherwise(0)).alias("null_datetime"),
        F.count_if(F.col("shared") & F.col("text_id").isNotNull() & F.col("datetime").isNotNull()).alias("shared_keys"))
    no_text, orphan = F.col("text_id").isNull(), F.col("text_id").isNotNull() & F.col("known").isNull()
    return texts.join(ids, "text_id", "left").groupBy("load_id").agg(
        F.sum("rows").alias("rows"), F.sum("repeat_rows").alias("repeat_rows"), F.sum("null_readers").alias("null_readers"),
        F.sum(F.when(no_text, F.col("rows")).otherwise(0)).alias("null_text_id"), F.sum("null_datetime").alias("null_datetime"),
        F.sum("negative_readers").alias("negative_readers"),
        F.sum(F.when(orphan, F.col("rows")).otherwise(0)).alias("orphan_rows"), F.sum("shared_keys").alias("shared_keys"))


def orphan_reads(spark: SparkSession, base: str) -> DataFrame:
    """Readership of text ids that match no delivered text, per id."""
    hourly = readership.hourly_readers(_reads(spark, base))
    id_map = dedup.text_id_map(read_source(spark, base, "book_texts"))
    orphans = hourly.join(id_map.select(F.col("id").alias("text_id")), "text_id", "left_anti")
    return orphans.groupBy("text_id").agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("readers").alias("readers"),
        F.min("datetime").alias("first_hour"), F.max("datetime").alias("last_hour"))


def texts_without_reads(spark: SparkSession, base: str) -> DataFrame:
    """Clean texts that no readership row reaches through the id map."""
    bt = read_source(spark, base, "book_texts")
    clean = dedup.clean_texts(bt)
    delivered = readership.valid_reads(_reads(spark, base)).select("text_id").distinct()
    read_ids = readership.attribute_to_texts(delivered, dedup.text_id_map(bt)).distinct()
    return clean.join(read_ids, "id", "left_anti").select("id", "first_load_id")


def daily_readers_per_text(spark: SparkSession, base: str) -> DataFrame:
    """Readers per clean text and UTC day, copies credited to the surviving text."""
    att = _attributed(spark, base)
    return att.groupBy("id", "read_date").agg(
        F.sum("readers").alias("readers"), F.count(F.lit(1)).alias("n_hours"))


def rolling_7day_readers(spark: SparkSession, base: str) -> DataFrame:
    """Per clean text and day read: readers over that day and the six before."""
    daily = daily_readers_per_text(spark, base)
    day = F.unix_date("read_date")
    w = Window.partitionBy("id").orderBy(day).rangeBetween(-6, 0)
    return daily.select("id", "read_date", F.sum("readers").over(w).alias("readers_7d"))


def text_read_span(spark: SparkSession, base: str) -> DataFrame:
    """Per clean text: first and last hour with readers, hours with rows, total readers."""
    att = _attributed(spark, base)
    positive = F.when(F.col("readers") > 0, F.col("datetime"))
    return att.groupBy("id").agg(
        F.min(positive).alias("first_read"), F.max(positive).alias("last_read"),
        F.count(F.lit(1)).alias("n_hours"), F.sum("readers").alias("readers"))


def peak_hour_per_text(spark: SparkSession, base: str) -> DataFrame:
    """Per clean text, the hour with most readers (earliest on ties)."""
    att = _attributed(spark, base)
    best = F.max(F.struct("readers", (-F.unix_micros("datetime")).alias("_t"))).alias("m")
    g = att.groupBy("id").agg(best)
    return g.select("id", F.timestamp_micros(-F.col("m._t")).alias("peak_hour"),
                    F.col("m.readers").alias("peak_readers"))


def approx_distinct_texts_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct texts read per UTC day (HyperLogLog++, 1% relative error)."""
    hourly = readership.hourly_readers(_reads(spark, base))
    return hourly.groupBy(utc_date("datetime").alias("read_date")).agg(
        F.approx_count_distinct("text_id", rsd=0.01).alias("n_texts"))


def export_file_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per load and export file: valid rows, texts and hours it reports, its hour range, and the
    report keys it held in the previous load but no longer reports (rows that vanished).  A file
    missing from a load has 0 rows there, and all its keys vanished."""
    valid = readership.valid_reads(_reads(spark, base))
    cover = valid.groupBy("load_id", "etl_source").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("text_id").alias("n_texts"),
        F.countDistinct("datetime").alias("n_hours"), F.min("datetime").alias("first_hour"),
        F.max("datetime").alias("last_hour"))
    gone = (removed_by_load(valid, REPORT_KEY).groupBy("load_id", "etl_source")
            .agg(F.count(F.lit(1)).alias("vanished_keys")))
    out = cover.join(gone, ["load_id", "etl_source"], "full_outer").fillna(0, ["rows", "n_texts", "n_hours"])
    return out.select("load_id", "etl_source", "rows", "n_texts", "n_hours", "first_hour", "last_hour",
                      F.coalesce("vanished_keys", F.lit(0)).cast("bigint").alias("vanished_keys"))


def forecast_readers(spark: SparkSession, base: str) -> DataFrame:
    """Each text's expected readers on the seven days after every load's export."""
    return forecast.forecast_readers(_reads(spark, base))
