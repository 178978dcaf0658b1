"""Forecasts of daily readers: a text's readers fade by a steady share from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.keys import utc_date
from lectern.operators.readership import daily_additions, valid_reads
from lectern.session import cut_lineage

DAYS_AHEAD = 7
MEMORY = 28     # days before the cutoff that a text's fading is learnt from
LATEST = 2      # whole days whose mean is the level that fades
COMMON = 0.5    # weight of the common fading, in days of the text's own
SCHEMA = "load_id bigint, text_id string, read_date date, readers double"


def cutoff_dates(text_reads: DataFrame) -> dict[int, object]:
    """For each load with valid rows, the date of the latest hour known after it (one value a load)."""
    latest, out = None, {}
    dates = valid_reads(text_reads).groupBy("load_id").agg(F.max(utc_date("datetime")).alias("day"))
    for r in sorted(dates.collect()):
        latest = r["day"] if latest is None else max(latest, r["day"])
        out[r["load_id"]] = latest
    return out


def forecast_readers(text_reads: DataFrame) -> DataFrame:
    """Each known text's daily readers for the week after every load: load_id, text_id, read_date, readers.

    A forecast knows only what had been delivered by its load.  The mean of
    the last two whole days fades by the share that the text lost from one
    day to the next in the four weeks before, mixed with the share that all
    texts lost; readers are never expected to grow.  A text that nobody read
    on those two days gets 0.  Without valid rows there is no forecast.
    """
    cutoffs = cutoff_dates(text_reads)
    if not cutoffs:
        return text_reads.sparkSession.createDataFrame([], SCHEMA)
    loads = F.array(*[F.struct(F.lit(k).cast("bigint").alias("load_id"), F.lit(day).alias("cutoff")) for k, day in cutoffs.items()])
    added = cut_lineage(daily_additions(text_reads))

    recent = F.filter(loads, lambda x: (x["load_id"] >= F.col("load_id")) & (F.col("read_date") < x["cutoff"])
                      & (F.col("read_date") >= F.date_sub(x["cutoff"], MEMORY)))
    days = (added.select("text_id", "read_date", "change", F.inline(recent).alias("load", "cutoff"))
            .groupBy("load", "cutoff", "text_id", "read_date").agg(F.sum("change").alias("readers")))
    following = F.lead(F.struct("read_date", "readers")).over(Window.partitionBy("load", "text_id").orderBy("read_date"))
    next_day = F.col("following.read_date") == F.date_add("read_date", 1)
    fading = cut_lineage(days.withColumn("following", following).groupBy("load", "text_id").agg(
        F.coalesce(F.sum(F.when(next_day, F.col("readers"))), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.when(next_day, F.col("following.readers"))), F.lit(0)).alias("after"),
        F.avg("readers").alias("typical"),
        (F.coalesce(F.sum(F.when(F.col("read_date") >= F.date_sub("cutoff", LATEST), F.col("readers"))), F.lit(0)) / LATEST).alias("level")))
    common = fading.groupBy("load").agg(F.coalesce(F.try_divide(F.sum("after"), F.sum("before")), F.lit(1.0)).alias("common"))
    own = F.try_divide(F.col("after") + COMMON * F.col("common") * F.col("typical"), F.col("before") + COMMON * F.col("typical"))
    # One row a load: small enough to send to every task.
    levels = fading.join(F.broadcast(common), "load").select("load", "text_id", "level", F.least(F.lit(1.0), F.coalesce(own, F.lit(0.0))).alias("share"))

    known = F.filter(loads, lambda x: x["load_id"] >= F.col("first"))
    texts = added.groupBy("text_id").agg(F.min("load_id").alias("first")).select("text_id", F.inline(known).alias("load", "cutoff"))
    ahead = texts.join(levels, ["load", "text_id"], "left").withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(DAYS_AHEAD))))
    # The level stands for the middle of its days, which end the day before the cutoff's.
    faded = F.col("level") * F.pow("share", F.col("ahead") + (LATEST + 1) / 2)
    return ahead.select(F.col("load").alias("load_id"), "text_id", F.date_add("cutoff", F.col("ahead")).alias("read_date"),
                        F.coalesce(faded, F.lit(0.0)).alias("readers"))
