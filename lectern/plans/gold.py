"""Enrichment, the keyed silver state, its change feed, the type-2 dimension and the fact.

These are the whole-history forms: every load's effect computed in one plan
over all deliveries.  :mod:`lectern.plans.warehouse` runs the same rules
load by load, writing each layer's table as it goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.keys import utc_date
from lectern.operators import dedup, dimension, predictions, readership
from lectern.operators.changes import change_feed, filter_changes
from lectern.operators.loads import load_ids
from lectern.operators.snapshots import deltas_by_load
from lectern.session import cut_lineage
from lectern.sources.landing import valid_read
from lectern.sources.tables import read_source

READ_TUPLE = ["datetime", "readers", "text_id", "__index_level_0__"]
STATE_COLUMNS = ["id", "text", "etl_created_at", "etl_source", "universo_literario"]
RESTATEMENTS = ("load_id bigint, universo_literario string, read_date date, old_readers bigint, new_readers bigint, "
                "from_labels bigint, from_reads bigint")
FEED_COLUMNS = ["load_id", "id", "change_action", "is_update", "universo_literario"]


class Deliveries:
    """The five delivered tables of one base folder, optionally cut at a load."""

    def __init__(self, spark: SparkSession, base: str, up_to: int | None = None):
        self.spark = spark
        tables = {n: read_source(spark, base, n) for n in
                  ("book_texts", "text_reads", "text_predictions", "text_labels", "entity_names")}
        if up_to is not None:
            for n in ("book_texts", "text_reads", "text_predictions", "entity_names"):
                tables[n] = tables[n].where(F.col("load_id") <= up_to)
        self.texts = tables["book_texts"]
        self.reads = tables["text_reads"]
        self.preds = tables["text_predictions"]
        self.labels = tables["text_labels"]
        self.names = tables["entity_names"]
        self._clean = None
        self._id_map = None

    @property
    def clean(self) -> DataFrame:
        """Clean texts, computed once per delivery set."""
        if self._clean is None:
            self._clean = cut_lineage(dedup.clean_texts(self.texts))
        return self._clean

    @property
    def id_map(self) -> DataFrame:
        if self._id_map is None:
            self._id_map = cut_lineage(dedup.text_id_map(self.texts, self.clean))
        return self._id_map

    def loads(self) -> list[int]:
        return load_ids(self.texts)

    def effective(self) -> DataFrame:
        """load_id, effective_from: the load time of the text delivery."""
        return self.texts.groupBy("load_id").agg(F.min("etl_created_at").alias("effective_from"))


def enrich(d: Deliveries) -> DataFrame:
    """Per load, the clean texts its delta delivered, with that load's classifier label."""
    delta = deltas_by_load(d.texts, ["id", "text"]).where(F.col("text").isNotNull())
    kept = delta.join(d.id_map, "id").select("load_id", F.col("kept_id").alias("id")).distinct()
    rows = kept.join(d.clean.select("id", "text", "etl_created_at", "etl_source"), "id")
    pred = predictions.resolved_predictions(d.preds).select("id", "load_id", "universo_literario")
    return rows.join(pred, ["id", "load_id"], "left").select(
        "load_id", "id", "text", "etl_created_at", "etl_source", "universo_literario")


def upsert_state(enriched: DataFrame) -> DataFrame:
    """State after all loads: text and lineage of each id's first enrich row, label of its last."""
    g = enriched.groupBy("id").agg(
        F.min_by(F.struct("text", "etl_created_at", "etl_source"), "load_id").alias("f"),
        F.max_by("universo_literario", "load_id").alias("universo_literario"))
    return g.select("id", "f.text", "f.etl_created_at", "f.etl_source", "universo_literario")


def label_feed(labels: DataFrame) -> DataFrame:
    """Feed from a per-load label history (load_id, id, universo_literario) of a keyed state.

    The first row of an id inserts it; a later row whose label differs from
    the id's previous label (NULL as a value) is an update.
    """
    w = Window.partitionBy("id").orderBy("load_id")
    h = labels.select("load_id", "id", "universo_literario",
                      F.lag(F.struct(F.col("universo_literario").alias("l"))).over(w).alias("_p"))
    img = lambda a, u, lab: F.struct(F.lit(a).alias("change_action"), F.lit(u).alias("is_update"),
                                     lab.alias("universo_literario"))
    events = (F.when(F.col("_p").isNull(), F.array(img("INSERT", False, F.col("universo_literario"))))
              .otherwise(F.array(img("DELETE", True, F.col("_p.l")),
                                 img("INSERT", True, F.col("universo_literario")))))
    changed = F.col("_p").isNull() | ~F.col("_p.l").eqNullSafe(F.col("universo_literario"))
    return h.where(changed).select("load_id", "id", F.inline(events)).select(*FEED_COLUMNS)


def dimension_from_feed(feed: DataFrame, state: DataFrame, d: Deliveries) -> DataFrame:
    """Type-2 versions from a feed's after-images; text from the state; load_id kept."""
    after = filter_changes(feed).join(state.select("id", "text"), "id")
    return dimension.versions_from_changes(after, d.effective())


def rescore(d: Deliveries, enriched: DataFrame) -> DataFrame:
    """Per load, every stored id relabelled with that run's answer, else its previous label."""
    first = enriched.groupBy("id").agg(F.min("load_id").alias("_f"))
    loads = F.array(*[F.lit(k).cast("bigint") for k in d.loads()])
    grid = first.select("id", F.explode(F.filter(loads, lambda k: k >= F.col("_f"))).alias("load_id"))
    pred = predictions.resolved_predictions(d.preds).select(
        "id", "load_id", F.struct(F.col("universo_literario").alias("l")).alias("_p"))
    w = Window.partitionBy("id").orderBy("load_id").rowsBetween(Window.unboundedPreceding, 0)
    j = grid.join(pred, ["id", "load_id"], "left")
    return j.select("load_id", "id", F.last("_p", ignorenulls=True).over(w)["l"].alias("universo_literario"))


def fact(d: Deliveries, dim: DataFrame) -> DataFrame:
    """The readership fact: hourly readers with the dimension key current when the row last changed.

    Columns: text_sk, text_id, datetime, readers.
    """
    hourly = readership.hourly_readers(d.reads)
    delta = deltas_by_load(d.reads, READ_TUPLE).where(valid_read())
    last = delta.groupBy("text_id", "datetime").agg(F.max("load_id").alias("_L"))
    asof = dimension.as_of_loads(dim, d.loads()).select(
        F.col("load_id").alias("_L"), F.col("id").alias("_kept"), F.col("sk").alias("text_sk"))
    m = d.id_map.select(F.col("id").alias("text_id"), F.col("kept_id").alias("_kept"))
    f = (hourly.join(last, ["text_id", "datetime"], "left")
         .join(m.join(asof, "_kept").drop("_kept"), ["text_id", "_L"], "left"))
    return f.select("text_sk", "text_id", "datetime", "readers")


def gold_frames(d: Deliveries) -> dict[str, DataFrame]:
    enriched = enrich(d)
    state = upsert_state(enriched)
    feed = label_feed(enriched.select("load_id", "id", "universo_literario"))
    dim = cut_lineage(dimension_from_feed(feed, state, d))
    return {"enriched": enriched, "state": state, "feed": feed, "dim": dim}


def enriched_texts(spark: SparkSession, base: str) -> DataFrame:
    """The silver enriched table: per load, the clean texts it delivered with that run's label."""
    return enrich(Deliveries(spark, base))


def rescore_texts(spark: SparkSession, base: str) -> DataFrame:
    """Per load, every stored text relabelled with that load's run, keeping the old label if none."""
    d = Deliveries(spark, base)
    return rescore(d, enrich(d))


def texts_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The keyed silver state after all loads: first text and lineage, latest label."""
    return upsert_state(enrich(Deliveries(spark, base)))


def texts_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Per load, inserts and label updates of the silver state as before- and after-images."""
    return gold_frames(Deliveries(spark, base))["feed"]


def filter_changes_query(spark: SparkSession, base: str) -> DataFrame:
    """After-images of the state's change feed, as the dimension load reads them."""
    feed = gold_frames(Deliveries(spark, base))["feed"]
    return filter_changes(feed).select("load_id", "id", "universo_literario", "is_update")


def dim_text_scd2(spark: SparkSession, base: str) -> DataFrame:
    """The type-2 text dimension: one version per label a text has had, one current."""
    return gold_frames(Deliveries(spark, base))["dim"].drop("load_id")


def dim_text_current(spark: SparkSession, base: str) -> DataFrame:
    """The current version of every text."""
    dim = gold_frames(Deliveries(spark, base))["dim"]
    return dim.where("is_effective").select("id", "sk", "universo_literario", "effective_from")


def dim_text_as_of(spark: SparkSession, base: str) -> DataFrame:
    """The version of each text that was current right after each load."""
    d = Deliveries(spark, base)
    return dimension.as_of_loads(gold_frames(d)["dim"], d.loads())


def dim_text_rescored(spark: SparkSession, base: str) -> DataFrame:
    """The dimension when every stored text is relabelled after each load."""
    d = Deliveries(spark, base)
    enriched = enrich(d)
    feed = label_feed(rescore(d, enriched))
    return dimension_from_feed(feed, upsert_state(enriched), d).drop("load_id")


def fact_reads(spark: SparkSession, base: str) -> DataFrame:
    """The gold readership fact, each row keyed to the dimension version of its last change."""
    d = Deliveries(spark, base)
    return fact(d, gold_frames(d)["dim"])


def fact_reads_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Per load, new and changed fact rows as before- and after-images."""
    loads = Deliveries(spark, base).loads()
    feeds = []
    previous = None
    for k in loads:
        dk = Deliveries(spark, base, up_to=k)
        current = fact(dk, gold_frames(dk)["dim"])
        if previous is None:
            previous = current.limit(0)
        ch = change_feed(previous, current, ["text_id", "datetime"], ["readers", "text_sk"])
        feeds.append(ch.withColumn("load_id", F.lit(k).cast("bigint")))
        previous = current
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out.select("load_id", "text_id", "datetime", "change_action", "is_update", "readers", "text_sk")


def _labelled_hours(d: Deliveries) -> DataFrame:
    """Hourly readers with the current label of their text's kept id and a counting key.

    Labels meet the id map first, both small, so the readers are joined once.
    """
    current = upsert_state(enrich(d)).select(F.col("id").alias("_kept"), "universo_literario")
    labels = (d.id_map.select(F.col("id").alias("text_id"), F.col("kept_id").alias("_kept"))
              .join(current, "_kept", "left"))
    return (readership.hourly_readers(d.reads).join(labels, "text_id", "left")
            .withColumn("_text", F.coalesce("_kept", "text_id")))


def daily_readers_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Readers per universe and UTC day; unknown texts and NULL labels form the NULL group."""
    f = _labelled_hours(Deliveries(spark, base))
    return f.groupBy("universo_literario", utc_date("datetime").alias("read_date")).agg(
        F.sum("readers").alias("readers"), F.countDistinct("_text").alias("n_texts"))


def approx_reader_quantiles_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly readers per universe."""
    f = _labelled_hours(Deliveries(spark, base))
    q = F.percentile_approx("readers", [0.5, 0.9, 0.99], 10000)
    g = f.groupBy("universo_literario").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return g.select("universo_literario", "n_rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def top_texts_by_readers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most-read clean texts of each universe (ties by id)."""
    d = Deliveries(spark, base)
    hourly = readership.hourly_readers(d.reads)
    totals = readership.attribute_to_texts(hourly, d.id_map).groupBy("id").agg(F.sum("readers").alias("readers"))
    cur = gold_frames(d)["dim"].where("is_effective AND universo_literario IS NOT NULL").select(
        "id", "universo_literario")
    w = Window.partitionBy("universo_literario").orderBy(F.col("readers").desc(), F.col("id"))
    ranked = totals.join(cur, "id").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("universo_literario", "rank", "id", "readers")


def text_length_stats_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Length statistics (code points) of the clean texts per current state label."""
    state = upsert_state(enrich(Deliveries(spark, base)))
    n = F.length("text")
    return state.groupBy("universo_literario").agg(
        F.count(F.lit(1)).alias("n_texts"), F.min(n).cast("bigint").alias("min_chars"),
        F.max(n).cast("bigint").alias("max_chars"), F.avg(n).alias("mean_chars"))


def _labels_over_loads(d: Deliveries) -> DataFrame:
    """For every delivered text id: since which load it is known, and the labels its kept id took, each with its load."""
    history = enrich(d).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("load_id", "universo_literario"))).alias("history"))
    known = d.texts.where(F.col("text").isNotNull()).groupBy("id").agg(F.min("load_id").alias("since"))
    return (d.id_map.join(known, "id").select(F.col("id").alias("text_id"), F.col("kept_id").alias("id"), "since")
            .join(history, "id").drop("id"))


def report_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Published daily readers per universe that a later load changed, split by cause.

    For each load and each date already reported before it: ``old_readers``
    and ``new_readers`` of a universe before and after the load.
    ``from_labels`` is what moved because texts became known or took another
    label, ``from_reads`` what new, late and revised counts added.
    """
    d = Deliveries(spark, base)
    added = cut_lineage(readership.daily_additions(d.reads))
    loads = [k for k in load_ids(d.reads, d.texts) if k > 1]
    first = added.groupBy("read_date").agg(F.min("load_id").alias("reported"))
    daily = (added.groupBy("text_id", "read_date").agg(F.collect_list(F.struct("load_id", "change")).alias("changes"))
             .join(_labels_over_loads(d), "text_id", "left").join(first, "read_date"))

    def readers(k: int) -> Column:
        return F.aggregate(F.filter("changes", lambda c: c["load_id"] <= k), F.lit(0).cast("bigint"), lambda n, c: n + c["change"])

    def label(k: int) -> Column:
        taken = F.filter("history", lambda h: h["load_id"] <= k)
        return F.when(F.col("since") <= k, F.try_element_at(taken, F.lit(-1))["universo_literario"])

    def share(k: int, of: Column, old: Column, kept: Column, new: Column) -> Column:
        return F.struct(F.lit(k).cast("bigint").alias("load_id"), of.alias("universo_literario"), old.alias("old_readers"),
                        kept.alias("kept_readers"), new.alias("new_readers"))

    none = F.lit(0).cast("bigint")
    shares = [F.when(F.col("reported") < k, F.array(share(k, label(k - 1), readers(k - 1), none, none),
                                                    share(k, label(k), none, readers(k - 1), readers(k)))) for k in loads]
    if not shares:
        return spark.createDataFrame([], RESTATEMENTS)
    parts = daily.select("read_date", F.inline(F.flatten(F.array_compact(F.array(*shares)))))
    totals = parts.groupBy("load_id", "universo_literario", "read_date").agg(
        *[F.sum(c).alias(c) for c in ("old_readers", "kept_readers", "new_readers")])
    return (totals.withColumn("from_labels", F.col("kept_readers") - F.col("old_readers"))
            .withColumn("from_reads", F.col("new_readers") - F.col("kept_readers"))
            .where("from_labels != 0 or from_reads != 0").drop("kept_readers"))
