"""The warehouse run: every load, in order, from delivered files to gold tables.

Each step of each load writes its own folder (``.../load_id=k`` for per-load
outputs, ``.../batch=k`` for state tables) and then a progress marker.  A
step is skipped when its marker exists, so a run stopped anywhere resumes at
the first unfinished step, and rerunning a finished load changes nothing.
A step never overwrites a folder it reads: state after load k is a new
batch folder, and the fact's changed dates are merged into a staging folder
before they replace the live partitions.

Layout under ``root``::

    bronze/{texts,reads,entities}/load_id=k      landed snapshots (none for an empty load)
    quarantine/{texts,reads,entities}/load_id=k  rows that failed validation
    silver/{texts,reads,entities}_delta/load_id=k
    silver/{entities_clean,texts_clean,text_id_map}/load_id=k   rows added by load k
    silver/texts_enriched/load_id=k
    silver/texts_stream/batch=k/bucket=b         keyed state (upsert): labels; texts stay in texts_clean
    silver/texts_stream_changes/load_id=k        its change feed
    silver/reads_compared/upto=j/load_id=k       hours that load k changes, with reports known up to load j
    silver/reads_reports/load_id=k               what load k adds to the report of a (file, text, hour)
    silver/reads_missing/load_id=k               known reports that load k no longer delivers
    silver/reads_reports_merged/batch=k          those additions summed up to load k, every few loads
    gold/dim_text/batch=k/bucket=b               type-2 dimension, also without the texts
    gold/fact_reads/read_date=d                  readership fact, by UTC date
    gold/fact_reads_changes/load_id=k            its change feed
    _progress/<step>/load_id=k                   step markers (an empty _SUCCESS file)
    _layout/buckets=n                            number of buckets, kept for good

Keyed state and dimension are split into buckets by a hash of the id.  A
load writes only the buckets it touches; the table after load k is each
bucket's newest folder up to k.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, LongType, StringType, StructField, StructType, TimestampType,
)

from lectern.functions.keys import utc_date
from lectern.functions.text import strip_text
from lectern.operators import classify, dedup, dimension, merge, predictions
from lectern.operators.changes import change_feed, images
from lectern.operators.entities import entity_mentions
from lectern.operators.loads import load_ids
from lectern.operators.readership import REPORT_KEY, by_text, dates_of
from lectern.operators.snapshots import snapshot_delta
from lectern.plans import labels
from lectern.schemas import LINEAGE
from lectern.schemas import SOURCES as TABLES
from lectern.session import CODEC, cut_lineage, folder_size, fresh_dir, is_committed, list_subdirs, open_files, path_exists, touch_success
from lectern.sources import landing
from lectern.sources.files import MALFORMED, read_delivery, source_name
from lectern.sources.tables import read_source

SOURCES = {"texts": "book_texts", "reads": "text_reads", "entities": "entity_names"}
STEPS = ("land", "delta", "reports", "clean", "enrich", "upsert", "dim", "fact", "rotate")
# Steps that only depend on the text side; the readership reports step runs alongside them.
TEXT_STEPS = ("clean", "enrich", "upsert", "dim")


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


S, L, T, B = StringType(), LongType(), TimestampType(), BooleanType()
SCHEMAS = {
    "bronze/texts": _schema(("id", S), ("text", S), ("etl_created_at", T), ("etl_source", S)),
    "bronze/reads": _schema(("datetime", T), ("readers", L), ("text_id", S), ("etl_created_at", T),
                            ("etl_source", S)),
    "bronze/entities": _schema(("name", S), ("etl_created_at", T), ("etl_source", S)),
    "quarantine/texts": _schema(("id", S), ("text", S), ("etl_created_at", T), ("etl_source", S), (MALFORMED, S)),
    "silver/texts_delta": _schema(("id", S), ("text", S)),
    "silver/reads_delta": _schema(("datetime", T), ("readers", L), ("text_id", S)),
    "silver/entities_delta": _schema(("name", S)),
    "silver/entities_clean": _schema(("name", S), ("first_load_id", L), ("etl_created_at", T),
                                     ("etl_source", S)),
    "silver/texts_clean": _schema(("id", S), ("text", S), ("first_load_id", L), ("etl_created_at", T),
                                  ("etl_source", S), ("text_key", S)),
    "silver/text_id_map": _schema(("id", S), ("kept_id", S)),
    "silver/texts_enriched": _schema(("id", S), ("text", S), ("etl_created_at", T), ("etl_source", S),
                                     ("universo_literario", S)),
    "silver/texts_stream": _schema(("id", S), ("universo_literario", S)),
    "silver/texts_stream_changes": _schema(("id", S), ("change_action", S), ("is_update", B),
                                           ("universo_literario", S)),
    "silver/reads_compared": "text_id string, datetime timestamp, readers array<bigint>, in_delta boolean, "
                             "reports array<struct<etl_source: string, change: bigint>>, missing array<struct<etl_source: string, readers: bigint>>",
    "silver/reads_missing": _schema(("etl_source", S), ("text_id", S), ("datetime", T), ("readers", L)),
    "silver/reads_reports": _schema(("etl_source", S), ("text_id", S), ("datetime", T), ("change", L)),
    "silver/reads_reports_merged": _schema(("etl_source", S), ("text_id", S), ("datetime", T), ("change", L)),
    "gold/dim_text": _schema(("sk", L), ("id", S), ("universo_literario", S),
                             ("effective_from", T), ("is_effective", B), ("load_id", L)),
    "gold/fact_reads": _schema(("text_sk", L), ("text_id", S), ("datetime", T), ("readers", L), ("load_id", L)),
    "gold/fact_reads_changes": _schema(("text_id", S), ("datetime", T), ("change_action", S),
                                       ("is_update", B), ("readers", L), ("text_sk", L)),
}
# A task that writes the fact reads so many bytes of staged rows, and keeps the files of so many dates open.
TASK_BYTES, DATES_OPEN = 8 << 20, 400
DELTA_COLUMNS = {"texts": ["id", "text"], "reads": ["datetime", "readers", "text_id"], "entities": ["name"]}


class StopRequested(RuntimeError):
    """Raised by a run asked to stop after a given step (used to exercise restarts)."""


class Warehouse:
    """The warehouse over one root folder, fed by the delivered tables under ``base``.

    Texts get the labels of ``model`` if there is one, else those of the
    delivered ``text_predictions``.  ``buckets`` counts for a new root only:
    choose it so that a bucket's rows suit a few tasks.  Every
    ``merge_every`` loads, the additions to readership reports are summed up.
    """

    def __init__(self, spark: SparkSession, root: str, base: str, sources=tuple(SOURCES), rescore: bool = False,
                 model: PipelineModel | None = None, buckets: int = 16, merge_every: int = 8):
        self.spark = spark
        self._new_buckets = buckets
        self.merge_every = merge_every
        self.model = model
        # With rescore, every stored text takes each classifier run's answer, not only new texts.
        self.rescore = rescore
        self.root = root.rstrip("/")
        self.base = base
        self.sources = tuple(sources)
        # Markers of a run over some sources only are kept apart from full runs.
        self.tag = "" if set(self.sources) == set(SOURCES) else "_" + "_".join(sorted(self.sources))

    # ----- locations and state
    def path(self, table: str, k: int | None = None, kind: str = "load_id") -> str:
        return f"{self.root}/{table}" if k is None else f"{self.root}/{table}/{kind}={k}"

    def _committed(self, table: str, kind: str) -> list[int]:
        out = []
        for name in list_subdirs(self.spark, self.path(table)):
            if name.startswith(f"{kind}=") and is_committed(self.spark, f"{self.path(table)}/{name}"):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def read_load(self, table: str, k: int) -> DataFrame:
        """The committed per-load folder of ``table`` for load k (empty when absent)."""
        p = self.path(table, k)
        if not is_committed(self.spark, p):
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(p)

    def read_loads(self, table: str) -> DataFrame:
        """Every committed per-load folder of ``table``, with ``load_id``."""
        loads = self._committed(table, "load_id")
        schema = StructType(SCHEMAS[table].fields + [StructField("load_id", L)])
        if not loads:
            return self.spark.createDataFrame([], schema)
        paths = [self.path(table, k) for k in loads]
        return (self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*paths))

    def read_upto(self, table: str, k: int) -> DataFrame:
        """An append-only table after load k: its committed per-load folders up to k."""
        loads = [j for j in self._committed(table, "load_id") if j <= k]
        if not loads:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(*[self.path(table, j) for j in loads])

    @cached_property
    def buckets(self) -> int:
        """Number of buckets of the keyed tables, fixed when the first one is written."""
        for name in list_subdirs(self.spark, self.path("_layout")):
            return int(name.split("=", 1)[1])
        touch_success(self.spark, self.path(f"_layout/buckets={self._new_buckets}"))
        return self._new_buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int").alias("bucket")

    def touched(self, rows: DataFrame) -> set[int]:
        """The buckets that the ids of ``rows`` belong to."""
        return {r["bucket"] for r in rows.select(self._bucket()).distinct().collect()}

    def read_state(self, table: str, k: int, only: set[int] | None = None) -> DataFrame:
        """A keyed table after load k: each bucket as the last load up to k left it; just ``only`` if given."""
        newest = {}
        for j in self._committed(table, "batch"):
            if j <= k:
                folder = self.path(table, j, "batch")
                newest |= {name: f"{folder}/{name}" for name in list_subdirs(self.spark, folder) if name.startswith("bucket=")}
        paths = [p for name, p in newest.items() if only is None or int(name.split("=", 1)[1]) in only]
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(*paths)

    def write_state(self, rows: DataFrame, table: str, k: int) -> None:
        """Write whole buckets of a keyed table as load k leaves them; a large one is spread over several tasks."""
        (rows.select(*SCHEMAS[table].names, self._bucket()).hint("rebalance", F.col("bucket"))
         .write.mode("overwrite").partitionBy("bucket").parquet(self.path(table, k, "batch"), compression=CODEC))

    def write(self, df: DataFrame, table: str, k: int, kind: str = "load_id") -> None:
        cols = [f.name for f in SCHEMAS[table].fields]
        df.select(*cols).write.mode("overwrite").parquet(self.path(table, k, kind), compression=CODEC)

    def done(self, step: str, k: int) -> bool:
        return is_committed(self.spark, self.path(f"_progress/{step}{self.tag}", k))

    def mark(self, step: str, k: int) -> None:
        touch_success(self.spark, self.path(f"_progress/{step}{self.tag}", k))

    def each_source(self, work) -> None:
        """Run ``work(source)`` for every source; the sources are independent, so their jobs run together."""
        with ThreadPoolExecutor(max_workers=len(self.sources)) as pool:
            for f in [pool.submit(work, s) for s in self.sources]:
                f.result()

    def raw(self, source: str, k: int, *extra: str) -> DataFrame:
        return read_source(self.spark, self.base, SOURCES[source], *extra).where(F.col("load_id") == k)

    def loads(self) -> list[int]:
        return load_ids(*[read_source(self.spark, self.base, SOURCES[s]) for s in self.sources])

    # ----- steps
    def land(self, k: int) -> None:
        """Validate load k of each source; write its bronze snapshot unless no row is valid.

        Quarantined texts keep the content of files that are no JSON.
        """
        def one(source: str) -> None:
            raw = self.raw(source, k, *([MALFORMED] if source == "texts" else []))
            valid, bad = landing.LANDERS[source](raw)
            ok = F.coalesce(landing.VALID[source](), F.lit(False))
            n_valid, n_bad = raw.agg(F.count_if(ok), F.count_if(~ok)).first()
            if n_valid:
                self.write(valid, f"bronze/{source}", k)
            if n_bad:
                bad.write.mode("overwrite").parquet(self.path(f"quarantine/{source}", k), compression=CODEC)
        self.each_source(one)

    def previous_snapshot(self, source: str, k: int) -> DataFrame:
        """The latest landed snapshot before load k (empty when there is none)."""
        older = [j for j in self._committed(f"bronze/{source}", "load_id") if j < k]
        if not older:
            return self.spark.createDataFrame([], SCHEMAS[f"bronze/{source}"])
        return self.read_load(f"bronze/{source}", older[-1])

    def delta(self, k: int) -> None:
        """Distinct rows of snapshot k absent from the previous snapshot, lineage ignored."""
        def one(source: str) -> None:
            if source == "reads":
                self.write(self.compared_reads(k).withColumn("readers", F.explode("readers")), "silver/reads_delta", k)
                return
            cur = self.read_load(f"bronze/{source}", k)
            prev = self.previous_snapshot(source, k)
            d = self._new_texts(cur, prev) if source == "texts" else snapshot_delta(cur, prev, ignore=LINEAGE)
            self.write(d.select(*DELTA_COLUMNS[source]), f"silver/{source}_delta", k)
        self.each_source(one)

    @staticmethod
    def _new_texts(current: DataFrame, previous: DataFrame) -> DataFrame:
        """As :func:`snapshot_delta`, but texts are told apart by their digests, so that only new ones need to move."""
        key = dedup.text_digest("text").alias("text_key")
        new = current.select("id", key).join(previous.select("id", key), ["id", "text_key"], "left_anti")
        return dedup.texts_among(current.select("id", "text", key), new).groupBy("id", "text_key").agg(F.first("text").alias("text"))

    def clean(self, k: int) -> None:
        """Append load k's new clean entity names, new clean texts and new id mappings.

        These tables only ever gain rows, so each load writes just its own
        additions; the table after load k is the union of loads up to k.
        Names and texts are independent and are cleaned side by side.
        """
        parts = {"entities": self._clean_names, "texts": self._clean_texts}
        with ThreadPoolExecutor(max_workers=2) as pool:
            for f in [pool.submit(fn, k) for src, fn in parts.items() if src in self.sources]:
                f.result()

    def _clean_names(self, k: int) -> None:
        prev_names = self.read_upto("silver/entities_clean", k - 1)
        names_k = self.read_load("bronze/entities", k).withColumn("load_id", F.lit(k).cast("bigint"))
        new_names = dedup.clean_entities(names_k).join(prev_names.select("name"), "name", "left_anti")
        self.write(new_names, "silver/entities_clean", k)

    def _clean_texts(self, k: int) -> None:
        prev_texts = self.read_upto("silver/texts_clean", k - 1)
        rows_k = (self.delivered_texts(k).withColumn("load_id", F.lit(k).cast("bigint"))
                  .withColumn("text_key", dedup.text_digest(strip_text("text"))))
        new_keys = rows_k.select("text_key").join(prev_texts.select("text_key"), "text_key", "left_anti")
        self.write(dedup.clean_texts(dedup.texts_among(rows_k, new_keys), "text_key"), "silver/texts_clean", k)

        texts_k = self.read_upto("silver/texts_clean", k)
        prev_map = self.read_upto("silver/text_id_map", k - 1)
        new_ids = (rows_k.select("id", "text_key").join(prev_map.select("id"), "id", "left_anti")
                   .groupBy("id").agg(F.min("text_key").alias("text_key")))
        new_map = new_ids.join(texts_k.select(F.col("id").alias("kept_id"), "text_key"), "text_key")
        self.write(new_map.select("id", "kept_id"), "silver/text_id_map", k)

    def delivered_texts(self, k: int) -> DataFrame:
        """Load k's texts that have a body, whatever their id looks like; quarantine only guards bronze."""
        return self.raw("texts", k).where(F.col("text").isNotNull())

    def enrich(self, k: int) -> None:
        """The clean texts load k delivered, labelled by the model or by classifier run k."""
        now, before = (self.delivered_texts(j).select("id", dedup.text_digest("text").alias("text_key")) for j in (k, k - 1))
        delta = now.subtract(before)
        id_map = self.read_upto("silver/text_id_map", k)
        kept = delta.select("id").join(id_map, "id").select(F.col("kept_id").alias("id"))
        clean = self.read_upto("silver/texts_clean", k).select("id", "text", "etl_created_at", "etl_source")
        self.write(self.labelled(dedup.texts_among(clean, kept), k), "silver/texts_enriched", k)

    def labelled(self, texts: DataFrame, k: int, how: str = "left") -> DataFrame:
        """``texts`` with the model's labels, or else joined with the answers of classifier run k."""
        if self.model is not None:
            return classify.predict_labels(self.model, texts, keep=texts.columns)
        run = predictions.resolved_predictions(
            read_source(self.spark, self.base, "text_predictions").where(F.col("load_id") == k))
        return texts.join(run.select("id", "universo_literario"), "id", how)

    def with_text(self, rows: DataFrame, k: int) -> DataFrame:
        """``rows`` with text and lineage of their id, which are stored once, by the load that brings them."""
        clean = self.read_upto("silver/texts_clean", k).select("id", "text", "etl_created_at", "etl_source")
        return rows.join(clean, "id")

    def stored_texts(self, k: int) -> DataFrame:
        """The keyed texts after load k with their latest labels."""
        return self.with_text(self.read_state("silver/texts_stream", k), k).select(
            "id", "text", "etl_created_at", "etl_source", "universo_literario")

    def text_versions(self, k: int) -> DataFrame:
        """The type-2 dimension after load k, texts included."""
        return self.with_text(self.read_state("gold/dim_text", k), k).select(*dimension.DIM_COLUMNS)

    def upsert(self, k: int) -> None:
        """Merge enriched load k into the keyed state; the feed is written before the state."""
        source = self.read_load("silver/texts_enriched", k).select("id", "universo_literario")
        merge.require_unique_key(source, ["id"])
        if self.rescore:
            source = self._rescored_source(self.read_state("silver/texts_stream", k - 1), source, k)
        before = self.read_state("silver/texts_stream", k - 1, self.touched(source))
        after = merge.upsert(before, source, ["id"], ["universo_literario"])
        self.write(change_feed(before, after, ["id"], ["universo_literario"]), "silver/texts_stream_changes", k)
        self.write_state(after, "silver/texts_stream", k)

    def _rescored_source(self, prev: DataFrame, enriched: DataFrame, k: int) -> DataFrame:
        """New texts as enriched, plus every stored text that run k scored, with that run's label."""
        new = enriched.join(prev.select("id"), "id", "left_anti")
        relabelled = self.labelled(self.with_text(prev.select("id"), k), k, "inner")
        return new.unionByName(relabelled.select(*new.columns))

    def dim(self, k: int) -> None:
        """Apply load k's after-images to the type-2 dimension (expiry and versions in one write)."""
        after = self.read_load("silver/texts_stream_changes", k).where(F.col("change_action") == "INSERT")
        prev = self.read_state("gold/dim_text", k - 1, self.touched(after))
        last_key = self.read_state("gold/dim_text", k - 1).agg(F.max("sk")).first()[0] or 0
        eff = self.raw("texts", k).agg(F.min("etl_created_at")).first()[0]
        self.write_state(dimension.scd2_apply(prev, after, k, eff, last_key), "gold/dim_text", k)

    def fact(self, k: int) -> None:
        """Upsert load k's changed (text, hour) rows into the fact, rewriting only changed dates."""
        staging = self.path("gold/_staging/fact_reads", k)
        if not is_committed(self.spark, staging):
            self._merged_dates(k).write.mode("overwrite").parquet(staging, compression=CODEC)
        rows = self.spark.read.parquet(staging).where("moved")
        pairs = rows.select("text_id", "datetime", F.struct("readers", "text_sk").alias("_a"),
                            F.when(F.col("had"), F.struct(F.col("old_readers").alias("readers"), F.col("old_sk").alias("text_sk"))).alias("_b"))
        self.write(images(pairs, ["text_id", "datetime"], ["readers", "text_sk"]), "gold/fact_reads_changes", k)
        self._replace_dates(staging)

    def report_additions(self, before: int) -> DataFrame:
        """Additions to readership reports by loads before ``before``; older ones come summed up."""
        merged = [j for j in self._committed("silver/reads_reports_merged", "batch") if j < before]
        later = [j for j in self._committed("silver/reads_reports", "load_id") if j < before and j > max(merged, default=j - 1)]
        paths = [self.path("silver/reads_reports", j) for j in later]
        if merged:
            paths.append(self.path("silver/reads_reports_merged", merged[-1], "batch"))
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS["silver/reads_reports"])
        return self.spark.read.schema(SCHEMAS["silver/reads_reports"]).parquet(*paths)

    def compared_reads(self, k: int) -> DataFrame:
        """The (text_id, datetime) that load k changes, worked out once for the steps that need them.

        ``readers`` are the counts that the previous snapshot lacks for that hour,
        ``in_delta`` tells whether load k - 1 lacks one of its rows, the export's
        index compared too, and ``reports`` are the additions to readership reports,
        and ``missing`` the known reports that load k lacks.
        """
        path = self.path(f"silver/reads_compared/upto={self._reported_upto(k) or 0}", k)
        if not is_committed(self.spark, path):
            self._compare_reads(k).write.mode("overwrite").parquet(path, compression=CODEC)
        return self.spark.read.schema(SCHEMAS["silver/reads_compared"]).parquet(path)

    def _reported_upto(self, k: int) -> int | None:
        """The last load before k whose reports are known."""
        return max((j for j in self._committed("silver/reads_reports", "load_id") if j < k), default=None)

    def missing_reports(self, upto: int) -> DataFrame:
        """The known reports that load ``upto`` lacks; all known ones where a root has not kept them apart."""
        if is_committed(self.spark, self.path("silver/reads_missing", upto)):
            return self.read_load("silver/reads_missing", upto)
        return self.report_additions(upto + 1).groupBy(*REPORT_KEY).agg(F.sum("change").alias("readers"))

    def _compare_reads(self, k: int) -> DataFrame:
        """The last load's own rows tell most known reports, so only those that it lacks are read besides."""
        snapshot = max((j for j in self._committed("bronze/reads", "load_id") if j < k), default=k - 1)
        landed = snapshot in self._committed("bronze/reads", "load_id")
        upto = self._reported_upto(k)
        rows = (read_source(self.spark, self.base, "text_reads")
                .where(F.col("load_id").isin({k, k - 1, snapshot, k if upto is None else upto}) & landing.valid_read())
                .select(*REPORT_KEY, "load_id", "readers", F.col("__index_level_0__").alias("row")))
        now, before = F.max(F.when(F.col("load_id") == k, F.col("readers"))), F.lit(None).cast("bigint")
        if upto is not None:
            rows = rows.unionByName(self.missing_reports(upto), allowMissingColumns=True)
            before = F.coalesce(*[F.max(F.when(last, F.col("readers"))) for last in (F.col("load_id") == upto, F.col("load_id").isNull())])
        reports = by_text(rows).groupBy(*REPORT_KEY).agg(
            F.when(now.isNotNull() & ~now.eqNullSafe(before), now - F.coalesce(before, F.lit(0))).alias("change"),
            F.when(now.isNull(), before).alias("missing"),
            F.collect_set(F.when(F.col("load_id").isNotNull(), F.struct("load_id", "readers", "row"))).alias("rows"))
        hours = reports.groupBy("text_id", "datetime").agg(
            F.flatten(F.collect_list("rows")).alias("rows"),
            F.collect_list(F.when(F.col("change").isNotNull(), F.struct("etl_source", "change"))).alias("reports"),
            F.collect_list(F.when(F.col("missing").isNotNull(), F.struct("etl_source", F.col("missing").alias("readers")))).alias("missing"))

        def of(load: int, *columns: str) -> Column:
            return F.transform(F.filter("rows", lambda r: r["load_id"] == load), lambda r: F.struct(*[r[c].alias(c) for c in columns]))

        new = F.array_except(of(k, "readers"), of(snapshot, "readers")) if landed else F.array_distinct(of(k, "readers"))
        return hours.select("text_id", "datetime", new["readers"].alias("readers"),
                            (F.size(F.array_except(of(k, "readers", "row"), of(k - 1, "readers", "row"))) > 0).alias("in_delta"),
                            "reports", "missing").where("in_delta or size(readers) > 0 or size(reports) > 0 or size(missing) > 0")

    def reports(self, k: int) -> None:
        """Write what load k adds to the report of each (file, text, hour): nothing where it repeats the known value.

        A report's value is the sum of its additions, so a load writes in
        proportion to what it changes, however long the history is.
        """
        if "reads" not in self.sources:
            return
        compared = self.compared_reads(k)
        self.write(compared.select("text_id", "datetime", F.inline("missing")), "silver/reads_missing", k)
        self.write(compared.select("text_id", "datetime", F.inline("reports")), "silver/reads_reports", k)
        self._merge_reports(k)

    def _merge_reports(self, k: int) -> None:
        merged = max((j for j in self._committed("silver/reads_reports_merged", "batch") if j < k), default=None)
        unmerged = [j for j in self._committed("silver/reads_reports", "load_id") if j <= k and (merged is None or j > merged)]
        if len(unmerged) >= self.merge_every:
            total = self.report_additions(k + 1).groupBy(*REPORT_KEY).agg(F.sum("change").alias("change"))
            self.write(total, "silver/reads_reports_merged", k, "batch")

    def text_keys(self, k: int) -> DataFrame:
        """For every delivered text id, the dimension versions of its kept id and the loads each holds for."""
        id_map = self.read_upto("silver/text_id_map", k).select(F.col("id").alias("_delivered"), F.col("kept_id").alias("id"))
        following = F.lead("load_id").over(Window.partitionBy("id").orderBy("load_id"))
        versions = self.read_state("gold/dim_text", k).select(
            "id", F.col("sk").alias("text_sk"), F.col("load_id").alias("_from"), following.alias("_until"))
        return id_map.join(versions, "id").drop("id")

    def with_text_sk(self, rows: DataFrame, k: int, how: str = "left") -> DataFrame:
        """Add the key of the version that was current when a row last changed (its ``load_id``), as known after load k."""
        holds = ((F.col("text_id") == F.col("_delivered")) & (F.col("load_id") >= F.col("_from"))
                 & (F.col("_until").isNull() | (F.col("load_id") < F.col("_until"))))
        return rows.join(self.text_keys(k), holds, how).drop("_delivered", "_from", "_until")

    def newly_keyed(self, k: int) -> DataFrame:
        """Fact rows (text_id, datetime) without a key whose text has arrived since, as a copy of a known one."""
        orphans = self.read_fact().where("text_sk is null").select("text_id", "datetime", "load_id")
        return self.with_text_sk(orphans, k, "inner").select("text_id", "datetime")

    def _merged_dates(self, k: int) -> DataFrame:
        """The fact's rows of every date that load k touches, as they are after it; ``moved`` marks those it concerns.

        No other date's files are read.
        """
        key = ["text_id", "datetime"]
        change = F.aggregate("reports", F.lit(0).cast("bigint"), lambda n, r: n + r["change"])
        reported = self.compared_reads(k).where("in_delta or size(reports) > 0").select(*key, change.alias("change"), "in_delta")
        keyed = cut_lineage(self.newly_keyed(k)).select(*key, F.lit(0).cast("bigint").alias("change"), F.lit(False).alias("in_delta"))
        moved = reported.unionByName(keyed).withColumn("moved", F.lit(True))
        old = self.read_fact().where(F.col("read_date").isin(dates_of(moved))).select(
            *key, F.col("readers").alias("old_readers"), F.col("text_sk").alias("old_sk"), F.col("load_id").alias("old_load"), F.lit(True).alias("had"))
        both = by_text(old.unionByName(moved, allowMissingColumns=True)).groupBy(*key).agg(
            *[F.max(c).alias(c) for c in ("old_readers", "old_sk", "old_load")], F.sum("change").alias("change"),
            *[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("had", "in_delta", "moved")])
        this_load = F.lit(k).cast("bigint")
        dated = both.select(
            *key, "old_readers", "old_sk", "had", "moved", (F.coalesce("old_readers", F.lit(0)) + F.coalesce("change", F.lit(0))).alias("readers"),
            F.when(F.col("in_delta"), this_load).otherwise(F.coalesce("old_load", this_load)).alias("load_id"))
        return self.with_text_sk(dated, k).withColumn("text_sk", F.when(F.col("moved"), F.col("text_sk")).otherwise(F.col("old_sk")))

    def _replace_dates(self, staging: str) -> None:
        """Put the staged dates into the fact.  Rows are written by the tasks that read them, few enough to keep files large."""
        staged = self.spark.read.parquet(staging)
        if staged.take(1):
            rows = staged.select(*SCHEMAS["gold/fact_reads"].names, utc_date("datetime").alias("read_date"))
            with open_files(self.spark, DATES_OPEN):
                (rows.coalesce(1 + folder_size(self.spark, staging) // TASK_BYTES)
                     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                     .partitionBy("read_date").parquet(self.path("gold/fact_reads"), compression=CODEC))

    def latest_texts(self) -> int:
        """The last load whose texts are in the dimension; 0 before the first."""
        return max(self._committed("gold/dim_text", "batch"), default=0)

    def replace_facts(self, rows: DataFrame, batch: int) -> None:
        """Put ``rows`` (text_id, datetime, readers, load_id), all of their dates, into the fact; a replay changes nothing."""
        staging = self.path("gold/_staging/fact_stream", batch, "batch")
        if not is_committed(self.spark, staging):
            self.with_text_sk(rows, self.latest_texts()).write.mode("overwrite").parquet(staging, compression=CODEC)
        self._replace_dates(staging)

    def read_fact(self) -> DataFrame:
        p = self.path("gold/fact_reads")
        schema = StructType(SCHEMAS["gold/fact_reads"].fields + [StructField("read_date", DateType())])
        if not path_exists(self.spark, p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", p).parquet(p)

    def rotate(self, k: int) -> None:
        """Snapshot k becomes the previous snapshot: recorded by this step's marker."""

    # ----- driving
    def run(self, loads: list[int] | None = None, until: str = "rotate",
            stop_after: tuple[str, int] | None = None) -> None:
        """Run every unfinished step of every load in order, up to step ``until``."""
        steps = STEPS[: STEPS.index(until) + 1]
        with ThreadPoolExecutor(max_workers=1) as side:
            for k in loads if loads is not None else self.loads():
                pending = None
                for step in steps:
                    if self.done(step, k):
                        continue
                    if step == "reports" and any(t in steps for t in TEXT_STEPS):
                        pending = side.submit(self.reports, k)
                        continue
                    if pending is not None and step not in TEXT_STEPS:
                        pending.result()
                        self.mark("reports", k)
                        pending = None
                    getattr(self, step)(k)
                    self.mark(step, k)
                    if stop_after == (step, k):
                        if pending is not None:
                            pending.result()
                            self.mark("reports", k)
                        raise StopRequested(f"stopped after {step} of load {k}")
                if pending is not None:
                    pending.result()
                    self.mark("reports", k)

    # ----- reports
    def delta_sizes(self) -> DataFrame:
        parts = []
        for source in SOURCES:
            d = self.read_loads(f"silver/{source}_delta").groupBy("load_id").agg(F.count(F.lit(1)).alias("delta_rows"))
            parts.append(d.withColumn("source", F.lit(source)))
        out = parts[0].unionByName(parts[1]).unionByName(parts[2])
        return out.select("load_id", "source", "delta_rows")

    def final_tables(self) -> dict[tuple[str, str], DataFrame]:
        last = max(self._committed(f"_progress/rotate{self.tag}", "load_id") or [0])
        fact = self.read_fact().drop("read_date")
        return {
            ("bronze", "texts_current_load"): self.read_load("bronze/texts", last),
            ("bronze", "reads_current_load"): self.read_load("bronze/reads", last),
            ("bronze", "entities_current_load"): self.read_load("bronze/entities", last),
            ("silver", "entities_clean"): self.read_upto("silver/entities_clean", last),
            ("silver", "texts_clean"): self.read_upto("silver/texts_clean", last),
            ("silver", "texts_enriched"): self.read_load("silver/texts_enriched", last),
            ("silver", "texts_stream"): self.read_state("silver/texts_stream", last),
            ("gold", "dim_text"): self.read_state("gold/dim_text", last),
            ("gold", "fact_reads"): fact,
        }


def run_warehouse(spark: SparkSession, base: str, root: str | None = None, until: str = "rotate",
                  sources=tuple(SOURCES), model: PipelineModel | None = None) -> Warehouse:
    """Run (or resume) the warehouse over ``sources`` up to step ``until`` of every load."""
    wh = Warehouse(spark, root or fresh_dir(spark, "warehouse"), base, sources=sources, model=model)
    wh.run(until=until)
    return wh


def store_delivery(spark: SparkSession, base: str, load_id: int, delivered: dict[str, DataFrame]) -> None:
    """Store one load of raw files, as ``read_delivery`` gives it, as delivered tables under ``base``.

    Each load has its own folder in each table; one that is already stored stays as it is.
    """
    for name in [*SOURCES.values(), "text_predictions"]:
        table = f"{base.rstrip('/')}/{name}.parquet"
        if name == "text_predictions" and path_exists(spark, table):
            continue
        folder = f"{table}/load_id={load_id}"
        if not is_committed(spark, folder):
            rows = delivered.get(name, spark.createDataFrame([], TABLES[name]))
            rows.drop("load_id").write.mode("overwrite").parquet(folder, compression=CODEC)


def run_from_files(spark: SparkSession, base: str, root: str, load_id: int, loaded_at: datetime, *, texts: str | None = None,
                   reads: str | None = None, entities: str | None = None, model: PipelineModel | None = None) -> Warehouse:
    """Store one load of raw files as delivered tables under ``base``, then run every unfinished load.

    The files are those that :func:`lectern.sources.files.read_delivery`
    reads.  Texts are labelled by ``model``, a trained classifier;
    without it and without ``text_predictions`` they have no label.
    """
    store_delivery(spark, base, load_id, read_delivery(spark, load_id, loaded_at, texts=texts, reads=reads, entities=entities))
    return run_warehouse(spark, base, root, model=model)


@dataclass(frozen=True)
class Delivery:
    """One load's folder of raw files: ``texts/*.json``, ``trends`` (Parquet) and ``entities`` (text), each optional."""

    load_id: int
    loaded_at: datetime
    folder: str

    def read(self, spark: SparkSession, known_as: str) -> dict[str, DataFrame]:
        there = {source: f"{self.folder}/{name}" for source, name in (("texts", "texts"), ("reads", "trends"), ("entities", "entities"))}
        return read_delivery(spark, self.load_id, self.loaded_at, source=source_name(self.folder, known_as),
                             **{source: path for source, path in there.items() if path_exists(spark, path)})


def store_deliveries(spark: SparkSession, root: str, deliveries: list[Delivery], known_as: str) -> str:
    """Store every delivery's files as tables, under the names they have below ``known_as``; returns their folder."""
    for d in deliveries:
        if not is_committed(spark, f"{root}/delivered/_stored/load_id={d.load_id}"):
            store_delivery(spark, f"{root}/delivered", d.load_id, d.read(spark, known_as))
            touch_success(spark, f"{root}/delivered/_stored/load_id={d.load_id}")
    return f"{root}/delivered"


def universe_model(spark: SparkSession, root: str, base: str, text_labels: DataFrame) -> PipelineModel | None:
    """The classifier kept under ``root``, trained first if there is none; None as long as no text has a label.

    It stays as it is for later loads, so that stored texts keep their labels.
    """
    path = f"{root}/model"
    if not is_committed(spark, path):
        learned = text_labels.where(~labels.is_held_out())
        texts = dedup.texts_among(read_source(spark, base, "book_texts"), learned.select("id"))
        examples = cut_lineage(labels.labeled_texts(texts, learned))  # training reads them several times
        if examples.isEmpty():
            return None
        classify.train_classifier(examples).write().overwrite().save(path)
        touch_success(spark, path)
    return PipelineModel.load(path)


def run_deliveries(spark: SparkSession, root: str, deliveries: list[Delivery], text_labels: DataFrame, known_as: str,
                   stop_after: tuple[str, int] | None = None) -> Warehouse:
    """Run the warehouse from folders of raw files to gold, load by load, labelling texts with a model of its own.

    Files that can't be read go to quarantine.  A run that was stopped goes on
    at its first unfinished step; loads that are done stay as they are.
    """
    base = store_deliveries(spark, root, deliveries, known_as)
    wh = Warehouse(spark, f"{root}/warehouse", base, model=universe_model(spark, root, base, text_labels))
    wh.run(stop_after=stop_after)
    return wh


def text_overview(wh: Warehouse) -> DataFrame:
    """Each clean text's universe, number of entities and readers, from the warehouse's tables after its last load."""
    last = max(wh.loads())
    clean = wh.read_upto("silver/texts_clean", last).select("id", "text")
    mentioned = entity_mentions(clean, wh.read_upto("silver/entities_clean", last)).groupBy("id").agg(F.count("*").alias("n_entities"))
    per_id = wh.read_fact().groupBy(F.col("text_id").alias("id")).agg(F.sum("readers").alias("readers"))
    read = per_id.join(wh.read_upto("silver/text_id_map", last), "id").groupBy(F.col("kept_id").alias("id")).agg(F.sum("readers").alias("readers"))
    return (clean.select("id").join(wh.read_state("silver/texts_stream", last), "id", "left").join(mentioned, "id", "left").join(read, "id", "left")
            .select("id", "universo_literario", F.coalesce("n_entities", F.lit(0)).cast("bigint").alias("n_entities"),
                    F.coalesce("readers", F.lit(0)).cast("bigint").alias("readers")))


def unreadable_text_files(spark: SparkSession, root: str, deliveries: list[Delivery], known_as: str) -> DataFrame:
    """Land the text files of every delivery; those that are no JSON come back whole: load_id, etl_source, body.

    The readable ones are in the bronze texts; a NULL text goes to quarantine, but isn't unreadable.
    """
    wh = Warehouse(spark, f"{root}/warehouse", store_deliveries(spark, root, deliveries, known_as), sources=("texts",))
    wh.run(until="land")
    return wh.read_loads("quarantine/texts").where(F.col(MALFORMED).isNotNull()).select("load_id", "etl_source", F.col(MALFORMED).alias("body"))


def incremental_load_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land every load, write its snapshot deltas and rotate; delta sizes per load and source."""
    wh = Warehouse(spark, root or fresh_dir(spark, "incremental"), base)
    for k in wh.loads():
        for step in ("land", "delta", "rotate"):
            if not wh.done(step, k):
                getattr(wh, step)(k)
                wh.mark(step, k)
    grid = spark.createDataFrame([(k, s) for k in wh.loads() for s in SOURCES], "load_id bigint, source string")
    out = grid.join(wh.delta_sizes(), ["load_id", "source"], "left")
    return out.select("load_id", "source", F.coalesce("delta_rows", F.lit(0)).cast("bigint").alias("delta_rows"))


def warehouse_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Run the whole warehouse for every load; each layer table's final row count."""
    wh = run_warehouse(spark, base, root)
    rows = [(layer, name, df.count()) for (layer, name), df in wh.final_tables().items()]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def texts_upsert_run(spark: SparkSession, base: str) -> DataFrame:
    """The keyed silver state after the last load, built load by load."""
    wh = run_warehouse(spark, base, until="upsert", sources=("texts",))
    return wh.stored_texts(max(wh.loads()))


def texts_change_feed_run(spark: SparkSession, base: str) -> DataFrame:
    wh = run_warehouse(spark, base, until="upsert", sources=("texts",))
    return wh.read_loads("silver/texts_stream_changes").select(
        "load_id", "id", "change_action", "is_update", "universo_literario")


def enrich_texts_run(spark: SparkSession, base: str) -> DataFrame:
    wh = run_warehouse(spark, base, until="enrich", sources=("texts",))
    return wh.read_loads("silver/texts_enriched").select(
        "load_id", "id", "text", "etl_created_at", "etl_source", "universo_literario")


def dim_text_scd2_run(spark: SparkSession, base: str) -> DataFrame:
    wh = run_warehouse(spark, base, until="dim", sources=("texts",))
    return wh.text_versions(max(wh.loads()))


def dim_text_rescored_run(spark: SparkSession, base: str) -> DataFrame:
    """The type-2 dimension when every stored text takes each run's label, built load by load."""
    wh = Warehouse(spark, fresh_dir(spark, "warehouse-rescored"), base, sources=("texts",), rescore=True)
    wh.run(until="dim")
    return wh.text_versions(max(wh.loads()))


def fact_reads_run(spark: SparkSession, base: str) -> DataFrame:
    wh = run_warehouse(spark, base, until="fact", sources=("texts", "reads"))
    return wh.read_fact().select("text_sk", "text_id", "datetime", "readers")


def fact_reads_change_feed_run(spark: SparkSession, base: str) -> DataFrame:
    wh = run_warehouse(spark, base, until="fact", sources=("texts", "reads"))
    return wh.read_loads("gold/fact_reads_changes").select(
        "load_id", "text_id", "datetime", "change_action", "is_update", "readers", "text_sk")


def entity_mentions_run(spark: SparkSession, base: str) -> DataFrame:
    """Mentions between the accumulated clean texts and clean names after the last load."""
    wh = run_warehouse(spark, base, until="clean", sources=("texts", "entities"))
    last = max(wh.loads())
    return entity_mentions(wh.read_upto("silver/texts_clean", last), wh.read_upto("silver/entities_clean", last))
