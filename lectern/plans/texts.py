"""Text deliveries: cleaning, deduplication, snapshot deltas and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.keys import row_fingerprint
from lectern.functions.text import strip_text
from lectern.operators import dedup, revisions
from lectern.operators.snapshots import deltas_by_load, removed_by_load
from lectern.sources.tables import read_source


def _texts(spark: SparkSession, base: str) -> DataFrame:
    return read_source(spark, base, "book_texts")


def strip_text_query(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered text with outer whitespace removed, inner whitespace kept."""
    bt = _texts(spark, base)
    return bt.select("load_id", "etl_source", "id", strip_text("text").alias("text_stripped"))


def clean_texts(spark: SparkSession, base: str) -> DataFrame:
    """The accumulated silver texts: one row per distinct stripped text, earliest stored id kept."""
    return dedup.clean_texts(_texts(spark, base))


def text_id_map(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered text id mapped to the id that survived deduplication."""
    return dedup.text_id_map(_texts(spark, base))


def duplicate_text_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of distinct ids whose texts are equal after stripping."""
    return dedup.duplicate_groups(dedup.text_id_map(_texts(spark, base)))


def row_fingerprint_query(spark: SparkSession, base: str) -> DataFrame:
    """A 32-hex-digit comparison key per distinct (id, text), NULL kept apart from ''."""
    rows = _texts(spark, base).select("id", "text").distinct()
    return rows.select("id", "text", row_fingerprint("id", "text").alias("fingerprint"))


def text_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per load: rows, distinct ids, NULL / blank / padded texts, id mismatches, repeats, duplicates."""
    bt = _texts(spark, base)
    s = strip_text("text")
    per_id = bt.groupBy("load_id", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("text").isNull().cast("int")).alias("null_text"),
        F.sum((s == "").cast("int")).alias("blank_text"),
        F.sum((s != F.col("text")).cast("int")).alias("outer_whitespace"),
        F.sum((F.sha1(F.col("text")) != F.col("id")).cast("int")).alias("id_mismatch"),
    )
    per_load = per_id.groupBy("load_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("null_text").alias("null_text"), F.sum("blank_text").alias("blank_text"),
        F.sum("outer_whitespace").alias("outer_whitespace"), F.sum("id_mismatch").alias("id_mismatch"),
        F.sum((F.col("n") > 1).cast("int")).alias("repeated_ids"),
    )
    groups = (bt.where(F.col("text").isNotNull()).select("load_id", "id", dedup.text_digest(s).alias("_k"),
                                                         (s == "").alias("_blank"))
                .where(~F.col("_blank"))
                .groupBy("load_id", "_k").agg(F.countDistinct("id").alias("_ids"))
                .where(F.col("_ids") >= 2).groupBy("load_id").agg(F.count(F.lit(1)).alias("duplicate_groups")))
    out = per_load.join(groups, "load_id", "left")
    cols = ["rows", "distinct_ids", "null_text", "blank_text", "outer_whitespace", "id_mismatch",
            "repeated_ids", "duplicate_groups"]
    return out.select("load_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def merge_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Text ids delivered more than once in a load, which a keyed merge must not accept."""
    bt = _texts(spark, base)
    g = bt.groupBy("load_id", "id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(dedup.text_digest("text")).alias("n_texts"))
    return g.where(F.col("n_rows") > 1).select("load_id", "id", "n_rows", F.col("n_texts").cast("bigint"))


def snapshot_delta_texts(spark: SparkSession, base: str) -> DataFrame:
    """Per load, distinct (id, text) rows new or changed since the previous load, lineage ignored."""
    return deltas_by_load(_texts(spark, base), ["id", "text"])


def snapshot_delta_literal(spark: SparkSession, base: str) -> DataFrame:
    """Per load, the set difference comparing lineage too: every distinct row of a later load."""
    return deltas_by_load(_texts(spark, base), ["id", "text", "etl_created_at", "etl_source"])


def snapshot_removed_texts(spark: SparkSession, base: str) -> DataFrame:
    """Per load, ids of the previous load that this load no longer delivers."""
    return removed_by_load(_texts(spark, base), ["id"])


def text_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Per load, the edited texts with the id of the version each replaced and how alike the two are."""
    return revisions.text_revisions(_texts(spark, base))
