"""Cleaning and deduplication of texts and entity names.

Texts are grouped by their exact stripped value; a hot group (many copies of
one text) is reduced map-side by the partial ``min`` before any shuffle.
The id map joins on a SHA-256 digest of the stripped text, so the long text
itself crosses the network only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import normalize_name, strip_text
from lectern.session import cut_lineage


def stripped_texts(book_texts: DataFrame) -> DataFrame:
    """Rows with a non-NULL text, with ``text`` replaced by its stripped form."""
    return book_texts.where(F.col("text").isNotNull()).withColumn("text", strip_text("text"))


def clean_texts(book_texts: DataFrame, *digest: str) -> DataFrame:
    """One row per distinct stripped text over all loads.

    The survivor is the smallest id of the earliest load holding the text;
    lineage is that id's row with the smallest ``etl_source`` in that load.
    Columns: id, text, first_load_id, etl_created_at, etl_source.  Rows that
    have the digest of their stripped text, in the column ``digest``, are
    grouped by it, and it is kept.
    """
    first = F.min(F.struct("load_id", "id", "etl_source", "etl_created_at")).alias("m")
    text = [F.first("text").alias("text")] if digest else []
    g = stripped_texts(book_texts).groupBy(*(digest or ["text"])).agg(first, *text)
    return g.select(
        F.col("m.id").alias("id"), "text",
        F.col("m.load_id").alias("first_load_id"),
        F.col("m.etl_created_at").alias("etl_created_at"),
        F.col("m.etl_source").alias("etl_source"), *digest,
    )


def texts_among(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``texts`` whose values in the columns of ``keys`` are among these.

    The keys are stored first, so their size is known: a few of them are sent
    to every task, and the long texts stay where they are.
    """
    return texts.join(cut_lineage(keys), keys.columns, "left_semi")


def text_digest(c) -> F.Column:
    return F.sha2(F.col(c) if isinstance(c, str) else c, 256)


def text_id_map(book_texts: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Every id with a non-NULL text mapped to the surviving id of its text group.

    Columns: id, kept_id.  A survivor maps to itself.
    """
    clean = clean if clean is not None else clean_texts(book_texts)
    ids = (book_texts.where(F.col("text").isNotNull())
           .select("id", text_digest(strip_text("text")).alias("_k"))
           .groupBy("id").agg(F.min("_k").alias("_k")))
    kept = clean.select(F.col("id").alias("kept_id"), text_digest("text").alias("_k"))
    return ids.join(kept, "_k").select("id", "kept_id")


def duplicate_groups(id_map: DataFrame) -> DataFrame:
    """Groups of two or more ids sharing one stripped text: kept_id, n_ids, sorted ids."""
    g = id_map.groupBy("kept_id").agg(
        F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
    return g.where(F.col("n_ids") >= 2)


def clean_entities(entity_names: DataFrame) -> DataFrame:
    """One row per normalised, non-blank entity name, with the lineage of its first load.

    Columns: name, first_load_id, etl_created_at, etl_source.
    """
    n = entity_names.select(
        normalize_name("name").alias("name"), "load_id", "etl_created_at", "etl_source")
    g = n.where(F.col("name") != "").groupBy("name").agg(
        F.min(F.struct("load_id", "etl_created_at", "etl_source")).alias("m"))
    return g.select(
        "name",
        F.col("m.load_id").alias("first_load_id"),
        F.col("m.etl_created_at").alias("etl_created_at"),
        F.col("m.etl_source").alias("etl_source"),
    )
