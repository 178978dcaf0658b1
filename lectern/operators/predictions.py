"""Classifier runs and human labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.labels import UNIVERSES, decode_label
from lectern.functions.text import strip_text


def resolved_predictions(preds: DataFrame) -> DataFrame:
    """One answer per (id, load_id): the latest ``scored_at``, the smallest class on ties.

    Columns: id, load_id, class_index, universo_literario, scored_at.
    """
    best = F.max(F.struct(F.col("scored_at"), (-F.col("class_index")).alias("neg"))).alias("m")
    g = preds.groupBy("id", "load_id").agg(best)
    ci = (-F.col("m.neg")).alias("class_index")
    return g.select("id", "load_id", ci, decode_label(-F.col("m.neg")).alias("universo_literario"),
                    F.col("m.scored_at").alias("scored_at"))


def usable_labels(text_labels: DataFrame) -> DataFrame:
    """One human label per id: id, label.

    A label is usable after stripping and lower-casing when it names a
    universe.  The latest ``labeled_at`` wins; ids whose latest usable labels
    disagree are dropped.
    """
    lab = text_labels.select("id", F.lower(strip_text("universo_literario")).alias("label"),
                             F.unix_micros("labeled_at").alias("t"))
    lab = lab.where(F.col("label").isin(*UNIVERSES))
    g = lab.groupBy("id").agg(
        F.max(F.struct("t", "label")).alias("hi"),
        F.min(F.struct((-F.col("t")).alias("t"), "label")).alias("lo"))
    return g.where(F.col("hi.label") == F.col("lo.label")).select("id", F.col("hi.label").alias("label"))
