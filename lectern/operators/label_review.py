"""Human labels that the words of a text speak against."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.labels import UNIVERSES
from lectern.functions.text import word_tokens
from lectern.operators.classify import SMOOTHING
from lectern.operators.dedup import text_digest
from lectern.session import cut_lineage


def suspect_labels(labelled: DataFrame) -> DataFrame:
    """Ids whose label is probably wrong: id, universo_literario (the label) and ``suggested``.

    ``labelled`` holds id, text and label, one of the universes.  Each text is
    judged by a Naive Bayes model over word presence that all *other* texts
    teach: its own labels, those of its copies included, are taken out of the
    counts.  So no model is trained per text, and a wrong label can't defend
    itself.  A universe that no other text has is never suggested; texts
    without a word have no row.
    """
    digest = text_digest("text").alias("key")
    votes = [F.count_if(F.col("label") == u).alias(u) for u in UNIVERSES]
    texts = cut_lineage(labelled.groupBy(digest).agg(F.first("text").alias("text"), *votes)
                        .select("key", F.array_distinct(word_tokens("text")).alias("words"), *UNIVERSES))
    each = texts.select("key", F.explode("words").alias("word"), F.size("words").alias("n_words"), *UNIVERSES)
    words = cut_lineage(each.groupBy("word").agg(*[F.sum(u).alias(f"with_{u}") for u in UNIVERSES]))
    n_known = words.count()
    sums = texts.agg(*[F.coalesce(F.sum(u), F.lit(0)).alias(f"texts_{u}") for u in UNIVERSES],
                     *[F.coalesce(F.sum(F.col(u) * F.size("words")), F.lit(0)).alias(f"words_{u}") for u in UNIVERSES]).first()

    def evidence(u: str) -> Column:
        others = F.lit(sums[f"words_{u}"]) - F.col(u) * F.col("n_words")
        return F.log((F.col(f"with_{u}") - F.col(u) + SMOOTHING) / (others + SMOOTHING * n_known))

    def candidate(place: int, u: str) -> Column:
        others = F.lit(sums[f"texts_{u}"]) - F.col(u)
        return F.when(others > 0, F.struct((F.col(f"for_{u}") + F.log(others)).alias("score"), F.lit(-place).alias("place"),
                                           F.lit(u).alias("universe")))

    judged = each.join(words, "word").groupBy("key", *UNIVERSES).agg(*[F.sum(evidence(u)).alias(f"for_{u}") for u in UNIVERSES])
    best = judged.select("key", F.array_max(F.array(*[candidate(i, u) for i, u in enumerate(UNIVERSES)]))["universe"].alias("suggested"))
    return (labelled.select("id", F.col("label").alias("universo_literario"), digest).join(best, "key")
            .where(F.col("suggested") != F.col("universo_literario")).select("id", "universo_literario", "suggested"))
