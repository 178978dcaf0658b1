"""Link edited texts to the versions they replaced, by the phrases both have.

An edit gives a text a new id, so in a load it looks like one text removed and
another added.  Texts are compared by their distinct runs of ``WORDS`` tokens.
Only pairs that share one of their rarest phrases are compared in full: of two
sets that are half alike, more than half of each is common to both or else
missing, so the rarer half (and one more) of each has a phrase in common.
Phrases that most texts have therefore bring no pairs together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.text import word_tokens
from lectern.operators.snapshots import deltas_by_load, removed_by_load
from lectern.session import cut_lineage

WORDS = 5


def with_phrases(texts: DataFrame) -> DataFrame:
    """Add ``phrases``, every run of ``WORDS`` tokens of ``text``; none in NULL or shorter texts.

    The tokens get a column first: as part of the expression they would be found anew for each run.
    """
    n = F.size("tokens")
    runs = F.transform(F.sequence(F.lit(0), n - WORDS), lambda i: F.array_join(F.slice("tokens", i + 1, WORDS), " "))
    return (texts.withColumn("tokens", word_tokens("text"))
            .withColumn("phrases", F.when(n >= WORDS, runs).otherwise(F.array().cast("array<string>"))).drop("tokens"))


def _phrase_sets(book_texts: DataFrame) -> DataFrame:
    """The phrases of the ids that each load adds, and of those it removes as the load before had them."""
    added = deltas_by_load(book_texts, ["id"]).select("load_id", "id", F.lit(True).alias("added"), F.col("load_id").alias("held_in"))
    removed = removed_by_load(book_texts, ["id"]).select("load_id", "id", F.lit(False).alias("added"), (F.col("load_id") - 1).alias("held_in"))
    texts = book_texts.select("id", "text", F.col("load_id").alias("held_in")).where("text is not null")
    found = with_phrases(added.unionByName(removed).where("load_id > 1").join(texts, ["id", "held_in"]))
    return (found.groupBy("load_id", "added", "id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("phrases")))).alias("phrases"))
            .where(F.size("phrases") > 0).withColumn("content", F.sha2(F.array_join("phrases", "\n"), 256)))


def text_revisions(book_texts: DataFrame) -> DataFrame:
    """For each load, its added ids with the most similar removed id: load_id, id, old_id, similarity.

    Similarity is the share of phrases that both have, at least one half; of
    equally similar ids the smallest wins.  Ids with the same phrases are
    compared once, however many they are.
    """
    sets = cut_lineage(_phrase_sets(book_texts))
    distinct = cut_lineage(sets.groupBy("load_id", "added", "content").agg(F.min("id").alias("id"), F.any_value("phrases").alias("phrases")))
    each = distinct.select("load_id", "added", "content", F.size("phrases").alias("n"), F.explode("phrases").alias("phrase"))
    held = each.groupBy("load_id", "phrase").agg(F.count("*").alias("held"), F.count_if("added").alias("new"))
    shared = each.join(held.where("new between 1 and held - 1"), ["load_id", "phrase"])
    # Phrases of one side only are the rarest of all for this purpose, so they count for the rarer half without being kept.
    own = Window.partitionBy("load_id", "added", "content")
    turn = F.row_number().over(own.orderBy("held", "phrase")) + F.col("n") - F.count("*").over(own)
    rare = shared.withColumn("turn", turn).where(F.col("turn") <= F.floor(F.col("n") / 2) + 1)
    side = lambda added, name: rare.where(F.col("added") == added).select("load_id", "phrase", F.col("content").alias(name), F.col("n").alias(f"n_{name}"))
    pairs = (side(True, "new").join(side(False, "old"), ["load_id", "phrase"])
             .where("2 * n_new >= n_old and 2 * n_old >= n_new").select("load_id", "new", "old").distinct())
    whole = lambda added, name: distinct.where(F.col("added") == added).select(
        "load_id", F.col("content").alias(name), F.col("id").alias(f"{name}_id"), F.col("phrases").alias(f"{name}_phrases"))
    common = F.size(F.array_intersect("new_phrases", "old_phrases"))
    alike = (pairs.join(whole(True, "new"), ["load_id", "new"]).join(whole(False, "old"), ["load_id", "old"])
             .select("load_id", "new", "old_id", common.alias("common"), (F.size("new_phrases") + F.size("old_phrases") - common).alias("either"))
             .where("2 * common >= either"))
    best = (alike.groupBy("load_id", F.col("new").alias("content"))
            .agg(F.min(F.struct((-F.col("common") / F.col("either")).alias("least"), "old_id")).alias("best")))
    return (sets.where("added").join(best, ["load_id", "content"])
            .select("load_id", "id", "best.old_id", (-F.col("best.least")).alias("similarity")))
