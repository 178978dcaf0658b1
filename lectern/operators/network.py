"""Standing of names in a weighted network, by the share of an endless random walk."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import cut_lineage

#: Steps of the walk worked out between two writes.
STEPS = 4


def prominence(pairs: DataFrame, follow: float = 0.85, accuracy: float = 1e-7) -> DataFrame:
    """``entity`` and ``prominence`` of every name in ``pairs`` (entity_a, entity_b, n_texts; each pair once).

    With probability ``follow`` a step takes a link of the current name, in
    proportion to ``n_texts``; otherwise it jumps to any name.  Each further
    step brings the shares nearer to their limit by the factor ``follow`` at
    least, so the last change bounds the distance left.  The walk ends once
    that is below ``accuracy`` of the smallest possible share.  No pairs give
    no rows.
    """
    pairs = cut_lineage(pairs.select("entity_a", "entity_b", "n_texts"))
    there = pairs.select(F.col("entity_a").alias("entity"), F.col("entity_b").alias("to"), "n_texts")
    links = there.unionByName(there.select(F.col("to").alias("entity"), F.col("entity").alias("to"), "n_texts"))
    totals = links.groupBy("entity").agg(F.sum("n_texts").alias("total"))
    links = cut_lineage(links.join(totals, "entity").select("entity", "to", (F.col("n_texts") / F.col("total")).alias("part")))
    names = links.select("entity").distinct()
    n = names.count()
    now = names.withColumn("prominence", F.lit(1.0 / max(n, 1)))
    if not n:
        return now

    jump = (1 - follow) / n
    allowed = accuracy * jump * (1 - follow ** STEPS) / follow ** STEPS
    for _ in range(math.ceil(math.log(allowed / 2, follow) / STEPS) + 1):
        after = now
        for _ in range(STEPS):
            moved = links.join(after, "entity").groupBy(F.col("to").alias("entity")).agg(F.sum(F.col("part") * F.col("prominence")).alias("_in"))
            after = moved.select("entity", (jump + follow * F.col("_in")).alias("prominence"))
        after = cut_lineage(after)
        before = now.withColumnRenamed("prominence", "_before")
        change = after.join(before, "entity").agg(F.sum(F.abs(F.col("prominence") - F.col("_before")))).first()[0]
        now = after
        if change <= allowed:
            break
    return now
