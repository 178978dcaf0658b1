"""The most frequent choice of each voter group, without a winner on a tie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plurality(votes: DataFrame, key: str, choice: str) -> DataFrame:
    """Per ``key``: the ``winner``, its votes ``n_winner`` and all votes ``n_votes``; NULL choices don't count.

    A tie for first place leaves ``winner`` and ``n_winner`` NULL.  Votes are
    counted before they are compared, so a key holds one entry a choice.
    """
    counts = votes.where(F.col(choice).isNotNull()).groupBy(key, choice).agg(F.count("*").alias("n"))
    ranked = F.sort_array(F.collect_list(F.struct("n", F.col(choice).alias("choice"))), asc=False)
    first, second = F.get("ranked", F.lit(0)), F.get("ranked", F.lit(1))
    clear = second.isNull() | (first["n"] > second["n"])
    return (counts.groupBy(key).agg(ranked.alias("ranked"), F.sum("n").alias("n_votes"))
            .select(key, F.when(clear, first["choice"]).alias("winner"), F.when(clear, first["n"]).alias("n_winner"), "n_votes"))
