"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id in ``links`` (``a``, ``b``): rows of ``id``, ``root``.

    Every pass takes the least label among an id's neighbours, then that
    label's own, so the steps grow with the logarithm of a chain's length.
    Links with a NULL and links to itself add nothing.
    """
    ends = links.where("a is not null and b is not null")
    both = cut_lineage(ends.select("a", "b").unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("root"), F.lit(True).alias("moved")))
    while not labels.where("moved").isEmpty():
        known = labels.select("id", "root")
        heard = (both.join(known.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("heard")))
        least = known.join(heard, "id").select("id", F.col("root").alias("was"), F.least("root", "heard").alias("now"))
        onward = known.select(F.col("id").alias("now"), F.col("root").alias("onward"))
        root = F.least("now", F.coalesce("onward", "now"))
        labels = cut_lineage(least.join(onward, "now", "left").select("id", root.alias("root"), (root != F.col("was")).alias("moved")))
    return labels.select("id", "root")
