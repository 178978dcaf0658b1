"""Type-2 text dimension: versions with a current flag and stable surrogate keys.

Surrogate keys number versions by (load_id, id).  A global ``row_number``
would pull every row into one task, so versions are sorted into ranges of
like size, whatever the ids look like; the sizes of earlier ranges (one row
a range) are added to a ``row_number`` within each.  The result equals
``row_number() OVER (ORDER BY load_id, id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import cut_lineage

DIM_COLUMNS = ["sk", "id", "text", "universo_literario", "effective_from", "is_effective"]


def assign_surrogate_keys(rows: DataFrame, start: int = 0, order_load: str = "load_id",
                          order_id: str = "id") -> DataFrame:
    """Add ``sk`` = start + rank of (order_load, order_id); pairs must be unique.

    The ranges are written before they are counted: a second run of the same
    plan may draw their bounds elsewhere.
    """
    ranged = cut_lineage(rows.repartitionByRange(order_load, order_id).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    within = Window.partitionBy("_range").orderBy(order_load, order_id)
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn("sk", (F.lit(start) + F.col("_off") + F.row_number().over(within)).cast("bigint"))
            .drop("_range", "_off"))


def empty_dimension(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "sk bigint, id string, text string, universo_literario string, "
            "effective_from timestamp, is_effective boolean, load_id bigint")


def scd2_apply(dim: DataFrame, after_images: DataFrame, load_id: int, effective_from,
               last_key: int | None = None) -> DataFrame:
    """Apply one load's after-images (id, text, universo_literario; one per id) to ``dim``.

    An id with no current version gets its first one.  An id whose label
    differs from its current version's (NULL compared as a value) gets a new
    current version and the old one expires.  An unchanged label adds
    nothing, nor does a change from a load that is no newer than the current
    version's, so any load can be replayed at any time.  Expiry and new versions are
    one DataFrame, written as one change.  A ``dim`` without ``text`` stays without it.
    New keys follow ``last_key``, by default the largest in ``dim``; give it
    where ``dim`` is only the part of the dimension that holds the ids.
    """
    content = [c for c in ("text", "universo_literario") if c in dim.columns]
    current = dim.where("is_effective").select("id", F.col("universo_literario").alias("_cur"),
                                               F.col("load_id").alias("_since"), F.lit(True).alias("_has"))
    cand = after_images.select("id", *content).join(current, "id", "left")
    newer = ~F.col("universo_literario").eqNullSafe(F.col("_cur")) & (F.col("_since") < load_id)
    changed = cand.where(F.col("_has").isNull() | newer)
    start = last_key if last_key is not None else dim.agg(F.max("sk")).first()[0] or 0
    new_versions = assign_surrogate_keys(
        changed.select("id", *content, F.lit(load_id).cast("bigint").alias("load_id")),
        start=start,
    ).select("sk", "id", *content,
             F.lit(effective_from).cast("timestamp").alias("effective_from"),
             F.lit(True).alias("is_effective"), "load_id")
    expire = changed.where(F.col("_has")).select("id", F.lit(True).alias("_exp"))
    kept = (dim.join(expire, "id", "left")
               .withColumn("is_effective", F.col("is_effective") & F.col("_exp").isNull())
               .drop("_exp"))
    return kept.select(*dim.columns).unionByName(new_versions)


def versions_from_changes(after_images: DataFrame, effective: DataFrame) -> DataFrame:
    """The whole dimension from all loads' after-images at once.

    ``after_images``: load_id, id, text, universo_literario (already only
    real changes, as a change feed gives them).  ``effective``: load_id,
    effective_from.  The newest version of each id is the current one.
    """
    v = assign_surrogate_keys(after_images.select("load_id", "id", "text", "universo_literario"))
    newest = Window.partitionBy("id").orderBy(F.col("load_id").desc())
    return (v.join(effective, "load_id")
             .withColumn("is_effective", F.row_number().over(newest) == 1)
             .select(*DIM_COLUMNS, "load_id"))


def as_of_loads(dim: DataFrame, load_ids: list[int]) -> DataFrame:
    """For each load k in ``load_ids`` and id with a version of load <= k, its newest such version.

    ``dim`` needs load_id; output: load_id, id, sk, universo_literario.
    A version holds from its own load up to the load before the id's next
    version; the loads it covers are generated in place, without a join.
    """
    nxt = Window.partitionBy("id").orderBy("load_id")
    v = dim.select("id", "sk", "universo_literario", F.col("load_id").alias("_from"),
                   F.lead("load_id").over(nxt).alias("_to"))
    loads = F.array(*[F.lit(int(k)).cast("bigint") for k in sorted(load_ids)])
    covered = F.filter(loads, lambda k: (k >= F.col("_from")) & (F.col("_to").isNull() | (k < F.col("_to"))))
    return v.select(F.explode(covered).alias("load_id"), "id", "sk", "universo_literario")
