"""Snapshot deltas: what a load adds or changes relative to the load before.

Two forms:

* :func:`snapshot_delta` compares one current snapshot with one previous
  snapshot, as the incremental runner does after landing each load;
* :func:`deltas_by_load` computes every load's delta in one pass over a
  multi-load table: each distinct row is grouped once (with map-side
  partial aggregation) together with the set of loads holding it, and is
  emitted for each load whose predecessor lacks it.  One shuffle, no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.schemas import LINEAGE


def snapshot_delta(current: DataFrame, previous: DataFrame, ignore: Sequence[str] = LINEAGE) -> DataFrame:
    """Distinct rows of ``current`` absent from ``previous``, comparing all but ``ignore``.

    ``subtract`` is SQL ``EXCEPT DISTINCT``: NULLs compare equal and the
    result is distinct.  ``ignore=()`` compares lineage too, which makes
    every row of a later load new.
    """
    cols = [c for c in current.columns if c not in set(ignore)]
    return current.select(*cols).subtract(previous.select(*cols))


def deltas_by_load(df: DataFrame, columns: Sequence[str], load_col: str = "load_id") -> DataFrame:
    """For every load k, the distinct ``columns`` tuples in k that load k-1 lacks.

    Load 1 (or any load with no predecessor) reports all its distinct rows.
    Output columns: ``load_col`` then ``columns``.
    """
    cols = list(columns)
    grouped = df.groupBy(*cols).agg(F.collect_set(load_col).alias("_loads"))
    new_in = F.filter("_loads", lambda k: ~F.array_contains(F.col("_loads"), k - 1))
    return grouped.select(F.explode(new_in).alias(load_col), *cols)


def removed_by_load(df: DataFrame, key: Sequence[str], load_col: str = "load_id") -> DataFrame:
    """For every load k of ``df``, the distinct ``key`` values in load k-1 but not in k."""
    cols = list(key)
    grouped = df.groupBy(*cols).agg(F.collect_set(load_col).alias("_loads"))
    gone_after = F.filter("_loads", lambda k: ~F.array_contains(F.col("_loads"), k + 1))
    after_gone = F.transform(gone_after, lambda k: k + 1)
    cand = grouped.select(F.explode(after_gone).alias(load_col), *cols)
    loads = df.select(load_col).distinct()
    return cand.join(loads, load_col, "left_semi").select(load_col, *cols)
