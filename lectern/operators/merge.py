"""Keyed upsert of a source into a state table (Parquet has no MERGE).

The next state is one full outer join of state and source; presence markers
decide, per column, whether the source value replaces the stored one.  A
source value of NULL still replaces (``coalesce`` would lose that update).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A merge source holds more than one row for a key."""


def duplicate_keys(source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one source row, with their row counts."""
    return source.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def require_unique_key(source: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` when ``source`` has two rows for one key."""
    dup = duplicate_keys(source, key).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source holds {dup[0]['n_rows']} rows for key {dup[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``.

    Matched keys take ``update_cols`` from the source and keep every other
    column; unmatched source rows are inserted; unmatched target rows stay.
    Columns follow ``target``.
    """
    key = list(key)
    cols = [c for c in target.columns if c not in key]
    t = target.select(*key, F.struct(*cols).alias("_t"))
    s = source.select(*key, F.struct(*cols).alias("_s"))
    j = t.join(s, key, "full_outer")
    out = []
    for c in cols:
        if c in update_cols:
            v = F.when(F.col("_s").isNotNull(), F.col(f"_s.{c}")).otherwise(F.col(f"_t.{c}"))
        else:
            v = F.when(F.col("_t").isNotNull(), F.col(f"_t.{c}")).otherwise(F.col(f"_s.{c}"))
        out.append(v.alias(c))
    return j.select(*key, *out).select(*target.columns)
