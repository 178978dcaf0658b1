"""Change feeds: row changes of a keyed table as before- and after-images.

``change_action`` is 'INSERT' or 'DELETE'; ``is_update`` marks the two
images of an update.  A new key gives ('INSERT', false); a changed key gives
('DELETE', true) with the old values and ('INSERT', true) with the new; a
removed key gives ('DELETE', false); unchanged keys give nothing.  Values
are compared null-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _image(action: str, is_update: bool, src: str, value_cols: Sequence[str]):
    return F.struct(
        F.lit(action).alias("change_action"), F.lit(is_update).alias("is_update"),
        *[F.col(f"{src}.{c}").alias(c) for c in value_cols])


def change_feed(before: DataFrame, after: DataFrame, key: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Feed rows turning ``before`` into ``after``: key, change_action, is_update, value_cols."""
    key, value_cols = list(key), list(value_cols)
    b = before.select(*key, F.struct(*value_cols).alias("_b"))
    a = after.select(*key, F.struct(*value_cols).alias("_a"))
    return images(b.join(a, key, "full_outer"), key, value_cols)


def images(pairs: DataFrame, key: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Feed rows of ``pairs``: key and the structs ``_b`` and ``_a`` of its values before and after, NULL for none."""
    images = (
        F.when(F.col("_b").isNull(), F.array(_image("INSERT", False, "_a", value_cols)))
        .when(F.col("_a").isNull(), F.array(_image("DELETE", False, "_b", value_cols)))
        .when(~F.col("_a").eqNullSafe(F.col("_b")),
              F.array(_image("DELETE", True, "_b", value_cols), _image("INSERT", True, "_a", value_cols)))
    )
    return (pairs.where(F.col("_b").isNull() | F.col("_a").isNull() | ~F.col("_a").eqNullSafe(F.col("_b")))
             .select(*key, F.inline(images)))


def filter_changes(feed: DataFrame, updates_only: bool = False) -> DataFrame:
    """After-images of a feed (``change_action = 'INSERT'``), optionally only updates."""
    out = feed.where(F.col("change_action") == "INSERT")
    return out.where(F.col("is_update")) if updates_only else out


def latest_change_per_key(feed: DataFrame, key: Sequence[str], order_col: str = "load_id") -> DataFrame:
    """Keep only each key's changes from its largest ``order_col`` (several loads in one batch)."""
    m = feed.groupBy(*key).agg(F.max(order_col).alias("_last"))
    return feed.join(m, list(key)).where(F.col(order_col) == F.col("_last")).drop("_last")
