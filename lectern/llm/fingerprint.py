"""Context-triggered piecewise hashes: fingerprints that stay alike when a text is edited.

A hash of the last eight bytes decides where chunks end, so an edit moves
only the boundaries near it.  Each chunk gives one character; two signatures
of neighbouring chunk sizes make a fingerprint, and two fingerprints are
compared by edit distance at a chunk size that both have.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
MOST = 64
#: Unrelated signatures share no run as long as this; alike ones do.
RUN = 5
BUCKET_DOCS, MAX_BUCKETS = 2_000, 10_000


def fingerprint(text: str | None) -> str:
    """``size:signature:signature`` with at most 64 characters at the first size, fewer at the doubled one."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return "1::"
    h = data.astype(np.uint32) * np.uint32(0x9E3779B1)
    for gap, factor in ((1, 0x01000193), (2, 0x2C9277B5), (4, 0x5F356495)):
        h[gap:] += h[:-gap] * np.uint32(factor)
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x2C1B3C6D)
    h ^= h >> np.uint32(13)
    sums = np.cumsum(h, dtype=np.uint64)
    level = max(0, (len(data) // MOST).bit_length() - 2)
    ends = np.flatnonzero((h & np.uint32((1 << level) - 1)) == 0)
    while level and len(ends) < MOST:
        level -= 1
        ends = np.flatnonzero((h & np.uint32((1 << level) - 1)) == 0)
    while len(ends) >= MOST and level < 32:
        level += 1
        ends = ends[(h[ends] & np.uint32((1 << level) - 1)) == 0]
    if len(ends) >= MOST:
        ends = ends[:0]
    coarse = ends[(h[ends].astype(np.uint64) & np.uint64((1 << level + 1) - 1)) == 0]
    return f"{1 << level}:{_signature(sums, ends)}:{_signature(sums, coarse)}"


def _signature(sums: np.ndarray, ends: np.ndarray) -> str:
    if not len(ends) or ends[-1] != len(sums) - 1:
        ends = np.append(ends, len(sums) - 1)
    chunk = np.diff(sums[ends], prepend=np.uint64(0))
    return LETTERS[(chunk * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(58)].tobytes().decode()


def _alike(a: str, b: str) -> float:
    """1 less the insertions and deletions between two signatures per character; 0 without a shared run."""
    run = min(RUN, max(1, min(len(a), len(b)) // 2))
    runs = {a[i:i + run] for i in range(len(a) - run + 1)}
    if not any(b[i:i + run] in runs for i in range(len(b) - run + 1)):
        return 0.0
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    left = full
    for c in b:
        hit = left & places.get(c, 0)
        left = (left + hit | left - hit) & full
    return 2 * (len(a) - left.bit_count()) / (len(a) + len(b))


def likeness(a: str | None, b: str | None) -> float:
    """0 to 1 for two fingerprints; 1 if they are equal, 0 if they have no chunk size in common."""
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    (m, a1, a2), (n, b1, b2) = a.split(":"), b.split(":")
    m, n = int(m), int(n)
    pairs = [(a1, b1), (a2, b2)] if m == n else [(a2, b1)] if 2 * m == n else [(a1, b2)] if m == 2 * n else []
    return max([0.0, *(_alike(x, y) for x, y in pairs if x and y)])


@F.pandas_udf(T.StringType())
def fingerprint_of(texts: pd.Series) -> pd.Series:
    """Fingerprint of each whole text; NULL counts as empty."""
    return texts.map(fingerprint)


@F.pandas_udf(T.DoubleType())
def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)


def with_next(docs: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Add values of the next row by ascending integer ``key``; the last row is followed by the first.

    ``columns`` maps each column to the name that its next value gets.  Rows
    are sorted within key ranges of about ``BUCKET_DOCS`` rows, and each
    range also gets the row that opens the next one, so no task sees them
    all.  NULL keys come first; a lone row is its own next.
    """
    keys = docs.select(F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))).alias("k"))
    n = max(1, min(MAX_BUCKETS, docs.count() // BUCKET_DOCS))
    cuts = np.unique(keys.where("k > double('-inf')").approxQuantile("k", [i / n for i in range(1, n)], 0.1 / n)
                     if n > 1 else np.zeros(0))

    @F.pandas_udf("int")
    def bucket(k: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, k, side="right").astype(np.int32))

    openers = sorted((r["b"], r["k"]) for r in keys.groupBy(bucket("k").alias("b")).agg(F.min("k").alias("k")).collect())
    before = {k: openers[i - 1][0] for i, (_, k) in enumerate(openers)}

    @F.pandas_udf("array<int>")
    def ranges(k: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, k, side="right")
        return pd.Series([[b, -1 - before[x]] if x in before else [b] for b, x in zip(own.tolist(), k)])

    k = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    placed = (docs.withColumn("_range", F.explode(ranges(k)))
              .withColumn("_guest", F.col("_range") < 0)
              .withColumn("_range", F.when(F.col("_guest"), -1 - F.col("_range")).otherwise(F.col("_range"))))
    order = Window.partitionBy("_range").orderBy("_guest", F.col(key).asc_nulls_first())
    return (placed.withColumns({new: F.lead(old).over(order) for old, new in columns.items()})
            .where(~F.col("_guest")).drop("_range", "_guest"))


def replace_tail(text: Column, following: Column) -> Column:
    """The text with its last quarter replaced by as much of the start of ``following``."""
    n = F.length(text)
    cut = F.floor(n / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), n - cut), F.substring(following, F.lit(1), cut))
