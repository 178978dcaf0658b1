"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, each with its own index.  A search begins with
equal segments and widens by one bit at a time: with every segment searched to
radius r, all codes within ``SEGMENTS * (r + 1) - 1`` bits have been seen, so
it ends once the kth verified neighbour is that near.  Parts of the rows are
searched on their own, for blocks of queries, and their best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS, SEGMENT = 64, 16
SEGMENTS = BITS // SEGMENT
PART_ROWS, BLOCK_QUERIES = 50_000, 20_000


def binary_codes(vectors: DataFrame, vector: str = "embedding", seed: int = 7) -> DataFrame:
    """Add ``code``, the 64 signs of a vector; longer or shorter ones are first turned to 64 seeded directions.

    NULL and empty vectors and those with a NULL or NaN have a NULL code.
    """
    @F.pandas_udf("long")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        turns: dict[int, np.ndarray] = {}
        for vs in batches:
            out = []
            for v in vs:
                v = np.asarray([] if v is None else v, float)
                if not len(v) or np.isnan(v).any():
                    out.append(None)
                    continue
                if len(v) != BITS and len(v) not in turns:
                    turns[len(v)] = np.random.default_rng([seed, len(v)]).standard_normal((len(v), BITS))
                signs = (v if len(v) == BITS else v @ turns[len(v)]) > 0
                out.append(int(np.packbits(signs).view(">i8")[0]))
            yield pd.Series(out, dtype="Int64")

    return vectors.withColumn("code", code(F.col(vector).cast("array<double>")))


class MultiIndex:
    """Codes with their ids, ordered by each segment's value."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes.astype(np.int64).view(np.uint64), ids
        self.orders, self.begins = [], []
        for s in range(SEGMENTS):
            value = self._segment(self.codes, s)
            self.orders.append(np.argsort(value, kind="stable"))
            self.begins.append(np.searchsorted(value[self.orders[s]], np.arange(2 ** SEGMENT + 1)))
        values = np.arange(2 ** SEGMENT)
        self.masks = [values[np.bitwise_count(values) == r] for r in range(SEGMENT + 1)]

    @staticmethod
    def _segment(codes, s: int):
        return (codes >> np.uint64(SEGMENT * s) & np.uint64(2 ** SEGMENT - 1)).astype(np.int64)

    def nearest(self, code: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the ``k`` nearest codes, ties by lowest id."""
        q = np.array([code], np.int64).view(np.uint64)
        seen, best, far = np.zeros(len(self.codes), bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT + 1):
            for s in range(SEGMENTS):
                value = self._segment(q, s) ^ self.masks[radius]
                begin = self.begins[s][value]
                n = self.begins[s][value + 1] - begin
                places = np.repeat(begin - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                found = self.orders[s][places]
                found = found[~seen[found]]
                seen[found] = True
                best = np.append(best, found)
                far = np.append(far, np.bitwise_count(self.codes[found] ^ q).astype(np.int64))
            order = np.lexsort((self.ids[best], far))[:k]
            best, far = best[order], far[order]
            if len(best) == k and far[-1] <= SEGMENTS * (radius + 1) - 1:
                break
        return best, far


def search(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows nearest to each query in Hamming distance, ties by lowest id.

    Both have an integer ``id`` and a 64-bit ``code``; rows without either are
    out of reach.  A query never finds its own id.  Result: ``query``,
    ``rank``, ``id``, ``distance``; fewer than ``k`` only where there are no
    more rows.  Equal codes are searched once and keep their ``k + 1`` lowest
    ids, all that any query can need of them.
    """
    lowest = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    there = rows.where("code is not null and id is not null").select("id", "code").distinct()
    ids = there.withColumn("n", lowest).where(F.col("n") <= k + 1).drop("n")
    codes = there.groupBy("code").agg(F.min("id").alias("id"))
    asked = queries.where("code is not null and id is not null").select("id", "code").distinct()
    sought = asked.select("code").distinct()
    parts, blocks = rows.count() // PART_ROWS + 1, queries.count() // BLOCK_QUERIES + 1

    def spread(df: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        return (df.withColumn(names[0], F.pmod(F.xxhash64("code"), F.lit(own)))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(other - 1)).cast("array<long>"))))

    def find(qs: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        index, out = MultiIndex(held["code"].to_numpy(), held["id"].to_numpy()), []
        for code in qs["code"] if len(held) else []:
            best, far = index.nearest(code, k + 1)
            out.append(pd.DataFrame({"q": code, "code": held["code"].to_numpy()[best], "first": index.ids[best], "distance": far}))
        return pd.concat(out) if out else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("q", "code", "first", "distance")})

    found = (spread(sought, blocks, parts, ("block", "part")).groupBy("part", "block")
             .cogroup(spread(codes, parts, blocks, ("part", "block")).groupBy("part", "block"))
             .applyInPandas(find, "q long, code long, first long, distance int"))
    nearest = F.row_number().over(Window.partitionBy("q").orderBy("distance", "first"))
    merged = found.withColumn("n", nearest).where(F.col("n") <= k + 1).select("q", "code", "distance")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    return (asked.select(F.col("id").alias("query"), F.col("code").alias("q")).join(merged, "q")
            .select("query", "code", "distance").join(ids, "code").where("id != query")
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query", "rank", "id", "distance"))
