"""Mix document sources towards target weights by apportioning equal-token blocks.

A source's documents, in a seeded order, form a line of words cut into blocks
of ``block_words``.  Highest quotients (Sainte-Laguë) share the blocks out
among sources, then among the shards of each source; every shard takes its
first blocks, starting over when it owes more blocks than it has.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
SHARD_WORDS = 50_000
MAX_SHARDS = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sainte_lague(weights: Sequence[float], seats: int, most: Sequence[int]) -> np.ndarray:
    """Seats per party by highest quotients ``weight / (2 * held + 1)``, none above its ``most``.

    A divisor found by bisection settles all but the last few seats, so the
    work does not grow with the number of seats.  Ties go to the earlier party.
    """
    w, cap = np.asarray(weights, float), np.asarray(most, np.int64)
    cap = np.where(w > 0, cap, 0)
    seats = int(min(seats, cap.sum()))
    held = np.zeros(len(w), np.int64)
    if seats <= 0:
        return held

    def at(divisor: float) -> np.ndarray:
        return np.minimum(np.floor(np.minimum(w / divisor + 0.5, cap + 0.5)).astype(np.int64), cap)

    low, high = w[w > 0].min() / (2.0 * seats + 2) / 2, 4 * w.max()
    while at(low).sum() < seats:
        low /= 2
    for _ in range(200):
        mid = (low + high) / 2
        if mid in (low, high):
            break
        low, high = (mid, high) if at(mid).sum() >= seats else (low, mid)
    held = at(high)
    while held.sum() < seats:
        quotient = np.where(held < cap, w / (2.0 * held + 1), -1.0)
        held[int(quotient.argmax())] += 1
    return held


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = 2.0) -> np.ndarray:
    """Split ``total`` by weight; what exceeds ``most`` times a size is shared again among the others."""
    size, w = np.asarray(sizes, float), np.asarray(weights, float)
    target, full = np.zeros(len(size)), np.zeros(len(size), bool)
    while not full.all() and w[~full].sum() > 0:
        rest = max(0.0, total - (most * size[full]).sum())
        target = np.where(full, most * size, rest * w / w[~full].sum())
        over = ~full & (target > most * size)
        if not over.any():
            break
        full |= over
    return np.minimum(target, most * size)


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: int = 2, seed: int = 17,
        source: str = "source", size: str = "size", key: str = "doc_id") -> DataFrame:
    """Add to every document what the mix takes of it.

    ``docs`` has a word count ``size``; other columns pass through.  Sources in
    code point order, NULL last, get ``weights`` in turn and together
    ``share`` times all words, none over ``most`` times its own.  Added:
    ``source_size``, ``target`` (the source's), ``taken`` words, ``passes``
    (times the whole document is taken) and ``head`` (words taken once more,
    from its start).  Only a shard's last document is cut.

    Empty documents take nothing; repeated rows count as documents of their
    own; columns named like an added one are replaced; an empty table stays empty.  One row per source and shard reaches the
    driver, at most ``MAX_SHARDS`` for a source, and goes back to the tasks.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "passes", "head", "taken")
    name = F.when(F.col(source).isNull(), F.lit("n")).otherwise(F.concat(F.lit("s"), F.col(source).cast("string")))
    sums = docs.groupBy(name.alias("_s")).agg(F.sum(size).alias("n")).collect()
    sums = sorted(((r["_s"], int(r["n"] or 0)) for r in sums), key=lambda r: (r[0] == "n", r[0]))
    sizes = np.array([n for _, n in sums], float)
    w = [weights[i % len(weights)] for i in range(len(sums))]
    targets = share_targets(sizes, w, share * sizes.sum(), most)
    shards = np.clip(np.ceil(sizes / SHARD_WORDS), 1, MAX_SHARDS).astype(int)
    sources = spark.createDataFrame(
        [(s, n, float(t), int(k)) for (s, n), t, k in zip(sums, targets, shards)],
        "_s string, source_size long, target double, _shards int")
    order = F.xxhash64(F.lit(seed), F.col(key))
    placed = (docs.withColumn("_s", name).join(F.broadcast(sources), "_s")
              .withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key)), F.col("_shards")).cast("int")))
    cells = placed.groupBy("_s", "_shard").agg(F.sum(size).alias("n")).collect()
    quotas = spark.createDataFrame(_shard_quotas(sums, targets, cells, most), "_s string, _shard int, _blocks long, _quota long")
    line = Window.partitionBy("_s", "_shard").orderBy(order, key, size)
    end = F.sum(size).over(line.rowsBetween(Window.unboundedPreceding, 0))
    full = F.when((F.col("_blocks") > 0) & (F.col(size) > 0), F.floor(F.col("_quota") / F.col("_blocks"))).otherwise(F.lit(0))
    return (placed.join(F.broadcast(quotas), ["_s", "_shard"])
            .withColumn("_end", end)
            .withColumn("passes", full.cast("long"))
            .withColumn("_cut", (F.col("_quota") - F.col("passes") * F.col("_blocks")) * BLOCK_WORDS)
            .withColumn("head", F.greatest(F.lit(0), F.least(F.col(size), F.col("_cut") - (F.col("_end") - F.col(size)))).cast("long"))
            .withColumn("taken", F.col("passes") * F.col(size) + F.col("head"))
            .drop("_s", "_shard", "_shards", "_blocks", "_quota", "_end", "_cut"))


def _shard_quotas(sums, targets, cells, most: int) -> list[tuple[str, int, int, int]]:
    """Blocks held and owed per shard: first apportioned to sources, then within each."""
    by_source: dict[str, list] = {s: [] for s, _ in sums}
    for r in sorted(cells, key=lambda r: (r["_s"], r["_shard"])):
        by_source[r["_s"]].append((r["_shard"], int(r["n"] or 0)))
    blocks = {s: [-(-n // BLOCK_WORDS) for _, n in x] for s, x in by_source.items()}
    seats = sainte_lague(targets, round(float(sum(targets)) / BLOCK_WORDS), [most * sum(blocks[s]) for s, _ in sums])
    out = []
    for (s, _), q in zip(sums, seats):
        quota = sainte_lague([n for _, n in by_source[s]], int(q), [most * b for b in blocks[s]])
        out += [(s, shard, b, int(k)) for (shard, _), b, k in zip(by_source[s], blocks[s], quota)]
    return out


def taken_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix as text: a row for each time a document is taken, the cut one with its first ``head`` words."""
    whole = mixed.withColumn("_n", F.explode(F.expr("array_repeat(-1L, int(passes)) || if(head > 0, array(head), array())")))
    cut = F.regexp_extract(F.col(text), r"^[\x20\x09-\x0D]*", 0)
    words = F.split(F.regexp_replace(F.col(text), r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    head = F.concat(cut, F.array_join(F.slice(words, 1, F.greatest(F.col("_n"), F.lit(0)).cast("int")), ""))
    return whole.withColumn(text, F.when((F.col("_n") < 0) | (F.col("_n") >= F.col("size")), F.col(text)).otherwise(head)).drop("_n")
