"""Text quality by logistic regression over hashed word n-grams.

Shards of a bounded sample of labelled texts are each learnt by
follow-the-regularised-leader updates, and their weights averaged.  A text's
score is a sparse dot product of its n-gram shares with the weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 18
SAMPLE, SHARDS, EPOCHS = 20_000, 4, 3
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.01, 0.01
#: Weight of a text's n-gram shares against the constant term.
SCALE = 30.0
KEPT_WORDS = 400_000
_SIZE = 1 << BITS
#: Places after the hashed ones: a word right after itself, and the constant term.
_TWICE, _CONSTANT = _SIZE, _SIZE + 1


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = h = zlib.crc32(word.encode("utf-8", "replace"))
        return h


def features(text: str | None, hashes: dict[str, int]) -> np.ndarray:
    """Places of a text's words and word pairs; a word that follows itself has one place, whatever the word."""
    found = (text or "").split()
    one = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    two = ((one[:-1] * np.uint64(0x9E3779B1)) ^ one[1:]) * np.uint64(0x85EBCA77) >> np.uint64(20)
    pairs = np.where(one[:-1] == one[1:], _TWICE, (two % np.uint64(_SIZE)).astype(np.int64))
    return np.concatenate([(one % np.uint64(_SIZE)).astype(np.int64), pairs])


def _raw(places: np.ndarray, weights: np.ndarray) -> float:
    return weights[_CONSTANT] + (SCALE * weights[places].sum() / len(places) if len(places) else 0.0)


def train(texts: list[str], labels: list[int]) -> np.ndarray:
    """Weights after ``EPOCHS`` passes of follow-the-regularised-leader updates."""
    z, n = np.zeros(_SIZE + 2), np.zeros(_SIZE + 2)
    hashes, rows = _Hashes(), []
    for x in texts:
        at, count = np.unique(features(x, hashes), return_counts=True)
        share = SCALE * count / max(1, count.sum())
        rows.append((np.append(at, _CONSTANT), np.append(share, 1.0)))

    def weights(at):
        return np.where(np.abs(z[at]) <= L1, 0.0,
                        -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for (at, x), y in zip(rows, labels):
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return weights(slice(None))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
        sample: int = SAMPLE) -> np.ndarray:
    """Learn from at most ``sample`` labelled documents, taken in hash order.

    ``labels`` has ``key`` and a 0/1 ``label``; rows with a NULL in either or
    without a document are left out.  With no row left every weight is 0.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("_key"), F.col(label).alias("y"), F.xxhash64(key).alias("h"))
              .orderBy("h", "y").limit(sample))
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(chosen), "_key")
            .withColumn("shard", F.pmod("h", F.lit(SHARDS))))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["h", "y"])
        return pd.DataFrame({"w": [train(list(group["text"]), list(group["y"])).astype(np.float32).tobytes()]})

    found = rows.groupBy("shard").applyInPandas(learn, "w binary").collect()
    return np.mean([np.frombuffer(r["w"], np.float32) for r in found], 0) if found else np.zeros(_SIZE + 2)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", out: str = "score") -> DataFrame:
    """Add each whole text's probability of label 1.

    NULL and empty texts get the constant term's.  Other columns pass
    through; repeated rows stay.
    """
    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _Hashes()
        for texts in batches:
            raw = np.array([_raw(features(x, hashes), weights) for x in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

    return docs.withColumn(out, judge(F.col(text)))
