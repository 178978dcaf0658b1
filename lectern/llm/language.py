"""Language identification by unigram pieces, summed over every way to cut a word.

The pieces are those of a fixed public vocabulary.  Each language gives every
piece a probability; a word's probability is the sum over all its
segmentations, which a forward algorithm finds without listing them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longest piece, and longest stretch scored at once; a longer word counts as stretches in a row.
PIECE, STRETCH = 8, 32
DOCS_PER_LANGUAGE = 1000
ROUNDS, PRIOR, LEAST = 4, 0.01, 1e-8
KEPT_WORDS = 200_000
UNKNOWN = "und"
_BLANK = bytes(i if chr(i).isalpha() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))


def words(text: str) -> list[bytes]:
    """Lower-cased runs of letters (anything beyond ASCII counts as one)."""
    return text.lower().encode("utf-8", "replace").translate(_BLANK).split()


def vocabulary(ranks: bytes) -> np.ndarray:
    """Sorted keys of a rank file's pieces that can occur inside words; all single bytes are among them."""
    found = {base64.b64decode(x.split()[0]).lower().lstrip(b" ") for x in ranks.splitlines() if x}
    found |= {bytes([i]) for i in range(256)}
    keep = [x for x in found if 0 < len(x) <= PIECE and x.translate(_BLANK) == x and b" " not in x]
    return np.sort(np.array([int.from_bytes(x, "little") for x in keep], np.uint64))


def _places(keys: np.ndarray, grid: np.ndarray) -> list[np.ndarray]:
    """For each piece length, the piece that begins at each byte; ``len(keys)`` where there is none."""
    out, key = [], np.zeros(grid.shape, np.uint64)
    for m in range(min(PIECE, grid.shape[1])):
        key = key[:, : grid.shape[1] - m] | (grid[:, m:].astype(np.uint64) << np.uint64(8 * m))
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        out.append(np.where(keys[at] == key, at, len(keys)))
    return out


def _forward(places: list[np.ndarray], p: np.ndarray, n: int, length: int) -> np.ndarray:
    total = np.zeros((length + 1, n, p.shape[1]))
    total[0] = 1
    for end in range(1, length + 1):
        for m in range(1, min(len(places), end) + 1):
            total[end] += total[end - m] * p[places[m - 1][:, end - m]]
    return total


def _by_length(stretches: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = np.fromiter(map(len, stretches), np.int64, len(stretches))
    for length in np.unique(lengths):
        which = np.flatnonzero(lengths == length)
        for part in np.array_split(which, len(which) // 10_000 + 1):
            yield part, np.frombuffer(b"".join([stretches[i] for i in part]), np.uint8).reshape(-1, length)


def _stretches(found: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    out, owner = [], []
    for k, w in enumerate(found):
        for i in range(0, len(w), STRETCH):
            out.append(w[i:i + STRETCH])
            owner.append(k)
    return out, np.array(owner, np.int64)


def log_likelihoods(found: list[bytes], keys: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language: a row for a word, a column for a language."""
    stretches, owner = _stretches(found)
    out = np.zeros((len(found), p.shape[1]))
    for which, grid in _by_length(stretches):
        total = _forward(_places(keys, grid), p, *grid.shape)[-1]
        np.add.at(out, owner[which], np.log(np.maximum(total, 1e-300)))
    return out


def fit_pieces(counts: dict[bytes, int], keys: np.ndarray) -> np.ndarray:
    """Piece probabilities of one language from its word counts, by expectation maximisation."""
    found = list(counts)
    stretches, owner = _stretches(found)
    n = np.array([counts[w] for w in found], float)[owner] if found else np.zeros(0)
    groups = [(n[which], grid.shape, _places(keys, grid)) for which, grid in _by_length(stretches)]
    p = np.append(np.full(len(keys), 1 / len(keys)), 0.0)[:, None]
    for _ in range(ROUNDS):
        seen = np.zeros(len(keys) + 1)
        for weight, (rows, length), places in groups:
            ahead = _forward(places, p, rows, length)[..., 0]
            back = np.zeros((length + 1, rows))
            back[length] = 1
            for i in range(length - 1, -1, -1):
                for m in range(1, min(len(places), length - i) + 1):
                    back[i] += back[i + m] * p[places[m - 1][:, i], 0]
            scale = weight / np.maximum(ahead[length], 1e-300)
            for m, at in enumerate(places, 1):
                for i in range(length - m + 1):
                    seen += np.bincount(at[:, i], ahead[i] * p[at[:, i], 0] * back[i + m] * scale, len(seen))
        p = (seen[:-1] + PRIOR) / (seen[:-1] + PRIOR).sum()
        p = np.append(np.maximum(p, LEAST), 0.0)[:, None]
    return p[:-1, 0]


@dataclass
class LanguageModel:
    languages: list[str]
    keys: np.ndarray
    p: np.ndarray  # a row for a piece and a last one of zeros, a column for a language


def fit(docs: DataFrame, ranks: bytes, text: str = "text", lang: str = "lang", key: str = "doc_id",
        per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` documents of each non-NULL language, or all of a smaller one.

    A hash of key and text picks them, so each task settles its own rows and
    no language is gathered before it is cut down.
    """
    keys = vocabulary(ranks)
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), (F.xxhash64(key, text) / 2.0 ** 64 + 0.5).alias("place"))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("size"))
    sample = rows.join(F.broadcast(sizes), "lang").where(F.col("place") * F.col("size") <= per_language).select("lang", "text")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        counts: dict[bytes, int] = {}
        for x in group["text"]:
            for w in words(x):
                counts[w] = counts.get(w, 0) + 1
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "p": [fit_pieces(counts, keys).tobytes()]})

    found = sorted(sample.groupBy("lang").applyInPandas(learn, "lang string, p binary").collect())
    p = np.stack([np.frombuffer(r["p"]) for r in found], 1) if found else np.zeros((len(keys), 0))
    return LanguageModel([r["lang"] for r in found], keys, np.vstack([p, np.zeros((1, p.shape[1]))]))


class _Known(dict):
    """Numbers words as they come; ``fresh`` holds those still without a score."""

    def __init__(self):
        super().__init__()
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        self.fresh.append(word)
        return len(self) - 1


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its posterior probability with all languages alike beforehand.

    NULL, empty and letterless texts, and all texts if nothing was learnt,
    get ``und`` with score 0.  Ties go to the language first in code point
    order.  Other columns pass through; repeated rows stay.
    """
    @F.pandas_udf("lang string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m, known, table = model, _Known(), np.zeros((0, len(model.languages)))
        for texts in batches:
            sums = np.zeros((len(texts), len(m.languages)))
            rows: list[tuple[int, np.ndarray]] = []
            waiting = 0

            def settle():
                nonlocal table
                table = np.vstack([table, log_likelihoods(known.fresh, m.keys, m.p)])
                known.fresh = []
                for k, at in rows:
                    sums[k] = table[at].sum(0)
                rows.clear()
                if len(known) > KEPT_WORDS:
                    known.clear()
                    table = table[:0]

            for k, x in enumerate(texts):
                if x:
                    found = words(x)
                    rows.append((k, np.fromiter(map(known.__getitem__, found), np.int64, len(found))))
                    waiting += len(found)
                    if waiting > 200_000:
                        settle()
                        waiting = 0
            settle()
            odds = np.exp(sums - sums.max(1, keepdims=True))
            yield pd.DataFrame({"lang": np.array(m.languages, object)[odds.argmax(1)], "score": odds.max(1) / odds.sum(1)})

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    judged = F.when(F.col(text).rlike(r"\p{L}"), F.col("_judged"))
    return (docs.withColumn("_judged", judge(F.col(text)))
            .withColumns({"lang_pred": F.coalesce(judged["lang"], F.lit(UNKNOWN)), "score": F.coalesce(judged["score"], F.lit(0.0))})
            .drop("_judged"))
