"""Compress vectors to four bytes by codebooks learnt over all of them.

A vector is cut into four equal parts; each part is stored as the number of
the nearest entry in the codebook of its position.  Components are whole
numbers (1,024 times the value, rounded down), so sums and distances are exact
and do not depend on how rows are dealt to tasks.

The nearest entry is found by Orchard's search: every entry has a list of all
entries by their distance from it.  A search walks the list of its best entry
so far, moves on to the list of any better one, skips entries already seen, and
ends where the list is beyond twice the best distance: nothing further can be
nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
#: Components beyond this count as it, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Entries, evenly spread over the codebook, that a search compares first.
FIRST = 16


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Components of equally long vectors as whole numbers, by vector, part and position; a last part is filled up with 0."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    found = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
    found = np.pad(found, ((0, 0), (0, -found.shape[1] % PARTS)))
    return found.reshape(len(vectors), PARTS, -1)


class Codebook:
    """The entries of one part position with every entry's neighbours in order of distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = np.stack([((entries - e) ** 2).sum(1) for e in entries])
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.distances = np.take_along_axis(apart, self.neighbours, 1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point the nearest entry, the first of equally near ones, and the squared distance."""
        n, k = len(points), len(self.entries)
        seen = np.zeros((n, k), bool)
        first = np.unique(np.linspace(0, k - 1, FIRST).astype(int))
        apart = np.stack([((points - e) ** 2).sum(1) for e in self.entries[first]], 1)
        seen[:, first] = True
        best, least = first[apart.argmin(1)], apart.min(1)
        place, going = np.zeros(n, np.int64), np.arange(n)
        while len(going):
            at = best[going], place[going]
            within = self.distances[at] <= 4 * least[going]
            going, met = going[within], self.neighbours[at][within]
            place[going] += 1
            new = ~seen[going, met]
            rows, met = going[new], met[new]
            seen[rows, met] = True
            apart = ((points[rows] - self.entries[met]) ** 2).sum(1)
            better = (apart < least[rows]) | ((apart == least[rows]) & (met < best[rows]))
            rows = rows[better]
            best[rows], least[rows], place[rows] = met[better], apart[better], 0
            going = going[place[going] < k]
        return best, least


def _sums(batches: Iterator[pa.RecordBatch], books: list[Codebook]) -> Iterator[pa.RecordBatch]:
    """How many parts of a task's vectors each entry got, and their sum."""
    n = np.zeros((PARTS, ENTRIES), np.int64)
    sums = np.zeros((PARTS, ENTRIES, books[0].entries.shape[1]), np.int64)
    for b in batches:
        if not len(b):
            continue
        found = whole_numbers(b.column(0))
        for p, book in enumerate(books):
            own = book.nearest(found[:, p])[0]
            order = np.argsort(own, kind="stable")
            used, begin = np.unique(own[order], return_index=True)
            sums[p, used] += np.add.reduceat(found[order, p], begin)
            n[p] += np.bincount(own, minlength=ENTRIES)
    part, entry = np.nonzero(n)
    yield pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
                                      "n": n[part, entry], "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})


def _add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each entry that a task holds sums of."""
    held: dict[tuple[int, int], list] = {}
    for b in batches:
        for key, n, sums in zip(zip(b["part"], b["entry"]), b["n"], b["sums"]):
            before = held.get(key, (0, 0))
            held[key] = before[0] + n, before[1] + sums
    yield pd.DataFrame([(*key, *x) for key, x in held.items()], columns=["part", "entry", "n", "sums"])


def fit(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> list[Codebook]:
    """Codebooks from every usable vector of ``vectors``; none without such a vector.

    Each begins with the parts of the ``ENTRIES`` smallest keys.  In every
    round each task adds up the parts nearest to each entry, and only these
    sums, of a fixed size, meet.  An entry then becomes the mean, rounded
    down; one without parts stays.  Vectors as long as that of the smallest
    key are usable, others take no part.  Of repeated keys, the smaller vector
    comes first.
    """
    rows = vectors.where(usable(F.col(vector))).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    first = rows.orderBy("key", "vector").limit(1).collect()
    if not first:
        return []
    rows = rows.where(F.size("vector") == len(first[0]["vector"]))
    begin = whole_numbers(rows.orderBy("key", "vector").limit(ENTRIES).select("vector").toArrow()["vector"].combine_chunks())
    books = [Codebook(begin[:, p]) for p in range(PARTS)]
    shape = "part int, entry int, n long, sums array<long>"
    for _ in range(ROUNDS):
        found = (rows.select("vector").mapInArrow(lambda batches, books=books: _sums(batches, books), shape)
                 .repartition("part", "entry").mapInPandas(_add, shape).collect())
        entries = [book.entries.copy() for book in books]
        for r in found:
            entries[r["part"]][r["entry"]] = np.array(r["sums"], np.int64) // r["n"]
        books = [Codebook(e) for e in entries]
    return books


def encode(vectors: DataFrame, books: list[Codebook], vector: str = "embedding") -> DataFrame:
    """Replace ``vector`` by ``code``, two hex digits a part, and ``error``, the squared distances from the entries.

    Rows whose vector is not usable, or of another length than those learnt
    from, are left out; repeated rows stay.  Columns of these names are replaced.
    """
    rest = [c for c in vectors.columns if c not in (vector, "code", "error")]
    rows = vectors.where(usable(F.col(vector))).select(*rest, F.col(vector).alias("_vector"))
    shape = rows.drop("_vector").withColumns({"code": F.lit("").cast("string"), "error": F.lit(0).cast("long")}).schema
    if not books:
        return vectors.sparkSession.createDataFrame([], shape)
    width = books[0].entries.shape[1]
    rows = rows.where(F.ceil(F.size("_vector") / PARTS) == width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not len(b):
                continue
            found = whole_numbers(b.column(b.num_columns - 1))
            own, apart = zip(*(book.nearest(found[:, p]) for p, book in enumerate(books)))
            codes = [bytes(c).hex() for c in np.stack(own, 1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(codes), pa.array(np.sum(apart, 0))],
                                             names=[*b.schema.names[:-1], "code", "error"])

    return rows.mapInArrow(run, shape)


def digest(books: list[Codebook]) -> str:
    """SHA-256 of all entries' components by part, entry and position, comma-joined."""
    numbers = (str(x) for book in books for x in book.entries.ravel().tolist())
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()
