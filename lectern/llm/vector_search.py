"""Find the vectors with the largest inner product by few projected dimensions.

Inner products become distances by one more dimension, which gives every
vector the same length.  Projected on ``DIMENSIONS`` random normal directions,
a squared distance is the true one times a chi-square variable.  A kd-tree over
the projected points yields neighbours in order; each is verified on its full
vector, until the chi-square test says that a nearer one would most likely have
come by now.

The tree's upper levels deal the vectors to cells, one task's work each, and
its lower levels are built where a cell lies.  A query first searches its own
cell; the distance found there tells which other cells it has to visit.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import cut_lineage

DIMENSIONS = 12
#: Chance that a vector as near as the last one kept comes before the search ends.
CERTAINTY = 0.96
#: Vectors a cell has about, and points a leaf of its own tree has at most.
CELL, LEAF = 8192, 64
#: Vectors that the upper levels of the tree are learnt from, at most about so many.
SAMPLE = 100_000
#: Queries that meet a cell in one task.
BLOCK = 20_000
#: Queries that are verified together.
TOGETHER = 512
FOUND = "query long, found array<struct<score:double,id:long>>"


def chi_square_limit(certainty: float, dimensions: int = DIMENSIONS) -> float:
    """The value that a chi-square variable of an even number of dimensions stays under with this chance."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < certainty else (low, middle)
    return high


LIMIT = chi_square_limit(CERTAINTY)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


class Projection:
    """Random normal directions for vectors with one more dimension that makes up for their length."""

    def __init__(self, width: int, longest: float):
        self.longest = longest  # the largest squared length
        self.directions = np.random.default_rng(13).standard_normal((width + 1, DIMENSIONS))

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(1), 0))
        return vectors @ self.directions[:-1] + rest[:, None] * self.directions[-1]

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.directions[:-1]


class Cells:
    """The upper levels of the tree: each node splits its points in two halves along their widest dimension."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.axis, self.cut = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
        parts = {1: points}
        for node in range(1, 1 << depth):
            own = parts.pop(node)
            if len(own):
                self.axis[node] = np.ptp(own, axis=0).argmax()
                self.cut[node] = np.median(own[:, self.axis[node]])
            left = own[:, self.axis[node]] < self.cut[node]
            parts[2 * node], parts[2 * node + 1] = own[left], own[~left]

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] >= self.cut[node])
        return node - (1 << self.depth)


class Tree:
    """A cell's points dealt to leaves, each with its bounding box."""

    def __init__(self, points: np.ndarray):
        leaves = [np.arange(len(points))]
        while len(leaves[0]) > LEAF:
            halves = []
            for own in leaves:
                axis = np.ptp(points[own], axis=0).argmax()
                order = np.argpartition(points[own, axis], len(own) // 2)
                halves += [own[order[:len(own) // 2]], own[order[len(own) // 2:]]]
            leaves = halves
        self.order = np.concatenate(leaves)
        self.begin = np.cumsum([0, *map(len, leaves)])
        self.points = points[self.order]
        self.low = np.minimum.reduceat(self.points, self.begin[:-1])
        self.high = np.maximum.reduceat(self.points, self.begin[:-1])


def box_distances(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distances of a point from boxes, 0 inside."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(-1)


def nearest(tree: Tree, vectors: np.ndarray, spots: np.ndarray, queries: np.ndarray, longest: float, k: int,
            bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows (-1 where there are fewer) and scores of the best ``k`` that the search finds for each query.

    ``vectors`` lie in the order of the tree.  Every query takes its nearest
    leaves first, twice as many each time, and ends by itself; those that take
    the same leaf are verified together.  ``bounds`` are squared distances that
    ``k`` others keep.
    """
    apart = np.stack([box_distances(tree.low, tree.high, s) for s in spots])
    turn = np.argsort(np.argsort(apart, axis=1, kind="stable"), axis=1)
    base, bounds = longest + (queries ** 2).sum(1), bounds.copy()
    rows, scores = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
    lengths, at, step = (tree.points ** 2).sum(1), 0, 1
    while at < len(tree.low):
        taken = (turn >= at) & (turn < at + step) & (apart <= LIMIT * bounds[:, None])
        if not taken.any():
            break
        at, step = at + step, 2 * step
        for leaf in np.flatnonzero(taken.any(0)):
            own, part = np.flatnonzero(taken[:, leaf]), slice(tree.begin[leaf], tree.begin[leaf + 1])
            projected = (spots[own] ** 2).sum(1)[:, None] + lengths[part] - 2 * spots[own] @ tree.points[part].T
            found = np.where(projected <= LIMIT * bounds[own, None] + 1e-9, queries[own] @ vectors[part].T, -np.inf)
            held = np.concatenate([scores[own], found], 1)
            best = np.argpartition(-held, k - 1, axis=1)[:, :k]
            known = np.concatenate([rows[own], np.broadcast_to(np.arange(part.start, part.stop), found.shape)], 1)
            scores[own], rows[own] = np.take_along_axis(held, best, 1), np.take_along_axis(known, best, 1)
        bounds = np.minimum(bounds, np.maximum(base - 2 * scores.min(1), 0))
    return np.where(np.isfinite(scores), rows, -1), scores


def _search_cell(points: pa.Table, queries: pa.Table, longest: float, k: int) -> pa.Table:
    """The best ``k`` keys of one cell for each query, in order."""
    out = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)]
    names = queries["query"].to_numpy()
    if len(points) and len(queries):
        tree = Tree(matrix(points["spot"]))
        vectors, asked, spots, bounds = (matrix(points["vector"])[tree.order], matrix(queries["vector"]), matrix(queries["spot"]), queries["bound"].to_numpy())
        ids = points["ids"].combine_chunks().take(pa.array(tree.order))
        begin, keys = np.append(0, np.cumsum(ids.value_lengths().to_numpy())), ids.flatten().to_numpy()
        for i in range(0, len(asked), TOGETHER):
            part = slice(i, i + TOGETHER)
            rows = nearest(tree, vectors, spots[part], asked[part], longest, k, bounds[part])[0]
            query, at = np.nonzero(rows >= 0)
            rows = rows[query, at]
            # Scores are taken anew, in one order of adding up, so that equal products are equal.
            scores = (vectors[rows] * asked[part][query]).sum(1)
            copies = begin[rows + 1] - begin[rows]
            place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies) + np.repeat(begin[rows], copies)
            query, scores, own = np.repeat(query, copies), np.repeat(scores, copies), keys[place]
            order = np.lexsort((own, -scores, query))
            query, scores, own = query[order], scores[order], own[order]
            first = np.arange(len(query)) - np.searchsorted(query, query) < k
            for held, new in zip(out, (query[first] + i, scores[first], own[first])):
                held.append(new)
    query, scores, own = map(np.concatenate, out)
    found = pa.StructArray.from_arrays([pa.array(scores), pa.array(own)], ["score", "id"])
    begin = np.searchsorted(query, np.arange(len(names) + 1)).astype(np.int32)
    return pa.table({"query": names, "found": pa.ListArray.from_arrays(begin, found)})


def usable(vector: Column) -> Column:
    """Whether a vector is there, all of its components are finite and one isn't 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of all that cells found for a query; at most that many come from each cell."""
    best = F.array_sort(F.flatten(F.collect_list("found")), lambda a, b: F.when(
        (a["score"] > b["score"]) | ((a["score"] == b["score"]) & (a["id"] < b["id"])), -1).when(a["id"] == b["id"], 0).otherwise(1))
    return found.groupBy("query").agg(F.slice(best, 1, k).alias("found"))


def search(queries: DataFrame, vectors: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``key`` and ``vector``.  Rows with a query's own key are
    no answer to it.  Equal scores rank by key.  Vectors that are NULL or zero,
    hold a NULL or non-finite component, or are not as long as that of the
    smallest key take no part, nor do rows without a key; further columns are ignored.  Of
    equal vectors only the first ``k + 1`` keys are searched, as no answer can hold more.
    """
    spark = vectors.sparkSession
    taken = lambda df: df.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    shape = "query_id long, rank int, vec_id long, score double"
    first = taken(vectors).orderBy("id", "vector").limit(1).collect()
    if not first:
        return spark.createDataFrame([], shape)
    width = len(first[0]["vector"])
    rows, asked = (taken(df).where(F.size("vector") == width) for df in (vectors, queries))
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = cut_lineage(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1)
                       .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    squared = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    n, longest = rows.agg(F.count("*"), F.max(squared)).first()
    projection = Projection(width, longest)

    share = max(1, n // SAMPLE)
    sample = rows.where(F.pmod(F.xxhash64("ids"), F.lit(share)) == 0).select("vector").toArrow()["vector"]
    cells = Cells(projection.candidates(matrix(sample)), max(0, math.ceil(math.log2(n / CELL))))

    def place(project):
        def run(batches):
            for b in batches:
                if len(b):
                    spots = project(matrix(b.column(0)))
                    yield pa.RecordBatch.from_arrays([*b.columns, pa.array(list(spots), pa.list_(pa.float64())), pa.array(cells.of(spots))],
                                                     names=[*b.schema.names, "spot", "cell"])
        return run

    placed = "vector array<double>, {}, spot array<double>, cell long"
    points = cut_lineage(rows.mapInArrow(place(projection.candidates), placed.format("ids array<long>")))
    distinct = asked.groupBy("vector").agg(F.min("id").alias("query"))
    spots = cut_lineage(distinct.mapInArrow(place(projection.queries), placed.format("query long")))

    def visit(those: DataFrame, blocks: int) -> DataFrame:
        """Search cells for the queries that visit them; a cell meets them in several tasks if they are many."""
        block = F.pmod(F.xxhash64("query"), F.lit(blocks))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
        mine = points.withColumn("block", every).groupBy("cell", "block")
        return mine.cogroup(those.withColumn("block", block).groupBy("cell", "block")).applyInArrow(
            lambda left, right: _search_cell(left, right, longest, k + 1), FOUND)

    home = cut_lineage(visit(spots.withColumn("bound", F.lit(float("inf"))), 1))
    boxes = points.groupBy("cell").agg(*[f(F.get("spot", F.lit(i))).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(DIMENSIONS)]).toArrow()
    low, high = (np.stack([boxes[f"{side}{i}"].to_numpy() for i in range(DIMENSIONS)], 1) for side in ("min", "max"))
    numbers = boxes["cell"].to_numpy()

    def reached(batches):
        for b in batches:
            spots, own, bounds = matrix(b["spot"]) if len(b) else [], b["cell"].to_numpy(), b["bound"].to_numpy()
            near = [numbers[(box_distances(low, high, s) <= LIMIT * d) & (numbers != c)] for s, c, d in zip(spots, own, bounds)]
            yield pa.RecordBatch.from_arrays([b["query"], b["vector"], b["spot"], b["bound"], pa.array(near, pa.list_(pa.int64()))],
                                             names=["query", "vector", "spot", "bound", "cells"])

    kept = F.get("found", F.lit(k))["score"]
    squared_distance = F.greatest(F.lit(0.0), F.lit(longest) + squared - 2 * kept)
    bounded = (spots.join(home, "query", "left")
               .select("query", "vector", "spot", "cell", F.coalesce(squared_distance, F.lit(float("inf"))).alias("bound")))
    onward = cut_lineage(bounded.mapInArrow(reached, "query long, vector array<double>, spot array<double>, bound double, cells array<long>")
                         .withColumn("cell", F.explode("cells")).drop("cells"))
    most = onward.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    found = home.unionByName(visit(onward, most // BLOCK + 1)) if most else home

    best = _merged(found, k + 1).join(spots.select("query", "vector"), "query").select("vector", "found")
    answers = F.slice(F.filter("found", lambda x: x["id"] != F.col("id")), 1, k)
    return (asked.join(best, "vector").select(F.col("id").alias("query_id"), F.posexplode(answers).alias("at", "x"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias("vec_id"), "x.score"))
