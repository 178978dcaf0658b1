"""Group near-duplicate texts by the similarity of their five-word shingle sets.

Chosen-path join: in several independent trees, documents branch by selected
minwise tokens of their sets until few share a node; those are compared with
each other.  Signatures settle who is worth comparing, and the resulting
clusters are then compared on their full sets, so every link is exact and
only recall is left to chance.  Clusters too large for that, such as texts
around one template, are first told apart by longer signatures.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.components import connected
from lectern.session import cut_lineage

WORDS = 5
PERCENT = 75
#: Minwise tokens of a signature; as many equal ones make two documents worth comparing.
TOKENS, ENOUGH = 64, 34
#: The same for the longer signatures of texts in large clusters.
FINE_TOKENS, FINE_ENOUGH = 256, 164
#: With two branches a level, a pair at the threshold stays together in a tree of any depth with
#: probability 2/3 or more, so it misses all trees with (1/3) ** TREES at most.
TREES = 9
NODE, DEPTH, FINE_DEPTH, BRANCHES = 1000, 3, 16, 2
#: Largest cluster compared as one; larger ones are compared in overlapping parts.
CLUSTER, HUBS = 4096, 32
KEPT_WORDS = 150_000
#: Hash slots of the ids in clusters go to all tasks, so that most other texts stay where they are.
SLOTS = 1 << 20
_A, _B = np.random.default_rng(11).integers(1, 2 ** 63, (2, TOKENS, 1), np.uint64)
_A |= np.uint64(1)
_FINE_A, _FINE_B = np.random.default_rng(12).integers(1, 2 ** 63, (2, FINE_TOKENS, 1), np.uint64)
_FINE_A |= np.uint64(1)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def shingles(text: str | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words, A-Z lower-cased; of the whole if it has fewer."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    if not len(h):
        return h
    size = min(WORDS, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ h[i:len(h) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(found: np.ndarray, a: np.ndarray = _A, b: np.ndarray = _B) -> np.ndarray:
    """The minwise token of a set under each of the hash functions given by ``a`` and ``b``."""
    least = np.full(len(a), 2 ** 32 - 1, np.uint64)
    for i in range(0, len(found), 2048):
        least = np.minimum(least, ((found[i:i + 2048] * a + b) >> np.uint64(32)).min(1))
    return least.astype(np.uint32).view(np.int32)


def merge(n: int, neighbours: Callable[[int], np.ndarray]) -> np.ndarray:
    """The first of all rows that each of ``n`` rows is linked with, directly or not."""
    root = np.arange(n)
    for i in range(n):
        near = root[neighbours(i)]
        if (near != root[i]).any():
            joined = np.unique(np.append(near, root[i]))
            root[np.isin(root, joined)] = joined[0]
    return root


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Components of the sets whose intersection is ``percent`` of their union or more: all pairs, by inverted lists."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    owner = np.repeat(np.arange(len(sets)), sizes)[order]
    held = np.bincount(code)
    begin = np.concatenate([[0], np.cumsum(held)])
    at = np.concatenate([[0], np.cumsum(sizes)])

    def neighbours(i: int) -> np.ndarray:
        own = code[at[i]:at[i + 1]]
        own = own[held[own] > 1]
        common = np.zeros(len(sets), np.int64)
        for k in range(0, len(own), 512):
            part = own[k:k + 512]
            n = held[part]
            places = np.repeat(begin[part] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            common += np.bincount(owner[places], minlength=len(sets))
        return np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & (common > 0))

    return merge(len(sets), neighbours)


def runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each key, from batches sorted by it."""
    held: list[pd.DataFrame] = []
    for b in batches:
        if not len(b):
            continue
        k = b[key].to_numpy()
        cuts = [0, *(np.flatnonzero(k[1:] != k[:-1]) + 1), len(b)]
        for i, j in zip(cuts, cuts[1:]):
            part = b.iloc[i:j]
            if held and held[0][key].iloc[0] != part[key].iloc[0]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(part)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def _collect(rows: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    a, b = zip(*rows) if rows else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = _Hashes()
    for b in batches:
        sets = [shingles(x, hashes) for x in b["text"]]
        yield pd.DataFrame({"id": b["id"], "n": [len(s) for s in sets],
                            "same": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                            "tokens": [signature(s) if len(s) else None for s in sets]})


def _describe_finely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = _Hashes()
    for b in batches:
        yield pd.DataFrame({"id": b["id"], "tokens": [signature(shingles(x, hashes), _FINE_A, _FINE_B) for x in b["text"]]})


def _link_signatures(batches: Iterator[pd.DataFrame], enough: int) -> Iterator[pd.DataFrame]:
    out, waiting = [], 0
    for node in runs(batches, "node"):
        ids, tokens = node["id"].to_numpy(), np.stack(node["tokens"].to_numpy())
        root = merge(len(ids), lambda i: np.flatnonzero((tokens == tokens[i]).sum(1) >= enough))
        moved = root != np.arange(len(ids))
        out.append((ids[moved], ids[root[moved]]))
        waiting += moved.sum()
        if waiting > 50_000:
            yield _collect(out)
            out, waiting = [], 0
    yield _collect(out)


def _link_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = _Hashes()
    for part in runs(batches, "part"):
        part = part.drop_duplicates("id").sort_values("id")
        ids = part["id"].to_numpy()
        yield _collect([(ids, ids[link_sets([shingles(x, hashes) for x in part["text"]])])])


def _fewer(links: DataFrame) -> DataFrame:
    """Links that join the same rows, about one a row.

    The trees pick centres of their own for one group.  Where a row is linked
    with several, it keeps the first, and the others are linked with that; a
    row has a few links at most from each tree.
    """
    centres = links.groupBy("a").agg(F.array_sort(F.collect_set("b")).alias("all"))
    first = F.get("all", F.lit(0))
    onward = F.transform(F.slice("all", 2, F.size("all")), lambda b: F.struct(b.alias("a"), first.alias("b")))
    return centres.select(F.inline(F.concat(F.array(F.struct("a", first.alias("b"))), onward))).distinct()


def _equal(a: str, b: str) -> Column:
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))


def _candidates(sets: DataFrame, enough: int, depth: int) -> DataFrame:
    """Links between documents whose signatures are alike, found by branching on minwise tokens.

    A large node becomes one cluster if half of it is like one of its members,
    or if it is still large at the last level; that joins too many, never too few.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    tokens = sets.select("id", "tokens")
    nodes = (sets.select("id", "tokens", tree.alias("tree"))
             .select("id", F.xxhash64("tree", F.get("tokens", F.col("tree"))).alias("node")))
    settled, stars = None, []
    for level in range(1, depth + 1):
        counts = nodes.groupBy("node").count()
        few = nodes.join(counts.where(F.col("count").between(2, NODE)), "node").select("id", "node")
        settled = few if settled is None else settled.unionByName(few)
        many = cut_lineage(nodes.join(counts.where(F.col("count") > NODE), "node").join(tokens, "id").select("id", "tokens", "node"))
        if many.isEmpty():
            break
        one = (many.groupBy("node").agg(F.min(F.struct(F.xxhash64("id"), F.col("id").alias("b"), F.col("tokens").alias("its"))).alias("one"))
               .select("node", "one.b", "one.its"))
        alike = F.avg((_equal("tokens", "its") >= enough).cast("int"))
        dense = cut_lineage(many.join(one, "node").groupBy("node").agg(F.min("b").alias("b"), alike.alias("alike"))
                            .where((F.col("alike") >= 0.5) | F.lit(level == depth)).select("node", "b"))
        stars.append(many.join(dense, "node").select(F.col("id").alias("a"), "b"))
        if level == depth:
            break
        branch = F.explode(F.sequence(F.lit(1), F.lit(BRANCHES)))
        chosen = F.pmod(F.xxhash64("node", "branch"), F.size("tokens")).cast("int")
        nodes = cut_lineage(many.join(dense, "node", "left_anti").select("id", "tokens", "node", branch.alias("branch"))
                            .select("id", F.xxhash64("node", "branch", F.get("tokens", chosen)).alias("node")))
    members = settled.join(tokens, "id").withColumn("order", F.xxhash64("id"))
    links = (members.repartition("node").sortWithinPartitions("node", "order")
             .mapInPandas(lambda batches: _link_signatures(batches, enough), "a long, b long"))
    for star in stars:
        links = links.unionByName(star)
    return _fewer(links)


def _by_size(clusters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clusters to compare whole (``id``, ``part``), and larger ones (``id``, ``root``, ``size``)."""
    sized = cut_lineage(clusters.join(clusters.groupBy("root").agg(F.count("*").alias("size")), "root"))
    return (sized.where(F.col("size") <= CLUSTER).select("id", F.col("root").alias("part")),
            sized.where(F.col("size") > CLUSTER).select("id", "root", "size"))


def _texts_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    taken = ids.select(slot.alias("slot")).distinct()
    near = rows.withColumn("slot", slot).join(F.broadcast(taken), "slot", "left_semi").drop("slot")
    return near.join(ids, "id")


def _compare(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Exact links between the texts of each part."""
    together = _texts_of(rows, cut_lineage(parts)).repartition("part").sortWithinPartitions("part")
    return cut_lineage(together.mapInPandas(_link_texts, "a long, b long"))


def _compare_large(rows: DataFrame, large: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact links within clusters too large to compare whole, none left out.

    Random parts that share the ``HUBS`` members most like the whole cluster
    join most of it into one group.  Everyone outside of that group is then
    compared with the whole cluster, again in parts.
    """
    held = large.join(sets.select("id", "tokens"), "id")
    usual = (held.select("root", F.posexplode("tokens").alias("at", "token")).groupBy("root", "at", "token").count()
             .groupBy("root", "at").agg(F.max_by("token", "count").alias("token"))
             .groupBy("root").agg(F.array_sort(F.collect_list(F.struct("at", "token")))["token"].alias("usual")))
    order = F.row_number().over(Window.partitionBy("root").orderBy(F.desc("alike"), F.xxhash64("id")))
    hubs = (held.join(usual, "root").select("id", "root", _equal("tokens", "usual").alias("alike"))
            .withColumn("n", order).where(F.col("n") <= HUBS).select("root", F.col("id").alias("hub")))
    blocks = F.ceil(F.col("size") / (CLUSTER // 2))
    block = F.pmod(F.xxhash64("id"), blocks)
    cut = large.select("id", "root", F.xxhash64("root", block).alias("part"))
    shared = cut.select("root", "part").distinct().join(hubs, "root").select(F.col("hub").alias("id"), "part")
    links = _compare(rows, cut.select("id", "part").unionByName(shared))
    grouped = cut_lineage(large.join(connected(links).withColumnRenamed("root", "own"), "id", "left").withColumn("own", F.coalesce("own", "id")))
    main = (grouped.groupBy("root", "own").count().groupBy("root").agg(F.max_by("own", "count").alias("main")))
    outside = cut_lineage(grouped.join(main, "root").where("own != main").select("id", "root", "size"))
    shares = outside.groupBy("root").agg(F.ceil(F.count("*") / (CLUSTER // 2)).alias("shares"))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    everyone = large.join(shares, "root").select("id", "root", block.alias("block"), each(F.col("shares")).alias("share"))
    others = outside.join(shares, "root").select("id", "root", F.pmod(F.xxhash64("id", "root"), F.col("shares")).alias("share"), each(blocks).alias("block"))
    return links.unionByName(_compare(rows, everyone.unionByName(others).select("id", F.xxhash64("root", "block", "share").alias("part"))))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every document its set's size, its group's smallest id and whether that is its own.

    ``key`` is an integer.  Result: ``key``, ``n_shingles``, ``component_id``,
    ``kept``.  Texts without a word, NULL among them, form groups of their
    own.  Repeated rows are all returned; a row without a key takes part but
    is kept only if no other row of its group has one.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = cut_lineage(rows.mapInPandas(_describe, "id long, n long, same binary, tokens array<int>"))
    sets = cut_lineage(described.where("n > 0 and id is not null").groupBy("same")
                       .agg(F.min(F.struct("id", "tokens")).alias("x")).select("same", "x.id", "x.tokens"))
    whole, large = _by_size(connected(_candidates(sets, ENOUGH, DEPTH)))
    if not large.isEmpty():
        fine = _texts_of(rows, large.select("id")).select("id", "text").mapInPandas(_describe_finely, "id long, tokens array<int>")
        apart, large = _by_size(connected(_candidates(cut_lineage(fine).dropDuplicates(["id"]), FINE_ENOUGH, FINE_DEPTH)))
        whole = whole.unionByName(apart)
    links = _compare(rows, whole)
    if not large.isEmpty():
        links = links.unionByName(_compare_large(rows, large, sets))
    groups = connected(links)
    of_set = sets.join(groups, "id", "left").select("same", F.coalesce("root", "id").alias("root"))
    component = F.when(F.col("n") > 0, F.coalesce("root", "id")).otherwise(F.col("id"))
    return (described.select("id", "n", "same").join(of_set, "same", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.col("component_id").isNull())))
