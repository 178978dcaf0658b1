"""A Merkle tree over a table: one hash for all rows, and for each row a short proof that it is in there.

Rows of a group ascend by key.  Where a row comes is told without sorting: keys
are marked in bitmaps of 64, empty ones left out, which are merged by group.
A directory sums up their set bits, level by level, so a row's place is the
count before its bitmap plus the bits below its own.  Nodes then meet by the
slot they fill in the array of their parent, level by level, first within each group, then
over all groups.  DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.dimension import assign_surrogate_keys
from lectern.session import cut_lineage

#: Children of a node.
WIDTH = 16
#: Each level of the directory adds up to 2 ** LEVEL_BITS counts in one window; the levels cover all keys.
LEVEL_BITS, LEVELS = 20, 3
PATH = "array<struct<before:string,after:string>>"


def leaf(*values: Column) -> Column:
    """Hash of a row's values in order: ``-`` for NULL, else the number of UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _directory(words: DataFrame) -> DataFrame:
    """How many rows of a group come before each bitmap: ``tree``, ``given``, ``word``, ``first``.

    Counts before each bitmap are taken among those whose keys share all but
    their last bits, then before all of these among those that share fewer.
    """
    up = F.shiftright("word", LEVEL_BITS)
    level, counted = words.select("tree", "given", "word", "n"), []
    for i in range(LEVELS):
        shared = ["tree", "given", up] if i < LEVELS - 1 else ["tree"]
        order = ["word"] if i < LEVELS - 1 else ["given", "word"]
        before = F.sum("n").over(Window.partitionBy(*shared).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
        counted.append(level.select("tree", "given", "word", F.coalesce(before, F.lit(0)).alias("first")))
        level = level.groupBy("tree", "given", up.alias("word")).agg(F.sum("n").alias("n"))
    total = counted.pop()
    while counted:
        above = total.select("tree", "given", F.col("word").alias("up"), F.col("first").alias("more"))
        total = (counted.pop().withColumn("up", up).join(above, ["tree", "given", "up"])
                 .select("tree", "given", "word", (F.col("first") + F.col("more")).alias("first")))
    return total


def ranked(rows: DataFrame) -> DataFrame:
    """Add ``slot``, how many rows of the same ``tree`` come before by ``key``, and ``size``, the rows of that tree.

    NULL keys come first, in an order of their ``hash``.  Rows of equal keys
    come in the order of ``hash``; only these are sorted, with rows of nearby keys.
    """
    given = F.col("key").isNotNull()
    at = rows.withColumns({"given": given, "place": F.coalesce(F.col("key").cast("long"), F.xxhash64("hash"))})
    at = at.withColumn("word", F.shiftright("place", 6))
    mark = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = cut_lineage(at.groupBy("tree", "given", "word").agg(F.bit_or(mark).alias("bits"), F.count("*").alias("n")))
    directory = (words.join(_directory(words), ["tree", "given", "word"])
                 .join(words.groupBy("tree").agg(F.sum("n").alias("size")), "tree"))
    held = cut_lineage(at.join(directory, ["tree", "given", "word"]))
    alone = F.bit_count("bits") == F.col("n")
    below = F.expr("bit_count(bits & ~shiftleft(-1L, cast(place & 63 as int)))")
    order = F.row_number().over(Window.partitionBy("tree", "given", "word").orderBy("place", "hash")) - 1
    return (held.where(alone).withColumn("slot", F.col("first") + below)
            .unionByName(held.where(~alone).withColumn("slot", F.col("first") + order)).select(*rows.columns, "slot", "size"))


def _hashes(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda x: x["hash"]), "")


def _grow(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of up to ``WIDTH`` nodes on each level, and each tree's top; ``most`` nodes are in the largest tree."""
    levels = []
    while True:
        slots = F.array_sort(F.collect_list(F.struct((F.col("slot") % WIDTH).cast("int").alias("at"), "hash", "row")), lambda a, b: a["at"] - b["at"])
        runs = cut_lineage(nodes.groupBy("tree", "size", F.floor(F.col("slot") / WIDTH).alias("slot")).agg(slots.alias("nodes")))
        levels.append(runs)
        joined = _hashes(F.col("nodes"))
        nodes = runs.select("tree", "slot", F.ceil(F.col("size") / WIDTH).alias("size"),
                            F.when(F.col("size") > 1, F.sha2(joined, 256)).otherwise(joined).alias("hash"), F.lit(None).cast("int").alias("row"))
        most = -(-most // WIDTH)
        if most <= 1:
            return levels, nodes.select("tree", "hash")


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """From the tops (``tree``, ``path``, further columns) down to the lowest nodes: their ``hash``, ``row`` and whole ``path``."""
    others = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("slot", F.lit(0).cast("long"))
    for runs in reversed(levels):
        side = lambda keep: _hashes(F.filter("nodes", keep))
        step = F.struct(side(lambda x: x["at"] < F.col("node.at")).alias("before"), side(lambda x: x["at"] > F.col("node.at")).alias("after"))
        above = (runs.join(above, ["tree", "slot"]).withColumn("node", F.explode("nodes"))
                 .select("tree", (F.col("slot") * WIDTH + F.col("node.at")).alias("slot"), *others, "node.hash", "node.row",
                         F.when(F.col("size") > 1, F.concat(F.array(step), "path")).otherwise(F.col("path")).alias("path")))
        lowest, above = above, above.drop("hash", "row")
    return lowest


def build(rows: DataFrame, group: str = "source", key: str = "doc_id", hashed: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that carry their hash in ``hashed``.

    While a group has several nodes, every ``WIDTH`` neighbours become the hash
    of theirs; the groups' tops, ordered by group with NULL first, do so likewise.
    ``path`` has what stands before and after a row's node on each level.
    Rows of one group ascend by ``key``, an integer, with NULL first; equal
    keys are told apart by their hashes, and repeated rows are leaves of
    their own.  An empty table has no tree.  Columns of the added names are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("subroot", "root", "path")
    shape = rows.withColumns({"subroot": F.lit("").cast("string"), "root": F.lit("").cast("string"), "path": F.array().cast(PATH)}).schema
    # A group's name in the tree is never NULL, and keeps the order of groups.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = cut_lineage(ranked(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(hashed).alias("hash"), F.struct(*rows.columns).alias("row"))))
    most = leaves.agg(F.max("size")).first()[0]
    if most is None:
        return spark.createDataFrame([], shape)
    levels, tops = _grow(leaves, most)
    numbered = cut_lineage(assign_surrogate_keys(tops.withColumn("all", F.lit("")), order_load="all", order_id="tree"))
    n = numbered.count()
    groups, top = _grow(numbered.select(F.lit("").alias("tree"), (F.col("sk") - 1).alias("slot"), F.lit(n).cast("long").alias("size"), "hash",
                                        F.struct("tree").alias("row")), n)
    root = F.lit(top.first()["hash"])
    above = _descend(groups, top.select("tree", F.array().cast(PATH).alias("path")))
    found = _descend(levels, above.select("row.tree", "path", F.col("hash").alias("subroot")))
    return found.select("row.*", "subroot", root.alias("root"), "path")


def fold(hashed: Column, path: Column) -> Column:
    """The root that a leaf with this hash leads to along a row's path."""
    return F.aggregate(path, hashed, lambda own, x: F.sha2(F.concat(x["before"], own, x["after"]), 256))


def siblings(path: Column) -> Column:
    """The hashes along a path, joined from the leaf upwards, left to right."""
    return F.array_join(F.transform(path, lambda x: F.concat(x["before"], x["after"])), "")
