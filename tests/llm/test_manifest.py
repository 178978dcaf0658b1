"""The Merkle tree against one built by a plain loop, on rows made up for the tests."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from lectern.llm import manifest, queries


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_tree(rows):
    """Leaf hash -> (subroot, root, siblings) of rows (source, id, hash) without repeats."""
    groups = {}
    for source, key, own in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(source, []).append(own)
    trees = [plain_levels(g) for g in groups.values()]
    top = plain_levels([t[-1][0] for t in trees])
    out = {}
    for g, tree in enumerate(trees):
        for i, own in enumerate(tree[0]):
            beside = []
            for levels, at in ((tree, i), (top, g)):
                for level in levels[:-1]:
                    run = level[at // 16 * 16:at // 16 * 16 + 16]
                    beside += run[:at % 16] + run[at % 16 + 1:]
                    at //= 16
            out[own] = (tree[-1][0], top[-1][0], "".join(beside))
    return out


@pytest.mark.parametrize("sources, n", [(("a",), 1), (("a", None, "", "é", "Z"), 300), (tuple(map(str, range(40))), 3)])
def test_proofs_equal_a_plain_tree(spark, sources, n):
    rows = [(s, (i * 7919 - 50_000) * (1 << 40 if i % 5 == 0 else 1), sha(str(s), str(i))) for s in sources for i in range(n)]
    rows += [(sources[0], rows[0][1], sha("same id"))]
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumns({"root": F.lit("old"), "slot": F.lit(1), "node": F.lit(2)})
    built = manifest.build(table)
    got = built.select("leaf", "subroot", "root", manifest.siblings(F.col("path")), manifest.fold(F.col("leaf"), F.col("path")), "slot").collect()
    want = plain_tree(rows)
    assert {r[0]: tuple(r[1:4]) for r in got} == want and len(got) == len(rows)
    assert all(r[4] == r["root"] and r["slot"] == 1 for r in got)


def test_missing_ids_repeated_rows_and_no_rows(spark):
    rows = [("a", None, sha("x")), ("a", None, sha("y")), (None, 1, sha("z")), (None, 1, sha("z")), ("a", 5, sha("w"))]
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string")
    built = manifest.build(table).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path")))
    assert built.count() == 5 and built.where("folded = root").count() == 5 and built.select("root").distinct().count() == 1
    assert manifest.build(table.limit(0)).columns == ["source", "doc_id", "leaf", "subroot", "root", "path"]


def test_leaf_keeps_values_apart(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a long, b string, c string, d string")
    assert row.select(manifest.leaf(*map(F.col, "abcd"))).first()[0] == sha("2:12", "-", "2:é", "0:")


def test_documents_changed_in_letter_case_fail(spark, small_dir):
    rows = queries.document_manifest(spark, small_dir).toPandas()
    texts = queries.table(spark, small_dir, "documents").toPandas().set_index("doc_id").text.reindex(rows.doc_id)

    changed = [zlib.crc32(str(i).encode()) % 5 == 0 and isinstance(t, str) and any("A" <= c <= "Z" for c in t) for i, t in zip(rows.doc_id, texts)]
    assert any(changed) and list(~rows.verified) == changed
