"""Byte-level BPE over whole texts, long ones in overlapping chunks.

Texts up to ``CHUNK`` characters are encoded where they lie.  Longer ones are
cut into chunks that overlap by ``OVERLAP`` characters and spread over tasks;
each chunk is split into pre-tokens on its own.  A chunk may begin inside a
pre-token, but once it shares a boundary with the chunk before it, all later
ones agree, so the two are joined at the first shared boundary.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Split pattern that the published rank files go with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 65_536, 2_048
#: Characters that the pattern may look at beyond a match's end.
AHEAD = 3


def codec(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content."""
    table = {base64.b64decode(a): int(b) for a, b in (x.split() for x in ranks.splitlines() if x)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def read_ranks(path: str) -> bytes:
    return Path(path).read_bytes()


def encode(docs: DataFrame, ranks: bytes, text: str = "text", out: str = "ids") -> DataFrame:
    """Add the token ids of every whole text (NULL counts as empty, which has none).

    Other columns pass through, one named like the new one is replaced;
    repeated rows stay.  ``ranks`` is the content
    of a rank file, under a megabyte, and travels with the tasks.
    """
    docs = docs.drop(out)
    blank = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    short = blank.where(F.length("_text") <= CHUNK)
    long = blank.where(F.length("_text") > CHUNK).withColumn("_key", F.sha2("_text", 256))
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = codec(ranks)
        for b in batches:
            ids = [enc.encode_to_numpy(x.as_py(), disallowed_special=()) for x in b.column(b.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], _lists(ids)], names=[*b.schema.names[:-1], out])

    joined = _long_ids(long.select("_key", "_text"), ranks).withColumnRenamed("ids", out)
    return short.mapInArrow(whole, schema).unionByName(long.drop("_text").join(joined, "_key").drop("_key"))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    flat = np.concatenate(rows).astype(np.int32) if rows else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def boundaries(text: str) -> list[int]:
    """Where the pre-tokens of a text begin, and its end."""
    return [m.start() for m in regex.finditer(PATTERN, text)] + [len(text)]


def _long_ids(long: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of each distinct long text, by its key."""
    starts = F.expr(f"sequence(0, length(_text) - 1, {CHUNK})")
    chunks = (long.dropDuplicates(["_key"]).select("_key", "_text", F.explode(starts).alias("at"))
              .select("_key", "at", F.expr(f"substring(_text, at + 1, {CHUNK + OVERLAP})").alias("chunk"))
              .repartition(F.col("_key"), F.col("at")))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc, known = codec(ranks), {}
        for b in batches:
            rows = []
            for text in b["chunk"]:
                cuts = boundaries(text)
                ids = []
                for i, j in zip(cuts, cuts[1:]):
                    if (x := text[i:j]) not in known:
                        if len(known) > 200_000:
                            known.clear()
                        known[x] = enc.encode_ordinary(x)
                    ids.append(known[x])
                rows.append((cuts, [len(x) for x in ids], [t for x in ids for t in x]))
            yield b.assign(cuts=[r[0] for r in rows], counts=[r[1] for r in rows], ids=[r[2] for r in rows])

    def stitch(group: pd.DataFrame) -> pd.DataFrame:
        rows = group.sort_values("at")
        ids = join_chunks([(int(r.at_), r.chunk, r.cuts, r.counts, r.ids)
                           for r in rows.rename(columns={"at": "at_"}).itertuples()])
        if ids is None:
            ids = codec(ranks).encode_ordinary("".join(x[:CHUNK] for x in rows["chunk"]))
        return pd.DataFrame({"_key": [rows["_key"].iloc[0]], "ids": [np.asarray(ids, np.int32)]})

    found = chunks.mapInPandas(
        pieces, "_key string, at int, chunk string, cuts array<int>, counts array<int>, ids array<int>")
    return found.groupBy("_key").applyInPandas(stitch, "_key string, ids array<int>")


def join_chunks(chunks: list[tuple]) -> np.ndarray | None:
    """Ids of a text from its chunks (start, text, piece boundaries, ids per piece, ids), in order.

    None if two neighbours share no boundary, as when one pre-token spans the overlap.
    """
    out, begin = [], 0
    for k, (at, text, cuts, counts, ids) in enumerate(chunks):
        cuts = np.asarray(cuts, np.int64) + at
        offsets = np.concatenate([[0], np.cumsum(np.asarray(counts, np.int64))])
        if k + 1 < len(chunks):
            safe = cuts[cuts <= at + len(text) - AHEAD]
            shared = np.intersect1d(safe, np.asarray(chunks[k + 1][2], np.int64) + chunks[k + 1][0])
            shared = shared[shared >= begin]
            if not len(shared):
                return None
            end = int(shared[0])
        else:
            end = at + len(text)
        i, j = np.searchsorted(cuts, [begin, end])
        out.append(np.asarray(ids, np.int32)[offsets[i]:offsets[j]])
        begin = end
    return np.concatenate(out)


def decode(docs: DataFrame, ranks: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that ``ids`` stand for, joined (NULL ids give none)."""
    docs = docs.drop(out)
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.BinaryType())])
    place = docs.columns.index(ids)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = codec(ranks)
        for b in batches:
            rows = b.column(place)
            raw = [enc.decode_bytes(x.values.to_pylist() if x.is_valid else []) for x in rows]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(raw, pa.binary())], names=[*b.schema.names, out])

    return docs.mapInArrow(whole, schema)
