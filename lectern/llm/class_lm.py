"""Class-based bigram language model: words belong to classes, classes follow each other.

A word's probability is that of its class after the previous word times its own
share of the class.  Exchange clustering moves each word to the class under
which the text is likeliest.  It begins with frequent words one by one and all
others together with those that share their ending; these classes tell what
stands before a word.  Then every word, however rare, moves by what it follows.
Words never seen get the class of their ending.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from lectern.session import cut_lineage

#: Words that begin one by one, groups of others by ending, and classes.
SINGLE, ENDINGS, CLASSES = 1535, 512, 64
KINDS = 1 + SINGLE + ENDINGS
ROUNDS = 4
#: Most times that all words move together.
MOVES = 3
#: Most words whose counts travel with the tasks; the others' are joined.
CARRIED = 150_000
KEPT_WORDS = 500_000
#: What scoring adds to a row before the joined words are counted in.
ADDED = pa.schema([("n_tokens", pa.int64()), ("_known", pa.int64()), ("_logs", pa.float64()), ("_moves", pa.float64()),
                   ("_rare", pa.list_(pa.binary())), ("_left", pa.list_(pa.int32())), ("_right", pa.list_(pa.int32()))])


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


class _Endings(dict):
    """The kind of all words with the same last two bytes that don't begin on their own."""

    def __missing__(self, ending: bytes) -> int:
        self[ending] = kind = 1 + SINGLE + zlib.crc32(ending) % ENDINGS
        return kind


class _Places(dict):
    """Numbers the carried words; any other word gives -1."""

    def __missing__(self, word: bytes) -> int:
        return -1


@dataclass
class ClassModel:
    words: list[bytes]  # the carried ones, most frequent first
    counts: np.ndarray
    word_class: np.ndarray  # theirs
    vocabulary: DataFrame  # word, n, class: every training word
    kinds: dict[bytes, int]  # of the words that began one by one; others have their ending's
    total: int  # training tokens, ends included
    distinct: int
    ends: int
    kind_class: np.ndarray  # where words began: their class for the word after them, and that of words never seen
    steps: np.ndarray  # log10 of a class after a class
    class_room: np.ndarray  # log10 of what a class's word counts, each plus one, are divided by


def exchange(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """A class for each kind, from how often kinds follow each other; kind 0 keeps class 0 for itself.

    Begins with classes dealt out by frequency.  Each kind in turn moves to
    where the likelihood of the class pairs is highest, until none moves.
    """
    n = len(pairs)
    own = np.zeros(n, np.int64)
    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    order = order[order != 0]
    own[order] = np.arange(n - 1) % (classes - 1) + 1
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member
    table = member.T @ after

    def worth(x):
        return x * np.log(np.maximum(x, 1.0))

    for _ in range(rounds):
        moved = 0
        for w in order:
            if not after[w].any() and not before[w].any():
                continue
            a, self_ = own[w], pairs[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[a] -= self_
            left[a] -= self_
            table[a] -= right
            table[:, a] -= left
            table[a, a] -= self_
            row, column = table.sum(1), table.sum(0)
            gain = ((worth(table + right) - worth(table)).sum(1) + (worth(table + left[:, None]) - worth(table)).sum(0))
            inner = np.diag(table)
            gain += worth(inner + right + left + self_) - worth(inner + right) - worth(inner + left) + worth(inner)
            out, in_ = right.sum() + self_, left.sum() + self_
            gain -= worth(row + out) - worth(row) + worth(column + in_) - worth(column)
            gain[0] = -np.inf
            b = int(gain.argmax()) if gain.max() > gain[a] + 1e-9 else a
            table[b] += right
            table[:, b] += left
            table[b, b] += self_
            if b != a:
                moved += 1
                own[w] = b
                for sums, source in ((after, pairs[:, w]), (before, pairs[w])):
                    sums[:, a] -= source
                    sums[:, b] += source
        if not moved:
            break
    return own


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: Counter = Counter()
    for b in batches:
        for x in b["text"]:
            held.update(tokens(x))
            if len(held) > KEPT_WORDS:
                yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                held.clear()
    yield pd.DataFrame({"word": list(held), "n": list(held.values())})


def _worth(table: np.ndarray) -> np.ndarray:
    """What it adds to the text's log likelihood that a word after one class belongs to another."""
    return np.log(table + 0.1) - np.log(table.sum(0) + 1)


def _choose(at: pd.Series, n: pd.Series, worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often words follow each class, and the class that suits each word best; class 0 is kept for ends."""
    held = np.zeros((len(at), CLASSES))
    for i, (classes, times) in enumerate(zip(at, n)):
        held[i, classes] = times
    return held, (held @ worth)[:, 1:].argmax(1) + 1


def _move_all(followed: DataFrame, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Move every word to its best class, again and again as long as the text gets likelier.

    ``followed`` has ``at`` and ``n`` for each word: the classes it follows and how
    often; ``table`` begins with how often classes follow each other.  A word's
    class depends on nothing but its own counts and what the classes are worth,
    so only these are kept from move to move.  Result: the worth, and the table.
    """
    def likelihood(table: np.ndarray) -> float:
        return (table * np.log(np.maximum(table, 1))).sum() - (table.sum(0) * np.log(np.maximum(table.sum(0), 1))).sum()

    best, ends = None, table[:, 0]
    for _ in range(MOVES):
        worth = _worth(table)

        def count(batches: Iterator[pd.DataFrame], worth: np.ndarray = worth) -> Iterator[pd.DataFrame]:
            sums = np.zeros((CLASSES, CLASSES))
            for b in batches:
                if len(b):
                    held, to = _choose(b["at"], b["n"], worth)
                    np.add.at(sums, to, held)
            to, at = np.nonzero(sums)
            yield pd.DataFrame({"at": at, "to": to, "n": sums[to, at].astype(np.int64)})

        table = np.zeros((CLASSES, CLASSES))
        table[:, 0] = ends
        for r in followed.select("at", "n").mapInPandas(count, "at int, to int, n long").groupBy("at", "to").agg(F.sum("n").alias("n")).collect():
            table[r["at"], r["to"]] = r["n"]
        if best is not None and likelihood(table) <= likelihood(best[1]):
            break
        best = worth, table
    return best


def fit(docs: DataFrame, text: str = "text") -> ClassModel:
    """Learn from every word of ``docs``; an end follows each text and counts as a token.

    The driver sees at most ``CARRIED`` words with their counts and classes and
    ``KINDS ** 2`` pair counts, whatever the number of texts.  NULL texts
    count as empty ones.
    """
    rows = docs.select(F.col(text).alias("text"))
    vocabulary = cut_lineage(rows.mapInPandas(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    levels = sorted(((r["n"], r["count"]) for r in vocabulary.groupBy("n").count().collect()), reverse=True)
    least, held = None, 0
    for n, count in levels:
        held += count
        if held > CARRIED:
            break
        least = n
    known = vocabulary.where(F.col("n") >= least).toArrow().to_pylist() if least is not None else []
    known.sort(key=lambda r: (-r["n"], r["word"]))
    words = [bytes(r["word"]) for r in known]
    kinds = {w: i for i, w in enumerate(words[:SINGLE], 1)}

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        alone, ends = kinds.get, _Endings()
        sums, waiting, size = np.zeros(KINDS * KINDS, np.int64), [], 0

        def settle():
            if waiting:
                line = np.concatenate([*waiting, [0]])
                np.add(sums, np.bincount(line[:-1] * KINDS + line[1:], minlength=len(sums)), out=sums)
                waiting.clear()

        for b in batches:
            for x in b["text"]:
                found = tokens(x)
                waiting.append(np.array([0, *(alone(w) or ends[w[-2:]] for w in found)], np.int64))
                size += len(found) + 1
                if size > 1_000_000:
                    settle()
                    size = 0
        settle()
        there = np.flatnonzero(sums)
        yield pd.DataFrame({"pair": there, "n": sums[there]})

    found = rows.mapInPandas(count_pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(KINDS * KINDS)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(KINDS, KINDS)
    own = exchange(pairs)

    def count_followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each word follows each class, a row for each word."""
        places: dict[bytes, int] = {b"": 0}
        waiting: list[int] = [0]
        alone, ends = kinds.get, _Endings()

        def settle() -> pa.RecordBatch:
            met = list(places)
            after = own[np.array([0, *(alone(w) or ends[w[-2:]] for w in met[1:])])]
            line = np.array(waiting, np.int64)
            pair, n = np.unique(line[1:] * CLASSES + after[line[:-1]], return_counts=True)
            first = np.searchsorted(pair, CLASSES)  # ends are counted already
            place, at, n = pair[first:] // CLASSES, pair[first:] % CLASSES, n[first:]
            begin = np.searchsorted(place, np.arange(1, len(met) + 1)).astype(np.int32)
            listed = [pa.ListArray.from_arrays(begin, pa.array(x)) for x in (at.astype(np.int32), n)]
            return pa.RecordBatch.from_arrays([pa.array(met[1:], pa.binary()), *listed], names=["word", "at", "n"])

        for b in batches:
            for x in b.column(0).to_pylist():
                waiting.extend([places.setdefault(w, len(places)) for w in tokens(x)])
                waiting.append(0)
                if len(waiting) > 1_000_000:
                    yield settle()
                    places, waiting = {b"": 0}, [0]
        yield settle()

    member = np.eye(CLASSES)[own]
    # One exchange by word serves both sums.
    followed = cut_lineage(rows.mapInArrow(count_followed, "word binary, at array<int>, n array<long>").repartition("word")
                           .select("word", F.inline(F.arrays_zip("at", "n"))).groupBy("word", "at").agg(F.sum("n").alias("n"))
                           .groupBy("word").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n")))
    worth, table = _move_all(followed, member.T @ pairs @ member)

    def settle_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                held, to = _choose(b["at"], b["n"], worth)
                yield pd.DataFrame({"word": b["word"], "n": held.sum(1).astype(np.int64), "class": to})

    vocabulary = cut_lineage(followed.mapInPandas(settle_words, "word binary, n long, class int"))
    spread = np.zeros(CLASSES)
    for r in vocabulary.groupBy("class").count().collect():
        spread[r["class"]] = r["count"]
    distinct = int(spread.sum()) + 1
    spread[0] += 1
    of = {}
    if least is not None:
        found = vocabulary.where(F.col("n") >= least).select("word", "class").toArrow()
        of = dict(zip(found["word"].to_pylist(), found["class"].to_pylist()))
    ends = int(pairs[0].sum())
    return ClassModel(words, np.array([r["n"] for r in known], np.int64), np.array([of[w] for w in words], np.int64), vocabulary, kinds,
                      int(pairs.sum()), distinct if ends else 0, ends, own,
                      np.log10((table + 1) / (table.sum(1, keepdims=True) + CLASSES)),
                      np.log10(table.sum(0) + spread + 1))


def score(docs: DataFrame, model: ClassModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text and its end under
    the model, ``base_score`` that under single words' counts plus one.  A
    word never seen counts as one of its ending's class.  ``text`` is dropped,
    other columns pass through; NULL is an empty text, repeated rows stay.
    """
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    words, counts, own, steps, room = model.words, model.counts, model.kind_class, model.steps, model.class_room
    ends, model_classes, kinds = model.ends, model.word_class, model.kinds

    def before(words: Iterable[bytes], ends: _Endings) -> np.ndarray:
        """The words' classes for those after them."""
        return own[np.array([kinds.get(w) or ends[w[-2:]] for w in words], np.int64)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _Places(zip(words, range(len(words))))
        classes = np.append(model_classes, 0)
        ends_of = _Endings()
        follow = np.append(before(words, ends_of), 0)
        logs = np.append(np.log10(counts + 1.0), 0.0)
        for b in batches:
            out = []
            for x in b.column(b.num_columns - 1).to_pylist():
                found = tokens(x)
                at = np.fromiter(map(places.__getitem__, found), np.int64, len(found))
                rare = np.flatnonzero(at < 0)
                others = [found[i] for i in rare.tolist()]
                number: dict[bytes, int] = {}
                right = np.append(classes[at], 0)
                place = np.array([number.setdefault(w, len(number)) for w in others], np.int64)
                right[rare] = -1 - place
                left = np.append(0, follow[at])
                left[rare + 1] = before(number, ends_of)[place]
                sure = right >= 0
                out.append((len(found) + 1, len(found) - len(rare) + (ends > 0), logs[at].sum() + np.log10(ends + 1.0),
                            steps[left[sure], right[sure]].sum() - room[right[sure]].sum(), list(number), left[~sure], -1 - right[~sure]))
            new = [pa.array(x, f.type) for x, f in zip(zip(*out), ADDED)] if out else [pa.array([], f.type) for f in ADDED]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *new], names=[*b.schema.names[:-1], *ADDED.names])

    rows = docs.select(F.monotonically_increasing_id().alias("_row"), *[c for c in docs.columns if c != text], F.col(text).alias("_text"))
    schema = T.StructType([*rows.schema.fields[:-1], *from_arrow_schema(ADDED).fields])
    scored = cut_lineage(rows.mapInArrow(run, schema))
    listed = scored.where(F.size("_rare") > 0)
    known = (listed.select("_row", F.posexplode("_rare").alias("at", "word")).join(model.vocabulary, "word")
             .groupBy("_row").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n"), F.collect_list("class").alias("class")))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ends_of = _Endings()
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                of, n = before(map(bytes, r.rare), ends_of), np.zeros(len(r.rare))
                if r.at is not None:
                    of[r.at], n[r.at] = r.kind, r.n
                n, right = n[r.right], of[r.right]
                out.append((r.row, int((n > 0).sum()), float(np.log10(n + 1).sum()), float(steps[r.left, right].sum() - room[right].sum())))
            yield pd.DataFrame(out, columns=["_row", "_more", "_more_logs", "_more_moves"])

    sums = (listed.join(known, "_row", "left")
            .select(F.col("_row").alias("row"), F.col("_rare").alias("rare"), F.col("_left").alias("left"),
                    F.col("_right").alias("right"), "at", "n", F.col("class").alias("kind"))
            .mapInPandas(add, "_row long, _more long, _more_logs double, _more_moves double"))
    logs = F.col("_logs") + F.coalesce("_more_logs", F.lit(0.0))
    return (scored.drop("_rare", "_left", "_right").join(sums, "_row", "left")
            .withColumns({"n_known": F.col("_known") + F.coalesce("_more", F.lit(0)), "train_tokens": F.lit(model.total).cast("long"),
                          "base_score": logs - F.col("n_tokens") * F.log10(F.lit(float(model.total + model.distinct + 1))),
                          "score": logs + F.col("_moves") + F.coalesce("_more_moves", F.lit(0.0))})
            .drop("_row", "_known", "_logs", "_moves", "_more", "_more_logs", "_more_moves"))
