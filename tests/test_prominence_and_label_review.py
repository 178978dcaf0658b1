"""Names ranked by a random walk, and labels that a text's words speak against, against plain versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from lectern.operators.label_review import suspect_labels
from lectern.operators.network import prominence

PAIRS = "entity_a string, entity_b string, n_texts bigint"


def test_prominence_equals_the_solved_network(spark):
    pairs = [("ANA", "BO", 9), ("ANA", "CY", 2), ("BO", "CY", 4), ("CY", "DOT", 1), ("CY", "EVE", 1), ("FAY", "GUS", 7)]
    names = sorted({x for a, b, _ in pairs for x in (a, b)})
    w = np.zeros((len(names), len(names)))
    for a, b, n in pairs:
        w[names.index(a), names.index(b)] = w[names.index(b), names.index(a)] = n
    walk = (w / w.sum(1, keepdims=True)).T
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * walk, np.full(len(names), 0.15 / len(names)))
    got = {r.entity: r.prominence for r in prominence(spark.createDataFrame(pairs, PAIRS)).collect()}
    assert sorted(got) == names
    assert [got[x] for x in names] == pytest.approx(list(want), rel=1e-6)
    assert sum(got.values()) == pytest.approx(1) and got["DOT"] == pytest.approx(got["EVE"], rel=1e-9)


def test_no_pairs_give_no_names(spark):
    assert prominence(spark.createDataFrame([], PAIRS)).collect() == []


def _plainly(rows):
    """Each row judged by a model counted anew from all rows with another text."""
    universes, out = ("got", "lotr", "hp"), {}
    bag = {t: set(re.findall(r"[^\W_]+", t.upper())) for _, t, _ in rows}
    known = set().union(*bag.values())
    for i, text, label in rows:
        others = [(bag[t], u) for _, t, u in rows if t != text]
        scores = {}
        for u in universes:
            mine = [b for b, v in others if v == u]
            seen = Counter(w for b in mine for w in b)
            total = sum(seen.values()) + 0.05 * len(known)
            if mine and bag[text]:
                scores[u] = math.log(len(mine)) + sum(math.log((seen[w] + 0.05) / total) for w in bag[text])
        best = max(scores, key=scores.get, default=None)
        if best and best != label:
            out[i] = (label, best)
    return out


def test_suspect_labels_equal_a_model_without_the_text(spark):
    """Made up for the test: copies with different labels, a wrong label, a text without words."""
    rows = [("1", "dragon wall raven", "got"), ("2", "wall raven crow", "got"), ("3", "raven dragon throne", "got"),
            ("4", "ring shire elf", "lotr"), ("5", "elf ring dwarf", "lotr"), ("6", "shire dwarf ring", "hp"),
            ("7", "wand owl spell", "hp"), ("8", "owl spell broom", "hp"), ("9", "wand broom spell owl", "got"),
            ("10", "wand owl spell", "lotr"), ("11", "...", "got")]
    schema = "id string, text string, label string"

    def found(rows):
        return {r.id: (r.universo_literario, r.suggested) for r in suspect_labels(spark.createDataFrame(rows, schema)).collect()}

    got = found(rows)
    assert got == _plainly(rows) and got["6"] == ("hp", "lotr") and got["9"] == ("got", "hp")
    relabelled = found([(i, t, "got" if i == "6" else u) for i, t, u in rows])
    assert relabelled["6"] == ("got", "lotr")
    assert found([]) == {}
