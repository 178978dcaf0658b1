"""The three literary universes and their class indexes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class index order of the classifier: 0 = got, 1 = lotr, 2 = hp.
UNIVERSES = ("got", "lotr", "hp")


def decode_label(index) -> Column:
    """Zero-based class index to its universe label; NULL for anything else."""
    idx = F.col(index) if isinstance(index, str) else index
    expr = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(UNIVERSES))):
        expr = F.when(idx == i, F.lit(name)).otherwise(expr)
    return expr


def encode_label(label) -> Column:
    """Universe label to its class index as a double (for MLlib); NULL when unknown."""
    lab = F.col(label) if isinstance(label, str) else label
    expr = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(UNIVERSES))):
        expr = F.when(lab == name, F.lit(float(i))).otherwise(expr)
    return expr
