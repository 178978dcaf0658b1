"""Small column and counting helpers used when shaping layer tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replace_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Replace column ``name`` by ``expr``, moving it to the end (derive, drop, rename back)."""
    tmp = f"_{name}_new"
    return df.withColumn(tmp, expr).drop(name).withColumnRenamed(tmp, name)


def source_counts(sources: dict[str, DataFrame]) -> DataFrame:
    """Row count per named source in one DataFrame: source, rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("source"), "rows")
             for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
