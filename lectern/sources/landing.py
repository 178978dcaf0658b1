"""Landing: validate each delivery, quarantine bad rows, write bronze snapshots.

A snapshot is one folder per load (``load_id=k``), written by one
distributed job.  A load with no valid rows writes no folder, so the
previous snapshot stays the current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.session import open_files

TEXT_COLUMNS = ["id", "text", "etl_created_at", "etl_source", "load_id"]
READ_COLUMNS = ["datetime", "readers", "text_id", "etl_created_at", "etl_source", "load_id"]
ENTITY_COLUMNS = ["name", "etl_created_at", "etl_source", "load_id"]


def valid_text() -> Column:
    """A text file is valid with a 40-digit lower-case hex id and a non-NULL text."""
    return F.coalesce(F.col("id").rlike("^[0-9a-f]{40}$"), F.lit(False)) & F.col("text").isNotNull()


def valid_read() -> Column:
    """A readership row is valid with hour, text id and a non-negative reader count."""
    return (
        F.col("datetime").isNotNull() & F.col("text_id").isNotNull()
        & F.col("readers").isNotNull() & (F.col("readers") >= 0)
    )


def valid_entity() -> Column:
    """Every line of the entity list is valid, blank or repeated ones included."""
    return F.lit(True)


def split_valid(df: DataFrame, predicate: Column, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid rows projected to ``columns``, invalid rows with all their columns)."""
    return df.where(predicate).select(*columns), df.where(~F.coalesce(predicate, F.lit(False)))


def land_texts(book_texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_valid(book_texts, valid_text(), TEXT_COLUMNS)


def land_reads(text_reads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows without the left-over export index; invalid rows go to quarantine."""
    return split_valid(text_reads, valid_read(), READ_COLUMNS)


def land_entities(entity_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_valid(entity_names, valid_entity(), ENTITY_COLUMNS)


LANDERS = {"texts": land_texts, "reads": land_reads, "entities": land_entities}
VALID = {"texts": valid_text, "reads": valid_read, "entities": valid_entity}


def write_snapshots(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one snapshot folder per load under ``path``.

    Dynamic partition overwrite replaces only the loads present in ``df``,
    so re-landing a load is idempotent and other loads stay untouched.  A task
    keeps the files of several loads open, so it need not sort its rows first.
    """
    with open_files(df.sparkSession, 32):
        (df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
           .partitionBy("load_id").parquet(path))


def read_snapshots(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All landed snapshots under ``path`` with ``load_id`` restored as a column."""
    return spark.read.option("basePath", path).parquet(path).select(*columns)


def land_status(inputs: dict[str, DataFrame], landed: dict[str, DataFrame]) -> DataFrame:
    """One row per (load_id, source): rows delivered, rows landed, and whether a snapshot was written.

    Every load present in any source gets a row for every source (0 when absent).
    """
    parts = []
    for source, df in inputs.items():
        rows_in = df.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows_in"))
        rows_landed = landed[source].groupBy("load_id").agg(F.count(F.lit(1)).alias("rows_landed"))
        parts.append(
            rows_in.join(rows_landed, "load_id", "full_outer").withColumn("source", F.lit(source))
        )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    loads = counts.select("load_id").distinct()
    sources = [F.lit(s) for s in inputs]
    grid = loads.select("load_id", F.explode(F.array(*sources)).alias("source"))
    out = grid.join(counts, ["load_id", "source"], "left")
    return out.select(
        "load_id", "source",
        F.coalesce("rows_in", F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce("rows_landed", F.lit(0)).cast("bigint").alias("rows_landed"),
        (F.coalesce("rows_landed", F.lit(0)) > 0).alias("landed"),
    )


# Validation rules by source: (rule name, predicate that marks a failing row).
RULES = {
    "texts": [
        ("null_text", lambda: F.col("text").isNull()),
        ("bad_id", lambda: ~F.coalesce(F.col("id").rlike("^[0-9a-f]{40}$"), F.lit(False))),
    ],
    "reads": [
        ("null_datetime", lambda: F.col("datetime").isNull()),
        ("null_text_id", lambda: F.col("text_id").isNull()),
        ("null_readers", lambda: F.col("readers").isNull()),
        ("negative_readers", lambda: F.coalesce(F.col("readers") < 0, F.lit(False))),
    ],
    "entities": [],
}


def rule_counts(df: DataFrame, source: str) -> DataFrame:
    """Rows failing each validation rule of ``source``, per load: load_id, source, rule, n_rows."""
    rules = RULES[source]
    if not rules:
        return df.sparkSession.createDataFrame([], "load_id bigint, source string, rule string, n_rows bigint")
    counts = df.groupBy("load_id").agg(*[F.count_if(p()).alias(name) for name, p in rules])
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("n_rows"))
                                  for name, _ in rules]))
    out = counts.select("load_id", F.lit(source).alias("source"), stacked.alias("r"))
    return out.select("load_id", "source", "r.rule", "r.n_rows").where(F.col("n_rows") > 0)
