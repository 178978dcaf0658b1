"""Landing of readership exports whose files differ in columns and types.

Every file's footer is read where Spark runs its tasks; files of one form are
then read together and brought to the types of the bronze snapshot.  A file
without a needed column, with two columns of one name, or that is no Parquet
is set aside whole; other files land all the same.
"""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from lectern.session import is_committed, touch_success
from lectern.sources.files import add_lineage
from lectern.sources.landing import READ_COLUMNS, valid_read

NEEDED = ("datetime", "readers", "text_id")


def _footer_reader():
    """Reads the column names and types of Parquet files; a function of its own, so that workers need not import this module."""
    def read(batches):
        from urllib.parse import quote

        from pyarrow import ArrowInvalid, fs, parquet

        for batch in batches:
            forms = []
            for path in batch["path"]:
                where = path if "://" in path else f"file://{path.removeprefix('file:')}"
                system, name = fs.FileSystem.from_uri(quote(where, safe="/:@"))
                try:
                    with system.open_input_file(name) as file:
                        forms.append(json.dumps([[c.name, str(c.type)] for c in parquet.read_schema(file)]))
                except ArrowInvalid:
                    forms.append(None)
            yield batch.assign(form=forms)

    return read


def file_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Each Parquet file below ``folder`` with its columns and their types as JSON (NULL if it can't be read): path, form."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
             .load(folder).select("path"))
    return files.mapInPandas(_footer_reader(), "path string, form string")


def fault(form: str | None) -> str | None:
    """Why files of this form can't land; None if they can."""
    if form is None:
        return "no Parquet file"
    names = Counter(name.lower() for name, _ in json.loads(form))
    missing = [c for c in NEEDED if c not in names]
    if missing:
        return f"lacks {', '.join(missing)}"
    twice = sorted(c for c, n in names.items() if n > 1)
    return f"has {', '.join(twice)} twice" if twice else None


def utc_timestamp(value: Column) -> Column:
    """A time without a zone, as text or as a Spark timestamp without one, taken as UTC; NULL if it is no time."""
    text = F.trim(value.cast("string"))
    return F.concat(text, F.when(text.rlike(r":.*(Z|[+-]\d\d:?\d\d)$"), "").otherwise("Z")).try_cast("timestamp")


def to_reads(rows: DataFrame) -> DataFrame:
    """Rows of one form with the columns and types of readership; ``delivered`` keeps them as they came, as JSON.

    A value that doesn't fit its type becomes NULL, which landing refuses.
    """
    named = {f.name.lower(): f for f in rows.schema}
    at = lambda c: F.col(f"`{named[c].name.replace('`', '``')}`")
    hour = at("datetime") if isinstance(named["datetime"].dataType, TimestampType) else utc_timestamp(at("datetime"))
    return rows.select(hour.alias("datetime"), at("readers").try_cast("bigint").alias("readers"), at("text_id").cast("string").alias("text_id"),
                       F.to_json(F.struct("*")).alias("delivered"), "_metadata")


def land_exports(spark: SparkSession, root: str, load_id: int, loaded_at: datetime, folder: str, source: Column | None = None) -> None:
    """Land the export files of one load below ``folder``; a load that has landed stays as it is.

    Writes under ``root``: ``bronze/reads`` (valid rows; no folder without
    any), ``quarantine/reads`` (invalid rows, also as delivered) and
    ``quarantine/exports`` (path of each file set aside, and why), each by
    ``load_id``.  ``source`` names each row's file, else its URI does.
    """
    done = f"{root}/_progress/land_exports/load_id={load_id}"
    if is_committed(spark, done):
        return
    # Spark keeps the path of every file it reads on its driver anyway.
    forms = file_forms(spark, folder).groupBy("form").agg(F.collect_list("path").alias("paths")).collect()
    aside = [(path, fault(f["form"])) for f in forms if fault(f["form"]) for path in f["paths"]]
    readable = [f["paths"] for f in forms if not fault(f["form"])]
    if aside:
        spark.createDataFrame(aside, "path string, reason string").write.mode("overwrite").parquet(f"{root}/quarantine/exports/load_id={load_id}")
    if readable:
        parts = [add_lineage(to_reads(spark.read.parquet(*paths)), loaded_at, source).drop("_metadata") for paths in readable]
        rows = reduce(DataFrame.unionByName, parts)
        valid = F.coalesce(valid_read(), F.lit(False))
        for table, kept in (("quarantine/reads", rows.where(~valid)), ("bronze/reads", rows.where(valid).select(*[c for c in READ_COLUMNS if c != "load_id"]))):
            if not kept.isEmpty():
                kept.write.mode("overwrite").parquet(f"{root}/{table}/load_id={load_id}")
    touch_success(spark, done)
