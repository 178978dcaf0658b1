"""File scans for the three raw formats, and the lineage columns landing adds.

* readership exports arrive as Parquet,
* each text is one pretty-printed JSON object per file,
* the entity list is a text file with one name per line.
"""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import quote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MALFORMED = "malformed"

def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet files under ``path`` read with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def scan_json_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One JSON object per file, possibly spread over many lines.

    Without ``multiLine`` a pretty-printed object silently becomes NULL rows.
    A file that is no JSON gives a row of NULLs with its content in
    ``malformed``, if ``schema`` has that column.
    """
    return (spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", MALFORMED).json(path))


def scan_text_lines(spark: SparkSession, path: str, column: str = "name") -> DataFrame:
    """One row per line of the text files under ``path``, in column ``column``."""
    return spark.read.text(path).withColumnRenamed("value", column)


def source_name(folder: str, known_as: str) -> Column:
    """A row's file by its name below ``folder``, as if that were at the URI ``known_as``.

    A dataset of several part files is one file.  So a file has the same name
    in each load, wherever the load was put.
    """
    at = re.escape(quote(urlparse(folder).path.rstrip("/"), safe="/=~:@!$&'()*+,;"))
    below = F.regexp_extract(F.col("_metadata.file_path"), f"{at}/(.*?)(?:/part-[^/]*)?$", 1)
    return F.concat(F.lit(f"{known_as.rstrip('/')}/"), below)


def add_lineage(df: DataFrame, loaded_at: dt.datetime, source: Column | None = None) -> DataFrame:
    """Add ``etl_created_at`` (one load time per source) and ``etl_source`` (each row's file URI, or ``source``)."""
    return df.withColumns({
        "etl_created_at": F.lit(loaded_at).cast("timestamp"),
        "etl_source": F.col("_metadata.file_path") if source is None else source,
    })


TEXT_FILE_SCHEMA = f"id string, text string, {MALFORMED} string"


def read_delivery(spark: SparkSession, load_id: int, loaded_at: dt.datetime, *, texts: str | None = None,
                  reads: str | None = None, entities: str | None = None, source: Column | None = None) -> dict[str, DataFrame]:
    """One load of raw files as the delivered tables: lineage and ``load_id`` added.

    ``texts``: folder or glob of JSON files with one ``{"id", "text"}`` object
    each; ``reads``: readership Parquet export; ``entities``: text file with
    one name per line.  ``source`` names each row's file (:func:`source_name`),
    else its URI does.  Returned under the table names ``book_texts``,
    ``text_reads`` and ``entity_names``.
    """
    from lectern.schemas import TEXT_READS

    out: dict[str, DataFrame] = {}
    stamp = lambda df: add_lineage(df, loaded_at, source).withColumn("load_id", F.lit(load_id).cast("bigint"))
    if texts is not None:
        out["book_texts"] = stamp(scan_json_documents(spark, texts, StructType.fromDDL(TEXT_FILE_SCHEMA)))
    if reads is not None:
        export = StructType([f for f in TEXT_READS.fields if f.name not in ("etl_created_at", "etl_source", "load_id")])
        out["text_reads"] = stamp(scan_parquet(spark, reads, export))
    if entities is not None:
        out["entity_names"] = stamp(scan_text_lines(spark, entities, "name"))
    return out
