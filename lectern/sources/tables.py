"""Read a delivered table (one Parquet dataset per source) with its explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lectern.schemas import SOURCES


def read_source(spark: SparkSession, base_dir: str, name: str, *extra: str) -> DataFrame:
    """``{base_dir}/{name}.parquet`` read with the schema declared for ``name``.

    ``extra`` names further string columns, NULL where the table lacks them.
    """
    schema = StructType([*SOURCES[name].fields, *(StructField(c, StringType()) for c in extra)])
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
