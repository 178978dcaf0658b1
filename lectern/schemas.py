"""Explicit schemas of the raw deliveries and names shared across layers.

Every source is read with its schema spelled out, so a drifting file fails
loudly instead of silently changing column types.
"""

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

LINEAGE = ("etl_created_at", "etl_source")

BOOK_TEXTS = StructType([
    StructField("id", StringType()),
    StructField("text", StringType()),
    StructField("etl_created_at", TimestampType()),
    StructField("etl_source", StringType()),
    StructField("load_id", LongType()),
])

TEXT_READS = StructType([
    StructField("datetime", TimestampType()),
    StructField("readers", LongType()),
    StructField("text_id", StringType()),
    StructField("__index_level_0__", LongType()),
    StructField("etl_created_at", TimestampType()),
    StructField("etl_source", StringType()),
    StructField("load_id", LongType()),
])

ENTITY_NAMES = StructType([
    StructField("name", StringType()),
    StructField("etl_created_at", TimestampType()),
    StructField("etl_source", StringType()),
    StructField("load_id", LongType()),
])

TEXT_LABELS = StructType([
    StructField("id", StringType()),
    StructField("universo_literario", StringType()),
    StructField("labeled_at", TimestampType()),
])

TEXT_PREDICTIONS = StructType([
    StructField("id", StringType()),
    StructField("load_id", LongType()),
    StructField("class_index", LongType()),
    StructField("scored_at", TimestampType()),
])

SOURCES = {
    "book_texts": BOOK_TEXTS,
    "text_reads": TEXT_READS,
    "entity_names": ENTITY_NAMES,
    "text_labels": TEXT_LABELS,
    "text_predictions": TEXT_PREDICTIONS,
}
