"""Reference SQL (DuckDB) for the streaming queries over the warehouse's own tables.

A stream must end with the same rows as its whole-history query.
"""

from lectern.plans.gold_sql import DIM_TEXT_SCD2_SQL, TEXTS_UPSERT_SQL

TEXTS_UPSERT_STREAM_SQL = TEXTS_UPSERT_SQL

DIM_TEXT_STREAM_CONSUME_SQL = DIM_TEXT_SCD2_SQL

ORACLES = {
    "texts_upsert_stream": TEXTS_UPSERT_STREAM_SQL,
    "dim_text_stream_consume": DIM_TEXT_STREAM_CONSUME_SQL,
}
