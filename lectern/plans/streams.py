"""Streaming queries over the warehouse's own tables.

The keyed upsert consumes the enriched table as a stream, and the dimension
consumes the state's change feed as a stream.  Loads are produced by the
warehouse run and picked up by the streams; every stream run after the
first restarts from its checkpoint, and one micro-batch may hold several
loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.plans.warehouse import Warehouse
from lectern.session import fresh_dir
from lectern.sources.tables import read_source
from lectern.streaming import jobs
from lectern.streaming.state import VersionedTable


def _split(loads: list[int]) -> list[list[int]]:
    """First load alone, the rest together: one micro-batch then holds several loads."""
    return [loads[:1], loads[1:]] if len(loads) > 1 else [loads]


def texts_upsert_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The keyed silver state built by streaming the enriched rows, restartable from a checkpoint."""
    root = root or fresh_dir(spark, "upsert-stream")
    wh = Warehouse(spark, f"{root}/warehouse", base, sources=("texts",))
    for group in _split(wh.loads()):
        wh.run(loads=group, until="enrich")
        jobs.run_upsert_stream(spark, wh.path("silver/texts_enriched"), f"{root}/stream", f"{root}/checkpoint")
    state = VersionedTable(spark, f"{root}/stream/state", jobs.UPSERT_STATE).latest()
    return state.select("id", "text", "etl_created_at", "etl_source", "universo_literario")


def dim_text_stream_consume(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The type-2 dimension loaded by consuming the state's change feed as a stream."""
    root = root or fresh_dir(spark, "dim-stream")
    wh = Warehouse(spark, f"{root}/warehouse", base, sources=("texts",))
    texts = read_source(spark, base, "book_texts")
    effective = {r[0]: r[1] for r in texts.groupBy("load_id").agg(F.min("etl_created_at")).collect()}
    for group in _split(wh.loads()):
        wh.run(loads=group, until="upsert")
        state = wh.stored_texts(group[-1]).select("id", "text")
        jobs.run_dimension_stream(spark, wh.path("silver/texts_stream_changes"), f"{root}/stream",
                                  f"{root}/checkpoint", state, effective)
    dim = VersionedTable(spark, f"{root}/stream/dim", jobs.DIM).latest()
    return dim.drop("load_id")
