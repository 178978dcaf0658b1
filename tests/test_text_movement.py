"""Texts are long and mostly known: a load finds its new ones by id and digest, and only those move."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

import pytest

from lectern.plans.warehouse import Warehouse
from lectern.schemas import BOOK_TEXTS, SOURCES
from tests.test_readership_exchanges import plan_of

AT = datetime(2024, 3, 4, 5, tzinfo=timezone.utc)
TEXT_TABLES = {"silver/texts_delta", "silver/texts_clean", "silver/texts_enriched"}


def body(n: int) -> str:
    return " ".join(hashlib.sha256(f"{n} {i}".encode()).hexdigest() for i in range(10))


@pytest.fixture()
def base(spark, tmp_path):
    """Two loads made up for the test: 300 texts, then the same with one more and a copy of it under another id."""
    first = [(f"{n:040x}", body(n), AT, f"f{n}") for n in range(300)]
    later = [*first, (f"{300:040x}", body(300), AT, "f300"), (f"{301:040x}", f" {body(300)}", AT, "f301")]
    rows = [(*r, load) for load, loaded in ((1, first), (2, later)) for r in loaded]
    spark.createDataFrame(rows, BOOK_TEXTS).coalesce(1).write.parquet(f"{tmp_path}/book_texts.parquet")
    spark.createDataFrame([], SOURCES["text_predictions"]).coalesce(1).write.parquet(f"{tmp_path}/text_predictions.parquet")
    return str(tmp_path)


def test_known_texts_stay_where_they_are(spark, base, tmp_path, monkeypatch):
    """Tables of known texts are too large here to be sent to every task, the keys of new ones are not."""
    wh = Warehouse(spark, f"{tmp_path}/wh", base, sources=("texts",))
    wh.run(loads=[1], until="enrich")
    write, plans = wh.write, {}

    def noting(df, table, *rest):
        plans[table] = plan_of(df)
        write(df, table, *rest)

    monkeypatch.setattr(wh, "write", noting)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        wh.run(loads=[2], until="enrich")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {t for t in TEXT_TABLES if any("SortMergeJoin" in line for line in plans[t])} == set()
    new = {t: sorted((r["id"], r["text"]) for r in wh.read_load(t, 2).collect()) for t in TEXT_TABLES}
    assert new["silver/texts_clean"] == new["silver/texts_enriched"] == [(f"{300:040x}", body(300))]
    assert new["silver/texts_delta"] == [(f"{300:040x}", body(300)), (f"{301:040x}", f" {body(300)}")]
