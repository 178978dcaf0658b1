"""Changed reports, revised texts and votes, against the reports' own SQL and rows made up for the tests."""

from datetime import datetime

import duckdb
import pytest

from lectern.operators.revisions import text_revisions
from lectern.operators.votes import plurality
from lectern.plans import gold
from lectern.plans.gold_sql import DAILY_READERS_BY_LABEL_SQL
from tests.compare import TABLES
from tests.conftest import DATA_DIR, odd_dir


def report(base, reads, others):
    """Readers by (universe, date) as the report's SQL gives them, from readership and other rows up to a load each."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        upto = "" if t == "text_labels" else f" WHERE load_id <= {reads if t == 'text_reads' else others}"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet'){upto}")
    return {(r[0], r[1]): r[2] for r in con.execute(DAILY_READERS_BY_LABEL_SQL).fetchall()}


@pytest.mark.parametrize("base", [b for b in (f"{DATA_DIR}/sf0.001", odd_dir()) if b])
def test_restatements_equal_reports_of_each_load(spark, base):
    want = {}
    for k in (2, 3):
        old, kept, new = report(base, k - 1, k - 1), report(base, k - 1, k), report(base, k, k)
        dates = {d for _, d in old}
        for label, day in {x for x in {*old, *kept, *new} if x[1] in dates}:
            o, m, n = (r.get((label, day), 0) for r in (old, kept, new))
            if m != o or n != m:
                want[k, label, day] = (o, n, m - o, n - m)
    rows = [tuple(r) for r in gold.report_restatements(spark, base).collect()]
    assert {r[:3]: r[3:] for r in rows} == want and len(rows) == len(want)
    moved = {}
    for k, _, day, *_, by_labels, _ in rows:
        moved[k, day] = moved.get((k, day), 0) + by_labels
    assert any(r[5] for r in rows) and not any(moved.values())


def test_revisions_of_made_up_texts(spark):
    """Ties go to the smaller id; NULL and short texts, kept ids and texts less than half alike have no old version."""
    text = "one two three four five six seven eight nine ten"
    rows = [("b", text, 1), ("a", text.upper(), 1), ("n", None, 1), ("s", "too short", 1), ("k", text, 1), ("z", "x " * 9, 1),
            ("k", text, 2), ("c", "One, two; three\nfour five six seven eight nine TEN!", 2), ("d", text + " eleven twelve thirteen", 2),
            ("e", "six seven eight nine ten one two three four five", 2), ("m", None, 2), ("t", "too short", 2), ("d", text, 3)]
    table = spark.createDataFrame([(i, t, datetime(2011, 1, k), "f", k) for i, t, k in rows], "id string, text string, etl_created_at timestamp, etl_source string, load_id long")
    got = {(r.load_id, r.id): (r.old_id, r.similarity) for r in text_revisions(table).collect()}
    assert got == {(2, "c"): ("a", 1.0), (2, "d"): ("a", 6 / 9)}


def test_plurality_without_a_winner_on_ties(spark):
    votes = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("b", "y"), ("b", None), ("c", None), ("d", "y"), ("d", None), (None, "x")]
    got = {tuple(r) for r in plurality(spark.createDataFrame(votes, "k string, c string"), "k", "c").collect()}
    assert got == {("a", "x", 2, 3), ("b", None, None, 2), ("d", "y", 1, 1), (None, "x", 1, 1)}
