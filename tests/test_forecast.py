"""Forecasts of daily readers, against plain Python over the same rows and against last week's readers."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lectern.operators.forecast import COMMON, DAYS_AHEAD, LATEST, MEMORY, forecast_readers
from lectern.schemas import TEXT_READS
from lectern.sources.tables import read_source


def known_days(rows, upto):
    """Readers by text and UTC date as of load ``upto``, and the last date."""
    latest = {}
    for r in rows:
        if r.load_id <= upto and None not in (r.datetime, r.text_id, r.readers) and r.readers >= 0:
            key = (r.etl_source, r.text_id, r.datetime)
            latest[key] = max(latest.get(key, (0, 0)), (r.load_id, r.readers))
    days = defaultdict(lambda: defaultdict(int))
    for (_, text, hour), (_, n) in latest.items():
        days[text][hour.date()] += n
    return days, max(d for t in days.values() for d in t)


def plain_forecast(rows, k):
    days, cutoff = known_days(rows, k)
    day, stats = timedelta(1), {}
    for text, all_days in days.items():
        own = {d: n for d, n in all_days.items() if cutoff - MEMORY * day <= d < cutoff}
        pairs = [(n, own[d + day]) for d, n in own.items() if d + day in own]
        stats[text] = (sum(a for a, _ in pairs), sum(b for _, b in pairs), sum(own.values()) / max(len(own), 1),
                       sum(own.get(cutoff - i * day, 0) for i in range(1, LATEST + 1)) / LATEST)
    before, after = (sum(s[i] for s in stats.values()) for i in (0, 1))
    common = after / before if before else 1.0
    out = {}
    for text, (a, b, typical, level) in stats.items():
        weight = a + COMMON * typical
        share = min(1.0, (b + COMMON * common * typical) / weight) if weight else 0.0
        for i in range(1, DAYS_AHEAD + 1):
            out[k, text, cutoff + i * day] = level * share ** (i + (LATEST + 1) / 2)
    return out


def as_map(forecast):
    rows = forecast.collect()
    found = {(r.load_id, r.text_id, r.read_date): r.readers for r in rows}
    assert len(found) == len(rows)
    return found


def test_forecasts_equal_plain_python(spark, small_dir):
    table = read_source(spark, small_dir, "text_reads")
    rows = table.collect()
    want = {key: n for k in (1, 2, 3) for key, n in plain_forecast(rows, k).items()}
    assert as_map(forecast_readers(table)) == pytest.approx(want)
    early = {key: n for key, n in want.items() if key[0] < 3}
    assert as_map(forecast_readers(table.where("load_id < 3"))) == pytest.approx(early)


def test_forecasts_err_less_than_last_week(spark, mid_dir):
    table = read_source(spark, mid_dir, "text_reads")
    rows = table.collect()
    truth, last = known_days(rows, 3)
    known = {k: known_days(rows, k)[0] for k in (1, 2, 3)}
    errors = [(abs(n - truth[t].get(d, 0)), abs(known[k][t].get(d - timedelta(7), 0) - truth[t].get(d, 0)))
              for (k, t, d), n in as_map(forecast_readers(table)).items() if d < last]
    assert sum(e for e, _ in errors) <= 0.9 * sum(e for _, e in errors)


def test_odd_rows(spark):
    """Made up for the test: invalid rows, a text without readers, a load without valid rows, and no rows at all."""
    at = datetime(2011, 1, 1)
    rows = [(datetime(2010, 8, d), 0 if t == "zero" else 8, t, 0, at, "f", 1) for d in (1, 2, 3) for t in ("zero", "flat")]
    rows += [(None, 5, "flat", 0, at, "f", 1), (datetime(2010, 9, 1), -1, "flat", 0, at, "f", 2), (datetime(2010, 9, 1), None, "new", 0, at, "f", 2)]
    got = as_map(forecast_readers(spark.createDataFrame(rows + rows, TEXT_READS)))
    week = [date(2010, 8, 3 + i) for i in range(1, 8)]
    assert got == {(1, t, d): n for t, n in (("zero", 0.0), ("flat", 8.0)) for d in week}
    empty = forecast_readers(spark.createDataFrame([], TEXT_READS))
    assert empty.columns == ["load_id", "text_id", "read_date", "readers"] and empty.where(F.lit(True)).count() == 0
