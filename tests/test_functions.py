"""Column functions on hand-written rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lectern.functions import decode_label, normalize_name, row_fingerprint, strip_text, token_key
from lectern.functions.keys import hour_of_day, utc_date


def _one(spark, col_expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(col_expr(F.col("v")).alias("r")).first()["r"]


def test_strip_text_cases(spark):
    assert _one(spark, strip_text, "\t a  b\n") == "a  b"
    assert _one(spark, strip_text, "\u00a0a") == "a"
    assert _one(spark, strip_text, "\u200ba") == "\u200ba"
    assert _one(spark, strip_text, "  ") == ""
    assert _one(spark, strip_text, None) is None
    assert _one(spark, strip_text, "\u3000x\u2003") == "x"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from([" ", "\t", "\n", "\u00a0", "\u2003", "\u3000", "\u200b",
                                                  "\u0085", "a", "b"]), max_size=12),
                min_size=1, max_size=20))
def test_strip_text_equals_python_strip(spark_session_for_hypothesis, values):
    spark = spark_session_for_hypothesis
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_text("v")).collect()]
    assert got == [v.strip() for v in values]
    twice = [r[0] for r in df.select(strip_text(strip_text("v"))).collect()]
    assert twice == got


def test_normalize_name_cases(spark):
    assert _one(spark, normalize_name, " Jon") == "JON"
    assert _one(spark, normalize_name, "JON ") == "JON"
    assert _one(spark, normalize_name, "straße") == "STRASSE"


def test_token_key_is_whole_word_and_case_blind(spark):
    assert _one(spark, token_key, "Mr. Grey") == "MR GREY"
    assert _one(spark, token_key, "mr  GREY") == "MR GREY"
    assert _one(spark, token_key, "...") == ""


def test_decode_label(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (-1,), (3,), (None,)], "c bigint")
    got = [r[0] for r in df.select(decode_label("c")).collect()]
    assert got == ["got", "lotr", "hp", None, None, None]


def test_row_fingerprint_laws(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("a", "x"), ("a", "x"), ("b", "x")], "id string, text string")
    fp = [r[0] for r in df.select(row_fingerprint("id", "text")).collect()]
    assert all(len(f) == 32 and all(c in "0123456789abcdef" for c in f) for f in fp)
    assert fp[0] != fp[1] and fp[2] == fp[3] and fp[2] != fp[4] and len(set(fp)) == 4


def test_calendar_fields_ignore_session_time_zone(spark):
    import datetime as dt
    ts = dt.datetime(2010, 7, 24, 23, 30, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(ts,)], "t timestamp")
        r = df.select(utc_date("t").alias("d"), hour_of_day("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(r["d"]) == "2010-07-24" and r["h"] == 23
