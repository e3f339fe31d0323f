import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerlake.functions import conform_cik, conform_cik_or_null, conform_ticker, partition_label, utc_date, utc_instant, utc_text


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_conform_ticker_examples(spark):
    cases = {
        " brk.b ": "BRK-B",
        "\tqrx ": "QRX",
        " hbrk.b　\n": "HBRK-B",
        "  ": "",
        "": "",
        "a.b.c": "A-B-C",
        "x​y": "X​Y",  # zero-width space is not white space and stays inside
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r["v"]: r["t"] for r in df.select("v", conform_ticker("v").alias("t")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_conform_ticker_matches_python_strip(spark):
    samples = ["\x1c A.b \x1f", "\x85x\x85", " y.z ", " q ", "\x0bv\x0c", "\rw\r"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = {r["v"]: r["t"] for r in df.select("v", conform_ticker("v").alias("t")).collect()}
    assert got == {s: s.strip().upper().replace(".", "-") for s in samples}


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aB.- \t 　z9")), max_size=12))
def test_conform_ticker_is_idempotent_and_matches_python(spark, text):
    row = spark.createDataFrame([(text,)], "v string").select(
        conform_ticker("v").alias("once"), conform_ticker(conform_ticker("v")).alias("twice")).first()
    assert row["once"] == row["twice"] == text.strip().upper().replace(".", "-")


def test_conform_cik(spark):
    cases = {
        "320193": "0000320193",
        " 0000320193\t": "0000320193",
        "": "0000000000",
        "-12": "-000000012",
        "+7": "+000000007",
        "12345678901": "12345678901",
        "abc": "0000000abc",
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["c"] for r in df.select("v", conform_cik("v").alias("c")).collect()}
    assert got == cases
    assert got == {k: k.strip().zfill(10) for k in cases}


def test_conform_cik_or_null_blank(spark):
    assert one(spark, conform_cik_or_null, " \t ") is None
    assert one(spark, conform_cik_or_null, "1500005") == "0001500005"


def test_utc_text_and_date(spark):
    cases = {
        "2026-04-21T01:00:00.12+02:00": ("2026-04-20", "2026-04-20T23:00:00.120000+00:00"),
        "2026-04-21T13:15:00Z": ("2026-04-21", "2026-04-21T13:15:00+00:00"),
        "2026-04-21T13:15:00.000000Z": ("2026-04-21", "2026-04-21T13:15:00+00:00"),
        "2026-04-20T22:30:00-05:30": ("2026-04-21", "2026-04-21T04:00:00+00:00"),
        "2026-04-13T02:16:48.677947+05:30": ("2026-04-12", "2026-04-12T20:46:48.677947+00:00"),
        "2024-02-29T23:59:59.999999-00:30": ("2024-03-01", "2024-03-01T00:29:59.999999+00:00"),
        # malformed, offset-less and impossible values made up for this test
        "2026-02-30T01:00:00Z": (None, None),
        "2026-04-21T24:00:00Z": (None, None),
        "2026-04-21T23:59:60Z": (None, None),
        "2026-04-21T01:00:00": (None, None),
        "2026-04-21 01:00:00Z": (None, None),
        "n/a": (None, None),
        "": (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    rows = df.select("v", utc_date("v").alias("d"), utc_text("v").alias("t")).collect()
    got = {r["v"]: (r["d"].isoformat() if r["d"] else None, r["t"]) for r in rows}
    assert got.pop(None) == (None, None)
    assert got == cases


def test_utc_instant_is_session_zone_independent(spark):
    prior = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ts = one(spark, utc_instant, "2026-04-21T01:00:00+02:00")
        text = one(spark, utc_text, "2026-04-21T01:00:00+02:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior)
    assert ts == dt.datetime(2026, 4, 20, 23, 0, 0)
    assert text == "2026-04-20T23:00:00+00:00"


def test_partition_label(spark):
    df = spark.createDataFrame([(dt.date(2026, 4, 21),)], "d date")
    assert df.select(partition_label("d")).first()[0] == "ingestion_date=2026-04-21"


def test_render_utc_round_trips_utc_text(spark):
    from tickerlake.functions import render_utc

    df = spark.createDataFrame([("2026-04-21T01:00:00.12+02:00",), ("2026-04-21T13:15:00Z",)], "v string")
    rows = df.select(utc_text("v").alias("t"), render_utc(utc_instant("v")).alias("r")).collect()
    assert all(r["t"] == r["r"] for r in rows)
