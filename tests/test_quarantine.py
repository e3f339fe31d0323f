import datetime as dt

from pyspark.sql import functions as F

from tests.rows import D, m, market_rows
from tickerlake.operators import quarantine, silver


def test_reasons_and_no_row_lost(spark):
    rows = [
        m(1, 10, "AAPL"),
        m(2, 10, "", day=None),
        m(3, 10, None),
        m(4, 10, " ", price=0.0),
        m(4, 10, " ", price=0.0),
        m(5, 10, "MSFT", day=None),
    ]
    df = market_rows(spark, rows)
    tagged = quarantine.tag_missing(df, ("symbol", "price_date"))
    got = sorted((r["arrival_seq"], r["quarantine_reason"]) for r in tagged.collect())
    assert got == [(1, None), (2, "missing:symbol,price_date"), (3, "missing:symbol"), (4, None), (4, None),
                   (5, "missing:price_date")]
    accepted, rejected = quarantine.split(tagged)
    assert accepted.count() + rejected.count() == df.count()
    assert "quarantine_reason" not in accepted.columns


def test_reason_order_follows_required_order(spark):
    df = market_rows(spark, [m(1, 10, "", day=None)])
    r = quarantine.tag_missing(df, ("price_date", "symbol")).first()["quarantine_reason"]
    assert r == "missing:price_date,symbol"


def test_sample_first_k_per_reason(spark):
    rows = [m(i, 10, "" if i % 2 else None) for i in range(1, 12)] + [m(3, 10, "")]
    rejected = quarantine.split(quarantine.tag_missing(market_rows(spark, rows), ("symbol",)))[1]
    cols = ["arrival_seq", "symbol"]
    out = quarantine.sample(rejected, 2, cols).collect()
    got = sorted((r["quarantine_reason"], r["arrival_seq"], r["reason_total"]) for r in out)
    # one reason only: both '' and null fail as 'missing:symbol'; the copy of row 3 counts once in the sample
    assert got == [("missing:symbol", 1, 12), ("missing:symbol", 2, 12)]


def test_reason_counts(spark):
    rows = [m(1, 10, ""), m(1, 10, ""), m(2, 10, "", ingest=D(2026, 4, 22)), m(3, 10, "OK")]
    rejected = quarantine.split(quarantine.tag_missing(market_rows(spark, rows), ("symbol",)))[1]
    out = {(r["ingestion_date"].day, r["rejected_rows"], r["distinct_rows"])
           for r in quarantine.reason_counts(rejected, "market_data").collect()}
    assert out == {(21, 2, 1), (22, 1, 1)}
