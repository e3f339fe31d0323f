from pyspark.sql import functions as F

from tests.rows import D, m, market_rows, silver_rows, filing_rows
from tickerlake.operators import silver

E = "2026-05-02T02:00:00Z"


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_market_batch_keeps_newest_run_then_first_arrival(spark):
    rows = [
        m(1, 10, " aapl ", price=1.0),
        m(2, 10, "AAPL", price=2.0),
        m(3, 20, "aapl", price=3.0, extracted_at="2026-04-22T01:00:00+02:00"),
        m(4, 20, "AAPL", price=4.0),
        m(5, 10, "brk.b", price=None, close_price=9.5, volume=None, trade_volume=7),
        m(6, 10, "", price=1.0),
        m(7, 10, "MSFT", day=None),
    ]
    batch, rejected = silver.market_batch(market_rows(spark, rows), E)
    got = rows_of(batch, ["symbol", "close_price", "trade_volume", "extracted_at", "processing_timestamp", "source_system"])
    assert got == [
        ("AAPL", 3.0, 100, "2026-04-21T23:00:00+00:00", "2026-05-02T02:00:00+00:00", "market_api"),
        ("BRK-B", 9.5, 7, "2026-04-21T20:00:00+00:00", "2026-05-02T02:00:00+00:00", "market_api"),
    ]
    assert rows_of(rejected, ["arrival_seq", "quarantine_reason"]) == [(6, "missing:symbol"), (7, "missing:price_date")]


def test_filings_batch_keys_and_rejects(spark):
    base = dict(batch_seq=10, ingestion_date=D(2026, 4, 21), filing_url="u", filing_date=D(2026, 4, 20),
                extracted_at="2026-04-21T20:00:00Z")
    rows = [
        dict(base, arrival_seq=1, cik=" 320193 ", ticker="aapl", form_type=" 10-K "),
        dict(base, arrival_seq=2, cik="0000320193", ticker="AAPL", form_type="10-K", batch_seq=11, filing_url="v"),
        dict(base, arrival_seq=3, cik=" ", ticker="X", form_type="8-K"),
        dict(base, arrival_seq=4, cik="5", ticker="Y", form_type=None),
        dict(base, arrival_seq=5, cik="5", ticker="y.b", form_type="10-k"),
    ]
    batch, rejected = silver.filings_batch(filing_rows(spark, rows), E)
    assert rows_of(batch, ["cik", "ticker", "form_type", "filing_url", "batch_seq"]) == [
        ("0000000005", "Y-B", "10-k", "u", 10),
        ("0000320193", "AAPL", "10-K", "v", 11),
    ]
    assert rows_of(rejected, ["arrival_seq", "quarantine_reason"]) == [(3, "missing:cik"), (4, "missing:form_type")]


def _target(spark):
    t = silver_rows(spark, [
        dict(symbol="AAPL", price_date=D(2026, 4, 1), close_price=1.0, trade_volume=1, source_system="market_api",
             extracted_at="x", processing_timestamp="p", batch_seq=50),
        dict(symbol="MSFT", price_date=D(2026, 4, 1), close_price=2.0, trade_volume=2, source_system="market_api",
             extracted_at="x", processing_timestamp="p", batch_seq=10),
        dict(symbol="NVDA", price_date=D(2026, 4, 1), close_price=3.0, trade_volume=3, source_system="market_api",
             extracted_at="x", processing_timestamp="p", batch_seq=10),
    ])
    return t.withColumn("arrival_seq", F.lit(None).cast("bigint"))


def test_merge_upsert_rules_and_idempotence(spark):
    target = _target(spark)
    rows = [
        m(1, 20, "AAPL", price=9.0, day=D(2026, 4, 1)),   # older run than stored: stored row kept
        m(2, 20, "MSFT", price=8.0, day=D(2026, 4, 1)),   # newer run: replaces
        m(3, 20, "TSLA", price=7.0, day=D(2026, 4, 1), venue="V"),   # new key: inserted
    ]
    batch, _ = silver.market_batch(market_rows(spark, rows), E)
    once = silver.merge_upsert(target, batch, silver.MARKET_KEYS)
    twice = silver.merge_upsert(once, batch, silver.MARKET_KEYS)
    cols = ["symbol", "close_price", "batch_seq", "venue"]
    expected = [("AAPL", 1.0, 50, None), ("MSFT", 8.0, 20, None), ("NVDA", 3.0, 10, None), ("TSLA", 7.0, 20, "V")]
    assert rows_of(once, cols) == expected
    assert rows_of(twice, cols) == expected


def test_merge_same_run_keeps_earliest_arrival_across_loads(spark):
    first, _ = silver.market_batch(market_rows(spark, [m(5, 20, "A", price=1.0)]), E)
    later, _ = silver.market_batch(market_rows(spark, [m(9, 20, "A", price=2.0)]), E)
    empty = first.limit(0)
    t = silver.merge_upsert(empty, first, silver.MARKET_KEYS)
    t = silver.merge_upsert(t, later, silver.MARKET_KEYS)
    assert rows_of(t, ["symbol", "close_price", "arrival_seq"]) == [("A", 1.0, 5)]


def test_align_schemas_adds_columns_and_rejects_type_conflicts(spark):
    import pytest
    t = spark.createDataFrame([(1, "a")], "k int, v string")
    b = spark.createDataFrame([(1, "b", "new")], "k int, v string, extra string")
    t2, b2 = silver.align_schemas(t, b)
    assert t2.columns == b2.columns == ["k", "v", "extra"]
    assert t2.first()["extra"] is None
    with pytest.raises(TypeError):
        silver.align_schemas(t, spark.createDataFrame([(1, 2)], "k int, v int"))


def test_change_feed_law(spark):
    cols = ["k", "v"]
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (5, "e")], "k int, v string")
    feed = silver.change_feed(before, after, ["k"], cols)
    got = sorted((r["k"], r["v"], r["_change_type"]) for r in feed.collect())
    assert got == [(2, "B", "update_postimage"), (2, "b", "update_preimage"), (4, "d", "delete"), (5, "e", "insert")]
    # applying the changes to before yields after
    removed = feed.where(F.col("_change_type").isin("delete", "update_preimage")).select(*cols)
    added = feed.where(F.col("_change_type").isin("insert", "update_postimage")).select(*cols)
    rebuilt = before.exceptAll(removed).unionByName(added)
    assert sorted(map(tuple, rebuilt.collect()), key=repr) == sorted(map(tuple, after.collect()), key=repr)


def test_dedup_first_keys_are_stripped_and_case_sensitive(spark):
    from tickerlake.operators.dedup import dedup_first

    df = spark.createDataFrame([(1, " A"), (2, "A"), (3, "a"), (4, None), (5, "  "), (6, "AAPL"), (7, ""), (8, "AAPL"),
                                (9, "MSFT")], "seq int, k string")
    got = sorted((r["seq"], r["k"]) for r in dedup_first(df, "k", [F.col("seq")]).collect())
    assert got == [(1, " A"), (3, "a"), (6, "AAPL"), (9, "MSFT")]


def test_merge_rejects_null_or_repeated_batch_keys(spark):
    import pytest

    target = _target(spark)
    dup = market_rows(spark, [m(1, 20, "ZZ", price=1.0), m(2, 21, "ZZ", price=2.0)])
    batch, _ = silver.market_batch(dup, E)
    with pytest.raises(Exception):
        silver.merge_upsert(target, batch.unionByName(batch), silver.MARKET_KEYS).collect()
    nulls = batch.withColumn("price_date", F.lit(None).cast("date"))
    with pytest.raises(Exception):
        silver.merge_upsert(target, nulls, silver.MARKET_KEYS).collect()
