"""The declared schema of a stored table: columns are added by upserts, conflicts change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import m, market_rows
from tests.test_storage import digest
from tickerlake.operators import silver
from tickerlake.sources import silver_store

D = dt.date
NOW = "2026-05-02T02:00:00Z"


@pytest.fixture()
def upsert(spark, scratch):
    count = iter(range(100))

    def run(rows, **new):
        feed = market_rows(spark, rows)
        for name, value in new.items():
            feed = feed.withColumn(name, value)
        batch, _ = silver.market_batch(feed, NOW)
        return silver_store.upsert(spark, batch, f"{scratch}/prices", silver.MARKET, f"{scratch}/staging{next(count)}")
    return run


def table(spark, scratch):
    return {(r["symbol"], r["price_date"].day): r.asDict() for r in silver_store.read_public(spark, f"{scratch}/prices", silver.MARKET).collect()}


def test_new_source_columns_reach_the_table_by_themselves(spark, scratch, upsert):
    upsert([m(1, 10, "a", 1.0, D(2026, 4, 1)), m(2, 10, "b", 1.0, D(2026, 4, 1)), m(3, 10, "a", 1.0, D(2026, 4, 2))])
    changed = upsert([m(4, 20, "a", 2.0, D(2026, 4, 1)), m(5, 20, " c", 2.0, D(2026, 4, 3))], raw_symbol=F.col("symbol"), delay_days=F.lit(3))
    assert (changed.inserted_keys, changed.replaced_keys) == (1, 1)
    upsert([m(6, 30, "b", 3.0, D(2026, 4, 1))])
    got = {k: (r["close_price"], r["raw_symbol"], r["delay_days"]) for k, r in table(spark, scratch).items()}
    assert got == {("A", 1): (2.0, "a", 3), ("B", 1): (3.0, None, None), ("A", 2): (1.0, None, None), ("C", 3): (2.0, " c", 3)}


def test_a_type_conflict_on_any_date_fails_and_changes_nothing(spark, scratch, upsert):
    upsert([m(1, 10, "a", 1.0, D(2026, 4, 1))], grade=F.lit("x"))
    upsert([m(2, 10, "a", 1.0, D(2026, 4, 2))])
    before, rows = digest(f"{scratch}/prices"), table(spark, scratch)
    for day in (2, 9):
        with pytest.raises(TypeError, match="grade"):
            upsert([m(3, 20, "a", 5.0, D(2026, 4, day))], grade=F.lit(7))
    assert digest(f"{scratch}/prices") == before and table(spark, scratch) == rows


def test_a_repeated_key_fails_on_the_first_load_too(spark, scratch):
    batch, _ = silver.market_batch(market_rows(spark, [m(1, 10, "a", 1.0)]), NOW)
    with pytest.raises(Exception, match="repeats a merge key"):
        silver_store.upsert(spark, batch.union(batch), f"{scratch}/prices", silver.MARKET, f"{scratch}/staging")


def test_filings_can_be_stored_by_month(spark, scratch):
    def run(rows, number):
        schema = "cik string, ticker string, filing_url string, form_type string, filing_date date, source_system string, extracted_at string, batch_seq long, arrival_seq long, ingestion_date date"
        feed = spark.createDataFrame([(c, "T", "u", f, d, None, "2026-04-01T00:00:00Z", b, b, d) for c, f, d, b in rows], schema)
        batch, rejected = silver.filings_batch(feed, NOW)
        changed = silver_store.upsert(spark, batch, f"{scratch}/filings", silver.FILINGS_BY_MONTH, f"{scratch}/st{number}")
        return changed.partitions, [r["quarantine_reason"] for r in rejected.collect()]

    assert run([("1", "8-K", D(2026, 3, 5), 1), ("2", "8-K", D(2026, 4, 5), 1), ("3", "  ", D(2026, 4, 5), 1)], 1) == (
        ["2026-03", "2026-04"], ["missing:form_type"])
    march = {k: v for k, v in digest(f"{scratch}/filings").items() if "2026-03" in k}
    assert run([("2", "8-K", D(2026, 4, 5), 2), ("2", "8-K", D(2026, 4, 6), 2)], 2) == (["2026-04"], [])
    assert march and {k: v for k, v in digest(f"{scratch}/filings").items() if "2026-03" in k} == march
    stored = silver_store.read_public(spark, f"{scratch}/filings", silver.FILINGS_BY_MONTH)
    assert sorted((r["cik"][-1], r["filing_date"].day, r["filing_month"], r["batch_seq"]) for r in stored.collect()) == [
        ("1", 5, "2026-03", 1), ("2", 5, "2026-04", 2), ("2", 6, "2026-04", 2)]
