"""Gold tables are published together, after their checks, by every job that builds them."""

import datetime as dt

import pytest

from tests.rows import silver_rows
from tickerlake import schemas
from tickerlake.plans import marts
from tickerlake.sources.lakehouse import Lakehouse
from tickerlake.sources.published import PublishedTables

NOW = "2026-05-02T02:00:00Z"


def price(symbol, close):
    return dict(symbol=symbol, price_date=dt.date(2026, 4, 1), close_price=close, trade_volume=5, source_system="market_api",
                extracted_at="2026-04-01T20:00:00+00:00", processing_timestamp="x", batch_seq=1)


@pytest.fixture()
def rebuild(spark, scratch):
    lake = Lakehouse(f"{scratch}/lake")
    filings = spark.createDataFrame([], "cik string, ticker string, filing_url string, source_system string, extracted_at string")
    universe = spark.createDataFrame([(t, "Name", "Tech", True, "X", "Equity", "US", "USD", "listed", "common", "corporate", "Americas", "Software")
                                      for t in ("AA", "BB", "CC")], schemas.SECURITY_UNIVERSE)
    return lake, lambda rows: marts.rebuild_gold(spark, lake, silver_rows(spark, rows), filings, universe, NOW)


def published(spark, lake):
    store = marts.gold_tables(spark, lake)
    master, summary = store.read(marts.MASTER), store.read(marts.SUMMARY)
    if master is None:
        return None
    named = [[tuple(r) for r in spark.table(f"{store.database}.{name}").collect()] for name in (marts.MASTER, marts.SUMMARY)]
    assert named == [[tuple(r) for r in df.collect()] for df in (master, summary)]
    return sorted(r["ticker"] for r in master.collect()), sum(r["security_count"] for r in summary.collect())


def test_a_failing_check_keeps_both_published_tables(spark, rebuild):
    lake, run = rebuild
    assert run([price("AA", None)])[2] is False and published(spark, lake) is None
    _, report, passed = run([price("AA", 1.0), price("BB", 2.0)])
    assert passed and report.count() == 15 and published(spark, lake) == (["AA", "BB"], 2)
    _, report, passed = run([price("CC", None)])
    failed = [(r["table_name"], r["column_name"], r["failures"]) for r in report.where("NOT passed").collect()]
    assert not passed and sorted(failed) == [("gold_security_coverage_summary", "average_close_price", 1), ("gold_security_master", "close_price", 1)]
    assert published(spark, lake) == (["AA", "BB"], 2)
    assert run([price("CC", 3.0)])[2] and published(spark, lake) == (["CC"], 1)


def test_a_run_that_stops_between_two_tables_changes_nothing(spark, rebuild, monkeypatch):
    lake, run = rebuild
    run([price("AA", 1.0)])
    stage = PublishedTables.stage

    def stops(self, df, name, version):
        if name == marts.SUMMARY:
            raise OSError("storage is gone")
        return stage(self, df, name, version)

    monkeypatch.setattr(PublishedTables, "stage", stops)
    with pytest.raises(OSError):
        run([price("AA", 1.0), price("BB", 2.0)])
    assert published(spark, lake) == (["AA"], 1)
