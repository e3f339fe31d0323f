import datetime as dt

from tests.rows import D, silver_rows
from tickerlake.operators import marts


def _prices(spark):
    def p(sym, day, price, vol, ts="2026-04-20T21:00:00+00:00"):
        return dict(symbol=sym, price_date=day, close_price=price, trade_volume=vol, source_system="market_api",
                    extracted_at=ts, processing_timestamp="x", batch_seq=1)
    return silver_rows(spark, [
        p("AAPL", D(2026, 4, 19), 1.0, 1),
        p("AAPL", D(2026, 4, 20), 189.32, 51234000),
        p("MSFT", D(2026, 4, 20), 412.15, 28420000),
        p("NVDA", D(2026, 4, 20), None, None),
        p("ZZZ", D(2026, 4, 20), 5.0, 5),
    ])


def _filings(spark):
    return spark.createDataFrame([
        ("0000320193", "AAPL", "u1", "sec_submissions", "2026-04-20T20:15:00+00:00"),
        ("0000320193", "AAPL", "u2", "sec_submissions", "2026-04-20T20:10:00+00:00"),
        ("0000789019", "MSFT", "u3", "sec_submissions", None),
        ("0001045810", "NVDA", "u4", "sec_submissions", "2026-04-20T20:20:00+00:00"),
        ("0000000001", "FILEONLY", "u5", "sec_submissions", "2026-04-20T20:20:00+00:00"),
        ("0000000002", None, "u6", "sec_submissions", "2026-04-20T20:25:00+00:00"),
    ], "cik string, ticker string, filing_url string, source_system string, extracted_at string")


def _universe(spark):
    cols = ("ticker string, company_name string, sector string, is_active boolean, primary_exchange string, "
            "asset_class string, country_code string, currency_code string, listing_status string, "
            "security_type string, issuer_category string, region string, industry_group string")
    def u(t, sector="IT", region="NA"):
        return (t, t + " Inc", sector, True, "X", "Equity", "US", "USD", "listed", "Common Stock", "Op", region, "G")
    return spark.createDataFrame([u("AAPL"), u("MSFT"), u("NVDA"), u("NVDA", region="EU")], cols)


def test_master_and_summary(spark):
    latest = marts.latest_filing(marts.stage_filings(_filings(spark)))
    master = marts.security_master(marts.security_snapshot(marts.latest_market(_prices(spark)), latest))
    got = {r["ticker"]: (r["close_price"], r["latest_filing_at"], r["coverage_status"]) for r in master.collect()}
    assert got == {
        "AAPL": (189.32, dt.datetime(2026, 4, 20, 20, 15), "market_and_sec"),
        "MSFT": (412.15, None, "market_only"),       # filings exist but all extraction times are null
        "NVDA": (None, dt.datetime(2026, 4, 20, 20, 20), "market_and_sec"),
        "ZZZ": (5.0, None, "market_only"),           # filing-only tickers never appear; ZZZ has no filing
    }
    enriched = marts.security_enriched(master, _universe(spark))
    assert enriched.count() == 5                      # NVDA listed twice fans out; ZZZ kept with null attributes
    summary = {(r["sector"], r["region"], r["coverage_status"]): (r["security_count"], r["total_trade_volume"],
                                                                   r["average_close_price"])
               for r in marts.coverage_summary(enriched).collect()}
    assert summary == {
        ("IT", "NA", "market_and_sec"): (2, 51234000, 189.32),
        ("IT", "EU", "market_and_sec"): (1, None, None),
        ("IT", "NA", "market_only"): (1, 28420000, 412.15),
        (None, None, "market_only"): (1, 5, 5.0),
    }


def test_exact_mean_is_order_independent(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,), (None,)] * 50, "x double")
    a = df.repartition(7).agg(marts.exact_mean("x")).first()[0]
    b = df.coalesce(1).agg(marts.exact_mean("x")).first()[0]
    assert a == b == 0.2


def test_daily_coverage_uses_first_filing_date(spark):
    prices = _prices(spark)
    filings = spark.createDataFrame([("AAPL", D(2026, 4, 20)), ("MSFT", D(2026, 4, 21))], "ticker string, filing_date date")
    out = marts.daily_coverage_summary(prices, filings, _universe(spark))
    got = {(r["price_date"].day, r["region"], r["coverage_status"], r["security_count"]) for r in out.collect()}
    assert (19, "NA", "market_only", 1) in got       # AAPL before its first filing
    assert (20, "NA", "market_and_sec", 1) in got    # AAPL from its filing date on
    assert (20, "NA", "market_only", 2) in got       # MSFT files only later; NVDA never files


def test_seed_parity_single_summary_row(spark):
    # three made-up seed rows per table, typed as the seed loader types them
    market = spark.createDataFrame([
        ("AAPL", 189.32, 51234000, "market_api", dt.datetime(2026, 4, 20, 21, 0)),
        ("MSFT", 412.15, 28420000, "market_api", dt.datetime(2026, 4, 20, 21, 0)),
        ("NVDA", 1024.44, 39870000, "market_api", dt.datetime(2026, 4, 20, 21, 0)),
    ], "symbol string, close_price double, trade_volume bigint, source_system string, extracted_at timestamp_ntz")
    filings = spark.createDataFrame([
        ("0000320193", "AAPL", "https://filings.example/aapl", "sec_submissions", dt.datetime(2026, 4, 20, 20, 15)),
        ("0000789019", "MSFT", "https://filings.example/msft", "sec_submissions", dt.datetime(2026, 4, 20, 20, 18)),
        ("0001045810", "NVDA", "https://filings.example/nvda", "sec_submissions", dt.datetime(2026, 4, 20, 20, 20)),
    ], "cik string, ticker string, filing_url string, source_system string, extracted_at timestamp_ntz")
    cols = ("ticker string, company_name string, sector string, is_active boolean, primary_exchange string, "
            "asset_class string, country_code string, currency_code string, listing_status string, "
            "security_type string, issuer_category string, region string, industry_group string")
    universe = spark.createDataFrame([
        (t, t + " Inc", "Information Technology", True, "NASDAQ", "Equity", "US", "USD", "listed", "Common Stock",
         "Operating Company", "North America", g)
        for t, g in (("AAPL", "Technology Hardware"), ("MSFT", "Software"), ("NVDA", "Semiconductors"))
    ], cols)
    latest = marts.latest_filing(marts.stage_filings(filings))
    master = marts.security_master(marts.security_snapshot(market, latest))
    summary = [tuple(r) for r in marts.coverage_summary(marts.security_enriched(master, universe)).collect()]
    assert summary == [("Information Technology", "North America", "market_and_sec", 3, 119524000, 541.97,
                        dt.datetime(2026, 4, 20, 21, 0))]
