from tests.rows import D, filing_rows, m, market_rows
from tickerlake.operators import curate


def test_curate_market_first_per_symbol(spark):
    rows = [
        m(1, 1, "aapl", price=190.1, volume=100, extracted_at="2026-04-21T13:15:00Z"),
        m(2, 1, "AAPL", price=191.0, volume=200),
        m(3, 1, " brk.b ", price=None, close_price=400.0, volume=None, trade_volume=5, source_system="MARKET_API"),
        m(4, 1, "", price=1.0),
        m(5, 1, None, price=1.0),
    ]
    got = sorted(tuple(r) for r in curate.curate_market(market_rows(spark, rows)).collect())
    # the first AAPL row wins; old-format rows keep null measures; the source is kept as sent
    assert got == [("AAPL", 190.1, 100, "market_api", "2026-04-21T13:15:00Z"),
                   ("BRK-B", None, None, "MARKET_API", "2026-04-21T20:00:00Z")]


def test_curate_filings_first_per_url(spark):
    base = dict(batch_seq=1, ingestion_date=D(2026, 4, 21), form_type="10-Q", filing_date=D(2026, 4, 20),
                extracted_at="2026-04-21T20:00:00Z")
    rows = [
        dict(base, arrival_seq=1, cik="320193", ticker="aapl", filing_url=" https://f/1 "),
        dict(base, arrival_seq=2, cik="320193", ticker="AAPL", filing_url="https://f/1", form_type="10-K"),
        dict(base, arrival_seq=3, cik="", ticker=None, filing_url="https://f/2", source_system="sec_submissions"),
        dict(base, arrival_seq=4, cik="1", ticker="x", filing_url="  "),
        dict(base, arrival_seq=5, cik="1", ticker="x", filing_url="https://F/1"),
    ]
    got = sorted(tuple(r) for r in curate.curate_filings(filing_rows(spark, rows)).collect())
    # the surviving row keeps its unstripped URL; URLs compare case-sensitively
    assert got == [
        ("0000000000", None, "https://f/2", "10-Q", D(2026, 4, 20), "sec_submissions", "2026-04-21T20:00:00Z"),
        ("0000000001", "X", "https://F/1", "10-Q", D(2026, 4, 20), "sec_submissions", "2026-04-21T20:00:00Z"),
        ("0000320193", "AAPL", " https://f/1 ", "10-Q", D(2026, 4, 20), "sec_submissions", "2026-04-21T20:00:00Z"),
    ]
