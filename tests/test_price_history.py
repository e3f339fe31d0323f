"""Histories of prices, listings and filings on small rows with results worked out by hand."""

from datetime import date, datetime

from tickerlake.operators import price_history


def day(n):
    return date(2026, 3, n)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def events(spark):
    at = datetime(2026, 3, 1)
    return spark.createDataFrame([
        (1, "AA", day(2), "listed", "First", None, "r", "x", at),
        (3, "AA", day(2), "listed", "Second", None, "r", "x", at),  # same time: the higher id decides
        (2, "AA", day(9), "delisted", None, "s", "r", "x", at),
        (4, None, day(4), "listed", "Nameless", "s", "r", "x", at),
    ], "listing_event_id long, ticker string, event_date date, listing_status string, company_name string, sector string, "
       "region string, primary_exchange string, recorded_at timestamp_ntz")


def test_listing_periods_end_before_the_next(spark):
    got = rows(price_history.listing_periods(events(spark)).where("ticker = 'AA'"), "effective_from")
    assert got == [("AA", day(2), day(8), "listed", "Second", None, "r", "x"), ("AA", day(9), None, "delisted", None, "s", "r", "x")]


def test_prices_take_the_listing_of_their_date(spark):
    prices = spark.createDataFrame([("AA", day(n), 1.0, 5) for n in (1, 2, 8, 9, 20)] + [("BB", day(2), None, None)],
                                   "symbol string, price_date date, close_price double, trade_volume long")
    got = price_history.prices_as_listed(prices, price_history.listing_periods(events(spark)))
    assert [r[4] for r in rows(got, "symbol", "price_date")] == [None, "listed", "listed", "delisted", "delisted", None]


def test_corrections_count_once_per_arrival(spark):
    market = spark.createDataFrame([
        (1, " a.b ", day(10), day(7)), (1, " a.b ", day(10), day(7)), (2, "A-B", day(11), day(1)), (3, "A-B", day(11), day(11)),
        (4, " ", day(11), day(1)), (5, None, day(11), day(1)), (6, "A-B", day(11), None),
    ], "arrival_seq long, symbol string, ingestion_date date, price_date date")
    assert rows(price_history.correction_latency(market), "symbol") == [("A-B", "2026-03", 2, 6.5, 10)]


def test_gaps_count_market_days_only(spark):
    """No symbol has a price on the 5th and 6th, so these are no market days."""
    held = {"ALL": (2, 3, 4, 7, 8, 9), "SOME": (2, 8, 9), "LATE": (8, 9), "HOLES": (2, 4, 8)}
    prices = spark.createDataFrame([(s, day(n)) for s, days in held.items() for n in days], "symbol string, price_date date")
    assert rows(price_history.price_gaps(prices), "symbol", "gap_start") == [
        ("HOLES", day(3), day(3), 1), ("HOLES", day(7), day(7), 1), ("SOME", day(3), day(7), 3)]


def test_volumes_far_above_the_median(spark):
    prices = spark.createDataFrame([("A", day(n), v, 1) for n, v in enumerate((10, 20, 30, None, 2600, 2500), 1)] + [("B", day(1), None, 1)],
                                   "symbol string, price_date date, trade_volume long, batch_seq long")
    assert rows(price_history.volume_outliers(prices, 86), "price_date") == [("A", day(5), 2600, 30.0, 1)]


def test_moves_ignore_the_filing_day(spark):
    prices = spark.createDataFrame([("A", day(2), 4.0), ("A", day(5), 9.0), ("A", day(6), None), ("A", day(8), 5.0), ("Z", day(1), 0.0), ("Z", day(9), 1.0)],
                                   "symbol string, price_date date, close_price double")
    filings = spark.createDataFrame([("1", day(5), "8-K", "A"), ("2", day(5), "8-K", "A"), ("3", day(9), "8-K", "A"), ("4", day(5), "8-K", None),
                                     ("5", day(5), "8-K", "Z")], "cik string, filing_date date, form_type string, ticker string")
    got = [r[4:] for r in rows(price_history.filing_moves(filings, prices), "cik")]
    around = (day(2), 4.0, day(8), 5.0, 0.25)
    assert got == [around, around, (day(8), 5.0, None, None, None), (None,) * 5, (day(1), 0.0, day(9), 1.0, None)]
