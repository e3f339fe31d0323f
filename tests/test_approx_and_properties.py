import datetime as dt
import glob
import math
import os

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from tickerlake.operators import replay
from tickerlake.plans import marts, reports
from tickerlake.plans.sql_fragments import ticker

REQ = ("request_id bigint, pipeline_name string, dataset string, window_start date, window_end date, "
       "batch_size_days int, requested_at timestamp_ntz")


def _duck(folder):
    con = duckdb.connect()
    for p in glob.glob(f"{folder}/*.parquet"):
        con.sql(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


def test_approx_daily_symbols_within_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["ingestion_date"]: (r["approx_symbols"], r["rows"])
           for r in reports.approx_daily_symbol_counts(spark, folder).collect()}
    exact = {r[0]: (r[1], r[2]) for r in _duck(folder).sql(
        f"SELECT ingestion_date, count(DISTINCT CASE WHEN {ticker('symbol')} <> '' THEN {ticker('symbol')} END), count(*) "
        "FROM market_feed GROUP BY 1").fetchall()}
    assert got.keys() == exact.keys()
    close = 0
    for day, (n, rows) in exact.items():
        assert got[day][1] == rows
        if n < 100:
            assert abs(got[day][0] - n) <= 1
        close += abs(got[day][0] - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_approx_quantiles_close_to_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r["sector"], r["region"]): (r["securities"], r["median_close_price"], r["p95_close_price"])
           for r in marts.approx_sector_price_quantiles(spark, folder).collect()}
    exact = _duck(folder).sql("""
        WITH latest AS (SELECT symbol, arg_max(close_price, price_date) AS p FROM silver_prices GROUP BY symbol),
        j AS (SELECT u.sector, u.region, l.p FROM latest l LEFT JOIN security_universe u ON l.symbol = u.ticker)
        SELECT sector, region, count(*), list(p ORDER BY p) FILTER (WHERE p IS NOT NULL) FROM j GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for sector, region, n, prices in exact:
        securities, median, p95 = got[(sector, region)]
        assert securities == n
        if prices:
            # percentile_approx returns the element at rank ceil(p * n) - 1, up to its rank error
            for value, p in ((median, 0.5), (p95, 0.95)):
                assert value in prices
                lo = prices.index(value)
                hi = len(prices) - 1 - prices[::-1].index(value)
                target = math.ceil(p * len(prices)) - 1
                tol = 0.001 * len(prices)
                assert lo - tol <= target <= hi + tol


@settings(max_examples=20, deadline=None)
@given(st.dates(min_value=dt.date(2023, 12, 1), max_value=dt.date(2024, 4, 1)),
       st.integers(min_value=0, max_value=70), st.integers(min_value=1, max_value=9))
def test_backfill_batches_tile_the_window(spark, start, length, size):
    end = start + dt.timedelta(days=length)
    req = spark.createDataFrame([(1, "p", "market_data", start, end, size, dt.datetime(2024, 1, 1))], REQ)
    rows = sorted(replay.backfill_batches(req).collect(), key=lambda r: r["batch_id"])
    days = [start + dt.timedelta(days=i) for i in range(length + 1)]
    expected = [days[i:i + size] for i in range(0, len(days), size)]
    assert [r["batch_id"] for r in rows] == list(range(1, len(expected) + 1))
    for r, chunk in zip(rows, expected):
        assert (r["start_date"], r["end_date"]) == (chunk[0], chunk[-1])
        assert r["partition_keys"] == [f"ingestion_date={d.isoformat()}" for d in chunk]
