"""Reference SQL (DuckDB) for the replay, backfill, re-admission and daily-run jobs."""

from tickerlake.plans import settings
from tickerlake.plans.sql_fragments import (
    COVERAGE_SUMMARY_SELECT, market_batch_ctes, master_ctes, merged_prices_cte, silver_filings_ctes, ticker,
)

_PRICE_COLUMNS = ("symbol, price_date, close_price, trade_volume, source_system, extracted_at, "
                  "processing_timestamp, batch_seq, venue")

REPLAY_MARKET_WINDOW_SQL = f"""
WITH {market_batch_ctes(settings.WINDOW_START, settings.WINDOW_END)}, {merged_prices_cte()}
SELECT {_PRICE_COLUMNS} FROM merged WHERE price_date IN (SELECT price_date FROM market_batch)"""

_FILINGS_BEFORE = silver_filings_ctes(f"ingestion_date < DATE '{settings.WINDOW_START}'")
_FILINGS_WINDOW = silver_filings_ctes(
    f"ingestion_date BETWEEN DATE '{settings.WINDOW_START}' AND DATE '{settings.WINDOW_END}'"
).replace("sf_raw", "w_raw").replace("sf_ok", "w_ok").replace("silver_filings AS", "window_batch AS")

REPLAY_FILINGS_WINDOW_SQL = f"""
WITH {_FILINGS_BEFORE}, {_FILINGS_WINDOW},
merged AS (
  SELECT b.* FROM window_batch b LEFT JOIN silver_filings t
    ON t.cik = b.cik AND t.filing_date = b.filing_date AND t.form_type = b.form_type
  WHERE t.cik IS NULL OR b.batch_seq >= t.batch_seq
  UNION ALL
  SELECT t.* FROM silver_filings t LEFT JOIN window_batch b
    ON t.cik = b.cik AND t.filing_date = b.filing_date AND t.form_type = b.form_type
  WHERE b.cik IS NULL OR t.batch_seq > b.batch_seq)
SELECT * FROM merged WHERE filing_date IN (SELECT filing_date FROM window_batch)"""

_BACKFILL_WINDOW = """
req AS (SELECT window_start, window_end FROM replay_requests
        WHERE request_id = (SELECT min(request_id) FROM replay_requests WHERE dataset = 'market_data'))"""

BACKFILL_RUN_SQL = f"""
WITH {_BACKFILL_WINDOW},
market_window AS (SELECT * FROM market_feed WHERE ingestion_date BETWEEN (SELECT window_start FROM req)
                                                              AND (SELECT window_end FROM req)),
{market_batch_ctes(source='market_window')}, {merged_prices_cte()}
SELECT {_PRICE_COLUMNS} FROM merged"""

QUARANTINE_REPLAY_MARKET_SQL = f"""
WITH held AS (
  SELECT arrival_seq,
         'missing:' || concat_ws(',', CASE WHEN {ticker('symbol')} IS NULL OR {ticker('symbol')} = '' THEN 'symbol' END,
                                      CASE WHEN price_date IS NULL THEN 'price_date' END) AS orig_reason
  FROM market_feed WHERE {ticker('symbol')} IS NULL OR {ticker('symbol')} = '' OR price_date IS NULL),
h AS (SELECT arrival_seq, min(orig_reason) AS orig_reason FROM held GROUP BY arrival_seq),
fx AS (SELECT arrival_seq, arg_max(struct_pack(symbol := symbol, price_date := price_date), (fixed_at, fix_id)) AS f
       FROM quarantine_fixes GROUP BY arrival_seq),
j AS (SELECT h.arrival_seq, h.orig_reason, fx.f FROM h LEFT JOIN fx ON h.arrival_seq = fx.arrival_seq),
d AS (SELECT arrival_seq,
             CASE WHEN f IS NULL THEN orig_reason
                  WHEN {ticker('f.symbol')} IS NULL OR {ticker('f.symbol')} = '' OR f.price_date IS NULL
                  THEN 'missing:' || concat_ws(',', CASE WHEN {ticker('f.symbol')} IS NULL OR {ticker('f.symbol')} = '' THEN 'symbol' END,
                                               CASE WHEN f.price_date IS NULL THEN 'price_date' END)
             END AS quarantine_reason FROM j)
SELECT arrival_seq, CASE WHEN quarantine_reason IS NULL THEN 'readmitted' ELSE 'quarantined' END AS outcome,
       quarantine_reason FROM d"""

GOLD_REBUILD_SQL = f"WITH {silver_filings_ctes()}, {master_ctes()} {COVERAGE_SUMMARY_SELECT}"

_DAILY_PRICES = f"""
{market_batch_ctes()}, {merged_prices_cte('daily_prices')}"""

DAILY_RUN_SQL = (
    f"WITH {_DAILY_PRICES}, {silver_filings_ctes()}, "
    + master_ctes().replace("FROM silver_prices", "FROM daily_prices")
    + f" {COVERAGE_SUMMARY_SELECT}"
)
