"""Reference SQL (DuckDB) for the jobs that write Bronze and Silver."""

from tickerlake.plans import settings
from tickerlake.plans.sql_fragments import (
    cik_or_null, market_batch_ctes, merged_prices_cte, silver_filings_ctes, ticker, utc_date, utc_text,
)

_PRICE_COLUMNS = ("symbol, price_date, close_price, trade_volume, source_system, extracted_at, "
                  "processing_timestamp, batch_seq, venue")

BRONZE_WINDOW_SCAN_SQL = f"""
SELECT * FROM market_feed
WHERE ingestion_date BETWEEN DATE '{settings.WINDOW_START}' AND DATE '{settings.WINDOW_END}'"""

BRONZE_MARKET_LANDING_SQL = f"""
SELECT arrival_seq, batch_seq, ingestion_date, {ticker('symbol')} AS symbol,
       coalesce(price, close_price) AS close_price, coalesce(volume, trade_volume) AS trade_volume,
       coalesce(price_date, {utc_date('extracted_at')}) AS price_date, 'market_api' AS source_system,
       {utc_text('extracted_at')} AS extracted_at, venue
FROM market_feed"""

BRONZE_FILINGS_LANDING_SQL = f"""
SELECT arrival_seq, batch_seq, ingestion_date, {cik_or_null('cik')} AS cik, {ticker('ticker')} AS ticker,
       filing_url, form_type, coalesce(filing_date, {utc_date('extracted_at')}) AS filing_date,
       'sec_submissions' AS source_system, {utc_text('extracted_at')} AS extracted_at
FROM filing_feed"""

SILVER_MARKET_UPSERT_SQL = f"""
WITH {market_batch_ctes(settings.WINDOW_START, settings.WINDOW_END)}, {merged_prices_cte()}
SELECT {_PRICE_COLUMNS} FROM merged"""

SILVER_MARKET_UPSERT_ALL_DAYS_SQL = f"""
WITH {market_batch_ctes()}, {merged_prices_cte()}
SELECT {_PRICE_COLUMNS} FROM merged"""

SILVER_FILINGS_UPSERT_SQL = f"WITH {silver_filings_ctes()} SELECT * FROM silver_filings"

SILVER_FULL_REFRESH_SQL = f"WITH {market_batch_ctes()} SELECT {_PRICE_COLUMNS} FROM market_batch"

COMPACT_SILVER_PRICES_SQL = "SELECT * FROM silver_prices"

SILVER_PRICE_CHANGES_SQL = f"""
WITH {market_batch_ctes()}, {merged_prices_cte('after_')},
before_ AS (SELECT *, CAST(NULL AS VARCHAR) AS venue FROM silver_prices),
j AS (SELECT b.symbol IS NOT NULL AS in_before, a.symbol IS NOT NULL AS in_after, b AS bv, a AS av
      FROM before_ b FULL OUTER JOIN after_ a ON b.symbol = a.symbol AND b.price_date = a.price_date)
SELECT unnest(bv), 'delete' AS _change_type FROM j WHERE NOT in_after
UNION ALL SELECT unnest(av), 'insert' FROM j WHERE NOT in_before
UNION ALL SELECT unnest(bv), 'update_preimage' FROM j WHERE in_before AND in_after AND bv IS DISTINCT FROM av
UNION ALL SELECT unnest(av), 'update_postimage' FROM j WHERE in_before AND in_after AND bv IS DISTINCT FROM av"""

UNIVERSE_LOAD_SQL = "SELECT * FROM security_universe"

SILVER_CHANGE_COUNTS_SQL = f"""
WITH changes AS ({SILVER_PRICE_CHANGES_SQL})
SELECT price_date, count(*) FILTER (WHERE _change_type = 'insert') AS inserted,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS updated,
       count(*) FILTER (WHERE _change_type = 'delete') AS deleted
FROM changes GROUP BY price_date"""
