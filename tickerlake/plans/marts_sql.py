"""Reference SQL (DuckDB) for the mart jobs, over the stored tables as views."""

from tickerlake.plans.sql_fragments import (
    COVERAGE_SUMMARY_SELECT, exact_mean, master_ctes, silver_filings_ctes, utc_ts,
)

STAGED_MARKET_SQL = f"""
SELECT symbol, CAST(close_price AS DOUBLE) AS close_price, CAST(trade_volume AS BIGINT) AS trade_volume,
       source_system, {utc_ts('extracted_at')} AS extracted_at
FROM silver_prices"""

STAGED_FILINGS_SQL = f"""
WITH {silver_filings_ctes()}
SELECT cik, ticker, filing_url, source_system, {utc_ts('extracted_at')} AS extracted_at FROM silver_filings"""

LATEST_FILING_PER_TICKER_SQL = f"""
WITH {silver_filings_ctes()}
SELECT ticker, max({utc_ts('extracted_at')}) AS latest_filing_at FROM silver_filings GROUP BY ticker"""

SECURITY_SNAPSHOT_SQL = f"WITH {silver_filings_ctes()}, {master_ctes()} SELECT * FROM security_snapshot"

SECURITY_MASTER_SQL = f"WITH {silver_filings_ctes()}, {master_ctes()} SELECT * FROM security_master"

SECURITY_ENRICHED_SQL = f"WITH {silver_filings_ctes()}, {master_ctes()} SELECT * FROM security_enriched"

COVERAGE_SUMMARY_SQL = f"WITH {silver_filings_ctes()}, {master_ctes()} {COVERAGE_SUMMARY_SELECT}"

DAILY_COVERAGE_SUMMARY_SQL = f"""
WITH {silver_filings_ctes()},
first_filing AS (SELECT ticker, min(filing_date) AS ff FROM silver_filings WHERE ticker IS NOT NULL GROUP BY ticker),
tagged AS (
  SELECT p.price_date, p.close_price, p.trade_volume, u.sector, u.region,
         CASE WHEN f.ff IS NOT NULL AND f.ff <= p.price_date THEN 'market_and_sec' ELSE 'market_only' END AS coverage_status
  FROM silver_prices p LEFT JOIN first_filing f ON p.symbol = f.ticker
  LEFT JOIN security_universe u ON p.symbol = u.ticker)
SELECT price_date, sector, region, coverage_status, count(*) AS security_count,
       CAST(sum(trade_volume) AS BIGINT) AS total_trade_volume, {exact_mean('close_price')} AS average_close_price
FROM tagged GROUP BY price_date, sector, region, coverage_status"""
