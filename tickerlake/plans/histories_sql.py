"""Reference SQL (DuckDB) for the jobs over the history of prices, listings and filings."""

from tickerlake.plans import settings
from tickerlake.plans.sql_fragments import market_batch_ctes, merged_prices_cte, silver_filings_ctes, ticker

LISTING_PERIODS_SQL = """
SELECT ticker, event_date AS effective_from,
       CAST(lead(event_date) OVER (PARTITION BY ticker ORDER BY event_date) - 1 AS DATE) AS effective_to,
       listing_status, company_name, sector, region, primary_exchange
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, event_date ORDER BY recorded_at DESC, listing_event_id DESC) AS rn
      FROM listing_events) WHERE rn = 1"""

PRICES_AS_LISTED_SQL = f"""
WITH periods AS ({LISTING_PERIODS_SQL})
SELECT s.symbol, s.price_date, s.close_price, s.trade_volume, p.listing_status, p.company_name, p.sector, p.region,
       p.primary_exchange
FROM silver_prices s ASOF LEFT JOIN periods p ON s.symbol = p.ticker AND s.price_date >= p.effective_from"""

CORRECTION_LATENCY_SQL = f"""
WITH late AS (SELECT DISTINCT arrival_seq, {ticker('symbol')} AS symbol, strftime(ingestion_date, '%Y-%m') AS month,
                     CAST(ingestion_date - price_date AS INTEGER) AS days
              FROM market_feed WHERE price_date < ingestion_date)
SELECT symbol, month, count(*) AS corrections, CAST(median(days) AS DOUBLE) AS median_days_late, max(days) AS max_days_late
FROM late WHERE symbol <> '' GROUP BY symbol, month"""

PRICE_HISTORY_GAPS_SQL = """
WITH days AS (SELECT price_date, row_number() OVER (ORDER BY price_date) AS n
              FROM (SELECT DISTINCT price_date FROM silver_prices)),
spans AS (SELECT symbol, min(price_date) AS low, max(price_date) AS high FROM silver_prices GROUP BY symbol),
missing AS (SELECT s.symbol, d.price_date, d.n FROM spans s JOIN days d ON d.price_date BETWEEN s.low AND s.high
            WHERE (s.symbol, d.price_date) NOT IN (SELECT (symbol, price_date) FROM silver_prices)),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS run FROM missing)
SELECT symbol, min(price_date) AS gap_start, max(price_date) AS gap_end, count(*) AS missing_days
FROM runs GROUP BY symbol, run"""

VOLUME_UNIT_ERRORS_SQL = f"""
WITH {market_batch_ctes()}, {merged_prices_cte()},
typical AS (SELECT symbol, CAST(median(trade_volume) AS DOUBLE) AS typical_volume FROM merged GROUP BY symbol)
SELECT symbol, price_date, trade_volume, typical_volume, batch_seq
FROM merged JOIN typical USING (symbol) WHERE trade_volume > {settings.VOLUME_FACTOR} * typical_volume"""

FILING_PRICE_MOVES_SQL = f"""
WITH {market_batch_ctes()}, {merged_prices_cte()}, {silver_filings_ctes()},
priced AS (SELECT symbol, price_date, close_price FROM merged WHERE close_price IS NOT NULL)
SELECT f.cik, f.filing_date, f.form_type, f.ticker, b.price_date AS before_date, b.close_price AS price_before,
       a.price_date AS after_date, a.close_price AS price_after, a.close_price / nullif(b.close_price, 0) - 1 AS price_change
FROM silver_filings f
ASOF LEFT JOIN priced b ON f.ticker = b.symbol AND f.filing_date > b.price_date
ASOF LEFT JOIN priced a ON f.ticker = a.symbol AND f.filing_date < a.price_date"""
