"""DuckDB SQL fragments that state the column rules independently of Spark.

The reference SQL of each job is assembled from these; tests run it in DuckDB
over the same tables and compare its rows with the Spark job's rows.
"""

from tickerlake.functions.text import WHITESPACE_CLASS
from tickerlake.functions.times import ISO_INSTANT_PATTERN

EXECUTION_TEXT = "2026-05-02T02:00:00+00:00"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def ticker(x: str) -> str:
    return f"replace(upper({strip(x)}), '.', '-')"


def cik(x: str) -> str:
    s = strip(x)
    return (f"CASE WHEN {s} IS NULL THEN NULL WHEN length({s}) >= 10 THEN {s} "
            f"WHEN left({s}, 1) IN ('-', '+') THEN left({s}, 1) || lpad(substr({s}, 2), 9, '0') "
            f"ELSE lpad({s}, 10, '0') END")


def cik_or_null(x: str) -> str:
    return f"CASE WHEN {strip(x)} = '' THEN NULL ELSE {cik(x)} END"


def _fraction(x: str) -> str:
    return f"regexp_extract({x}, '^.{{19}}\\.([0-9]{{1,6}})', 1)"


def _micros(x: str) -> str:
    return f"(CASE WHEN {_fraction(x)} = '' THEN 0 ELSE TRY_CAST(rpad({_fraction(x)}, 6, '0') AS INTEGER) END)"


def utc_ts(x: str) -> str:
    """TIMESTAMP holding the UTC wall-clock time of ISO text, or NULL.

    The text is validated against the full pattern first; the fixed-width
    parts are then sliced by position.
    """
    zulu = f"right({x}, 1) = 'Z'"
    off = f"right({x}, 6)"
    off_h = f"TRY_CAST(substr({off}, 2, 2) AS INTEGER)"
    off_m = f"TRY_CAST(substr({off}, 5, 2) AS INTEGER)"
    local = f"try_strptime(substr({x}, 1, 10) || ' ' || substr({x}, 12, 8), '%Y-%m-%d %H:%M:%S')"
    offset = (f"(CASE WHEN {zulu} THEN 0 ELSE (CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
              f"({off_h} * 60 + {off_m}) END)")
    valid = (f"(regexp_matches({x}, '{ISO_INSTANT_PATTERN}') AND TRY_CAST(substr({x}, 18, 2) AS INTEGER) < 60 "
             f"AND ({zulu} OR ({off_h} < 24 AND {off_m} < 60)))")
    return f"(CASE WHEN {valid} THEN {local} + to_microseconds({_micros(x)}) - to_minutes({offset}) END)"


def utc_text(x: str) -> str:
    ts = utc_ts(x)
    return (f"(CASE WHEN {ts} IS NOT NULL THEN strftime({ts}, '%Y-%m-%dT%H:%M:%S') || "
            f"(CASE WHEN {_micros(x)} > 0 THEN '.' || lpad(CAST({_micros(x)} AS VARCHAR), 6, '0') ELSE '' END) "
            f"|| '+00:00' END)")


def utc_date(x: str) -> str:
    return f"CAST({utc_ts(x)} AS DATE)"


def label(d: str, prefix: str = "ingestion_date=") -> str:
    return f"('{prefix}' || strftime({d}, '%Y-%m-%d'))"


def window_filter(start: str | None, end: str | None) -> str:
    parts = ["TRUE"]
    if start:
        parts.append(f"ingestion_date >= DATE '{start}'")
    if end:
        parts.append(f"ingestion_date <= DATE '{end}'")
    return " AND ".join(parts)


def market_batch_ctes(start: str | None = None, end: str | None = None, source: str = "market_feed") -> str:
    """CTEs ``mb_ok`` and ``market_batch``: the deduplicated Silver batch of a window."""
    return f"""
mb_raw AS (SELECT *, {ticker('symbol')} AS _sym FROM {source} WHERE {window_filter(start, end)}),
mb_ok AS (
  SELECT _sym AS symbol, price_date, coalesce(price, close_price) AS close_price,
         coalesce(volume, trade_volume) AS trade_volume, coalesce(source_system, 'market_api') AS source_system,
         {utc_text('extracted_at')} AS extracted_at, '{EXECUTION_TEXT}' AS processing_timestamp,
         batch_seq, venue, arrival_seq
  FROM mb_raw WHERE _sym IS NOT NULL AND _sym <> '' AND price_date IS NOT NULL),
market_batch AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, price_date ORDER BY batch_seq DESC, arrival_seq) AS _rn
    FROM mb_ok) WHERE _rn = 1)"""


def merged_prices_cte(name: str = "merged") -> str:
    """CTE merging ``market_batch`` into ``silver_prices``: newer or same run wins, nothing deleted."""
    return f"""
{name} AS (
  SELECT b.symbol, b.price_date, b.close_price, b.trade_volume, b.source_system, b.extracted_at,
         b.processing_timestamp, b.batch_seq, b.venue
  FROM market_batch b LEFT JOIN silver_prices t ON t.symbol = b.symbol AND t.price_date = b.price_date
  WHERE t.symbol IS NULL OR b.batch_seq >= t.batch_seq
  UNION ALL
  SELECT t.symbol, t.price_date, t.close_price, t.trade_volume, t.source_system, t.extracted_at,
         t.processing_timestamp, t.batch_seq, CAST(NULL AS VARCHAR) AS venue
  FROM silver_prices t LEFT JOIN market_batch b ON t.symbol = b.symbol AND t.price_date = b.price_date
  WHERE b.symbol IS NULL OR t.batch_seq > b.batch_seq)"""


def silver_filings_ctes(where: str = "TRUE") -> str:
    """CTE ``silver_filings``: filings upserted from the selected feed rows into an empty table."""
    return f"""
sf_raw AS (SELECT *, {cik_or_null('cik')} AS _cik, nullif({strip('form_type')}, '') AS _form FROM filing_feed WHERE {where}),
sf_ok AS (
  SELECT _cik AS cik, {ticker('ticker')} AS ticker, filing_url, _form AS form_type, filing_date,
         coalesce(source_system, 'sec_submissions') AS source_system, {utc_text('extracted_at')} AS extracted_at,
         '{EXECUTION_TEXT}' AS processing_timestamp, batch_seq, arrival_seq
  FROM sf_raw WHERE _cik IS NOT NULL AND filing_date IS NOT NULL AND _form IS NOT NULL),
silver_filings AS (
  SELECT * EXCLUDE (_rn, arrival_seq) FROM (
    SELECT *, row_number() OVER (PARTITION BY cik, filing_date, form_type ORDER BY batch_seq DESC, arrival_seq) AS _rn
    FROM sf_ok) WHERE _rn = 1)"""


def master_ctes() -> str:
    """CTEs ``security_master`` (and its parts) from ``silver_prices`` and ``silver_filings``."""
    return f"""
latest_market AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY price_date DESC) AS _rn FROM silver_prices) WHERE _rn = 1),
latest_filing AS (SELECT ticker, max({utc_ts('extracted_at')}) AS latest_filing_at FROM silver_filings GROUP BY ticker),
security_snapshot AS (
  SELECT m.symbol AS ticker, m.close_price, m.trade_volume, {utc_ts('m.extracted_at')} AS market_extracted_at,
         f.latest_filing_at
  FROM latest_market m LEFT JOIN latest_filing f ON m.symbol = f.ticker),
security_master AS (
  SELECT *, CASE WHEN latest_filing_at IS NULL THEN 'market_only' ELSE 'market_and_sec' END AS coverage_status
  FROM security_snapshot),
security_enriched AS (
  SELECT m.ticker, u.company_name, u.sector, u.primary_exchange, u.asset_class, u.country_code, u.currency_code,
         u.region, u.industry_group, m.close_price, m.trade_volume, m.market_extracted_at, m.latest_filing_at,
         m.coverage_status
  FROM security_master m LEFT JOIN security_universe u ON m.ticker = u.ticker)"""


def exact_mean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(30,10))) AS DOUBLE) / nullif(count({c}), 0)"


COVERAGE_SUMMARY_SELECT = f"""
SELECT sector, region, coverage_status, count(*) AS security_count,
       CAST(sum(trade_volume) AS BIGINT) AS total_trade_volume,
       {exact_mean('close_price')} AS average_close_price,
       max(market_extracted_at) AS latest_market_extract_at
FROM security_enriched GROUP BY sector, region, coverage_status"""
