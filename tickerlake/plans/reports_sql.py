"""Reference SQL (DuckDB) for the read-only report jobs."""

from tickerlake.plans.sql_fragments import (
    cik, label, silver_filings_ctes, strip, ticker, utc_date, utc_text, utc_ts,
)

CONFORMED_TICKERS_SQL = f"""
SELECT raw_value, {ticker('raw_value')} AS ticker FROM (
  SELECT symbol AS raw_value FROM market_feed UNION SELECT ticker FROM filing_feed) WHERE raw_value IS NOT NULL"""

CONFORMED_CIKS_SQL = f"""
SELECT raw_value, {cik('raw_value')} AS cik FROM (
  SELECT cik AS raw_value FROM filing_feed UNION SELECT value FROM tracked_lists WHERE side = 'cik')
WHERE raw_value IS NOT NULL"""

UTC_EXTRACTION_TIMES_SQL = f"""
SELECT raw_value, {utc_date('raw_value')} AS utc_date, {utc_text('raw_value')} AS utc_text FROM (
  SELECT extracted_at AS raw_value FROM market_feed UNION SELECT extracted_at FROM filing_feed)
WHERE raw_value IS NOT NULL"""

INGESTION_PARTITION_LABELS_SQL = f"""
SELECT 'market_data' AS dataset, ingestion_date, {label('ingestion_date')} AS partition_label, count(*) AS row_count
FROM market_feed GROUP BY ingestion_date
UNION ALL
SELECT 'sec_submissions', ingestion_date, {label('ingestion_date')}, count(*) FROM filing_feed GROUP BY ingestion_date"""

CURATED_MARKET_FIRST_PER_SYMBOL_SQL = f"""
SELECT symbol, close_price, trade_volume, source_system, extracted_at FROM (
  SELECT {ticker('symbol')} AS symbol, price AS close_price, volume AS trade_volume,
         coalesce(source_system, 'market_api') AS source_system, extracted_at,
         row_number() OVER (PARTITION BY {ticker('symbol')} ORDER BY arrival_seq) AS _rn
  FROM market_feed WHERE {ticker('symbol')} <> '')
WHERE _rn = 1"""

CURATED_FILINGS_FIRST_PER_URL_SQL = f"""
SELECT {cik('cik')} AS cik, {ticker('ticker')} AS ticker, filing_url, form_type, filing_date,
       coalesce(source_system, 'sec_submissions') AS source_system, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY {strip('filing_url')} ORDER BY arrival_seq) AS _rn
  FROM filing_feed WHERE {strip('filing_url')} <> '')
WHERE _rn = 1"""

_MARKET_REASON = ("CASE WHEN symbol IS NULL OR symbol = '' OR price_date IS NULL THEN 'missing:' || "
                  "concat_ws(',', CASE WHEN symbol IS NULL OR symbol = '' THEN 'symbol' END, "
                  "CASE WHEN price_date IS NULL THEN 'price_date' END) END")
_FILINGS_REASON = ("CASE WHEN cik IS NULL OR cik = '' OR filing_url IS NULL OR filing_url = '' OR filing_date IS NULL "
                   "OR form_type IS NULL OR form_type = '' THEN 'missing:' || concat_ws(',', "
                   "CASE WHEN cik IS NULL OR cik = '' THEN 'cik' END, "
                   "CASE WHEN filing_url IS NULL OR filing_url = '' THEN 'filing_url' END, "
                   "CASE WHEN filing_date IS NULL THEN 'filing_date' END, "
                   "CASE WHEN form_type IS NULL OR form_type = '' THEN 'form_type' END) END")

MARKET_QUARANTINE_SPLIT_SQL = f"SELECT *, {_MARKET_REASON} AS quarantine_reason FROM market_feed"

FILINGS_QUARANTINE_SPLIT_SQL = f"SELECT *, {_FILINGS_REASON} AS quarantine_reason FROM filing_feed"

QUARANTINE_SAMPLE_SQL = f"""
WITH rej AS (SELECT *, {_MARKET_REASON} AS quarantine_reason FROM market_feed),
r AS (SELECT * FROM rej WHERE quarantine_reason IS NOT NULL),
totals AS (SELECT quarantine_reason, count(*) AS reason_total FROM r GROUP BY 1),
ranked AS (SELECT DISTINCT quarantine_reason, arrival_seq, ingestion_date, symbol, price_date, extracted_at,
                  dense_rank() OVER (PARTITION BY quarantine_reason ORDER BY arrival_seq) AS _rk FROM r)
SELECT k.quarantine_reason, arrival_seq, ingestion_date, symbol, price_date, extracted_at, reason_total
FROM ranked k JOIN totals t ON k.quarantine_reason = t.quarantine_reason WHERE _rk <= 10"""

QUARANTINE_REASON_COUNTS_SQL = f"""
WITH m AS (SELECT ingestion_date, arrival_seq, {_MARKET_REASON} AS quarantine_reason FROM market_feed),
f AS (SELECT ingestion_date, arrival_seq, {_FILINGS_REASON} AS quarantine_reason FROM filing_feed)
SELECT 'market_data' AS dataset, ingestion_date, quarantine_reason, count(*) AS rejected_rows,
       count(DISTINCT arrival_seq) AS distinct_rows FROM m WHERE quarantine_reason IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'sec_submissions', ingestion_date, quarantine_reason, count(*), count(DISTINCT arrival_seq)
FROM f WHERE quarantine_reason IS NOT NULL GROUP BY 2, 3"""

NOT_NULL_FAILURES_SQL = "SELECT * FROM market_feed WHERE symbol IS NULL"

UNIQUE_FAILURES_SQL = """
SELECT CAST(ticker AS VARCHAR) AS value, count(*) AS occurrences FROM security_universe
WHERE ticker IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

ACCEPTED_VALUE_FAILURES_SQL = """
SELECT source_system AS value, count(*) AS occurrences FROM market_feed
WHERE source_system IS NOT NULL AND source_system NOT IN ('market_api') GROUP BY 1"""

BACKFILL_BATCHES_SQL = f"""
WITH r AS (SELECT request_id, window_start, window_end, coalesce(batch_size_days, 3) AS n FROM replay_requests),
b AS (SELECT request_id, window_end, n, unnest(range(0, CAST(ceil((window_end - window_start + 1) / n) AS BIGINT))) AS i,
             window_start FROM r),
c AS (SELECT request_id, CAST(i + 1 AS INTEGER) AS batch_id, CAST(window_start + CAST(i * n AS INTEGER) AS DATE) AS start_date,
             least(CAST(window_start + CAST(i * n + n - 1 AS INTEGER) AS DATE), window_end) AS end_date FROM b)
SELECT request_id, batch_id, start_date, end_date,
       list_transform(generate_series(start_date, end_date, INTERVAL 1 DAY), lambda d: 'ingestion_date=' || strftime(d, '%Y-%m-%d'))
         AS partition_keys
FROM c"""

LATE_REPLAY_PLAN_SQL = """
WITH d AS (SELECT DISTINCT price_date FROM market_feed WHERE price_date < ingestion_date),
s AS (SELECT min(price_date) AS a, max(price_date) AS z FROM d),
b AS (SELECT a, z, unnest(range(0, CAST(ceil((z - a + 1) / 3) AS BIGINT))) AS i FROM s WHERE a IS NOT NULL),
c AS (SELECT CAST(i + 1 AS INTEGER) AS batch_id, CAST(a + CAST(i * 3 AS INTEGER) AS DATE) AS start_date,
             least(CAST(a + CAST(i * 3 + 2 AS INTEGER) AS DATE), z) AS end_date FROM b)
SELECT batch_id, start_date, end_date,
       coalesce((SELECT list(price_date ORDER BY price_date) FROM d WHERE price_date BETWEEN start_date AND end_date),
                CAST([] AS DATE[])) AS partition_dates
FROM c"""

_STATUS = """
st AS (
  SELECT request_id, partition_key, arg_max(struct_pack(failed := failed, rows_written := rows_written),
                                             (attempt, failed, rows_written)) AS d
  FROM (SELECT *, status = 'failed' AS failed FROM replay_outcomes) GROUP BY request_id, partition_key),
status AS (SELECT request_id, partition_key, CASE WHEN d.failed THEN 'failed' ELSE 'succeeded' END AS status,
                  CASE WHEN NOT d.failed THEN d.rows_written END AS rows_written FROM st)"""

REPLAY_MANIFEST_SQL = f"""
WITH {_STATUS},
l AS (SELECT request_id,
             list_sort(list(partition_key) FILTER (WHERE status = 'succeeded')) AS ok,
             list_sort(list(partition_key) FILTER (WHERE status = 'failed')) AS bad
      FROM status GROUP BY request_id)
SELECT r.request_id, r.pipeline_name, r.requested_at AS generated_at, r.window_start AS requested_window_start,
       r.window_end AS requested_window_end, coalesce(l.ok, CAST([] AS VARCHAR[])) AS successful_partitions,
       coalesce(l.bad, CAST([] AS VARCHAR[])) AS failed_partitions, len(coalesce(l.bad, [])) > 0 AS rerun_required
FROM replay_requests r LEFT JOIN l ON r.request_id = l.request_id"""

REPLAY_RECONCILE_SQL = f"""
WITH {_STATUS},
e AS (SELECT request_id, 'ingestion_date=' || strftime(unnest(generate_series(window_start, window_end, INTERVAL 1 DAY)), '%Y-%m-%d')
             AS partition_key FROM replay_requests)
SELECT coalesce(e.request_id, s.request_id) AS request_id, coalesce(e.partition_key, s.partition_key) AS partition_key,
       CASE WHEN e.request_id IS NULL THEN 'unexpected' WHEN s.status IS NULL THEN 'missing'
            WHEN s.status = 'failed' THEN 'failed' ELSE 'ok' END AS state,
       s.rows_written
FROM e FULL OUTER JOIN status s ON e.request_id = s.request_id AND e.partition_key = s.partition_key"""

IMPACTED_BUSINESS_DATES_SQL = f"""
SELECT ingestion_date, min(price_date) AS earliest_price_date, max(price_date) AS latest_price_date,
       count(*) AS late_rows, count(DISTINCT CASE WHEN {ticker('symbol')} <> '' THEN {ticker('symbol')} END) AS late_symbols
FROM market_feed WHERE price_date < ingestion_date GROUP BY ingestion_date"""

RERUN_DUPLICATE_ROWS_SQL = """
WITH m AS (SELECT ingestion_date, arrival_seq, count(*) AS c FROM (SELECT DISTINCT * FROM market_feed) GROUP BY 1, 2),
mr AS (SELECT ingestion_date, arrival_seq, count(*) AS c FROM market_feed GROUP BY 1, 2),
mk AS (SELECT r.ingestion_date, r.arrival_seq, r.c AS rows_, m.c AS distinct_ FROM mr r JOIN m USING (ingestion_date, arrival_seq)),
f AS (SELECT ingestion_date, arrival_seq, count(*) AS c FROM (SELECT DISTINCT * FROM filing_feed) GROUP BY 1, 2),
fr AS (SELECT ingestion_date, arrival_seq, count(*) AS c FROM filing_feed GROUP BY 1, 2),
fk AS (SELECT r.ingestion_date, r.arrival_seq, r.c AS rows_, f.c AS distinct_ FROM fr r JOIN f USING (ingestion_date, arrival_seq))
SELECT 'market_data' AS dataset, ingestion_date, count(*) FILTER (WHERE rows_ > 1) AS repeated_keys,
       CAST(sum(rows_ - distinct_) AS BIGINT) AS surplus_rows FROM mk GROUP BY 2 HAVING sum(rows_ - distinct_) > 0
UNION ALL
SELECT 'sec_submissions', ingestion_date, count(*) FILTER (WHERE rows_ > 1), CAST(sum(rows_ - distinct_) AS BIGINT)
FROM fk GROUP BY 2 HAVING sum(rows_ - distinct_) > 0"""

BRONZE_PARTITION_ROW_COUNTS_SQL = """
SELECT 'market_data' AS dataset, ingestion_date, batch_seq, count(*) AS row_count,
       count(DISTINCT arrival_seq) AS distinct_arrivals, count(*) FILTER (WHERE price_date < ingestion_date) AS late_rows
FROM market_feed GROUP BY 2, 3
UNION ALL
SELECT 'sec_submissions', ingestion_date, batch_seq, count(*), count(DISTINCT arrival_seq),
       count(*) FILTER (WHERE filing_date < ingestion_date) FROM filing_feed GROUP BY 2, 3"""

PRICE_CORRECTIONS_SQL = f"""
WITH r AS (SELECT {ticker('symbol')} AS symbol, price_date, batch_seq, arrival_seq, coalesce(price, close_price) AS price
           FROM market_feed),
k AS (SELECT * FROM r WHERE symbol <> '' AND price_date IS NOT NULL AND price IS NOT NULL)
SELECT symbol, price_date, arg_min(price, (batch_seq, arrival_seq)) AS first_price,
       arg_max(price, (batch_seq, -arrival_seq)) AS final_price,
       count(DISTINCT price) AS distinct_prices, count(DISTINCT batch_seq) AS batches
FROM k GROUP BY symbol, price_date HAVING count(DISTINCT price) > 1"""

FILING_ONLY_TICKERS_SQL = f"""
WITH {silver_filings_ctes()}
SELECT ticker, count(*) AS filings, max({utc_ts('extracted_at')}) AS latest_filing_at
FROM silver_filings WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT symbol FROM silver_prices)
GROUP BY ticker"""

STALE_PRICE_SYMBOLS_SQL = """
SELECT symbol, max(price_date) AS latest_price_date, CAST(DATE '2026-03-11' - max(price_date) AS INTEGER) AS days_stale
FROM silver_prices GROUP BY symbol HAVING max(price_date) < DATE '2026-03-11' - INTERVAL 3 DAY"""

UNIVERSE_COVERAGE_GAPS_SQL = f"""
WITH a AS (SELECT DISTINCT ticker FROM security_universe WHERE is_active),
p AS (SELECT DISTINCT symbol FROM silver_prices),
f AS (SELECT DISTINCT {ticker('ticker')} AS t FROM filing_feed)
SELECT ticker, CASE WHEN NOT hp AND NOT hf THEN 'neither' WHEN NOT hp THEN 'no_prices' ELSE 'no_filings' END AS gap
FROM (SELECT ticker, ticker IN (SELECT symbol FROM p) AS hp, ticker IN (SELECT t FROM f WHERE t IS NOT NULL) AS hf FROM a)
WHERE NOT hp OR NOT hf"""

CIK_TICKER_CONFLICTS_SQL = f"""
WITH p AS (SELECT DISTINCT {cik('cik')} AS c, {ticker('ticker')} AS t FROM filing_feed
           WHERE {strip('cik')} <> '' AND {ticker('ticker')} <> '')
SELECT 'cik' AS kind, c AS value, list_sort(list(t)) AS partners FROM p GROUP BY c HAVING count(*) > 1
UNION ALL
SELECT 'ticker', t, list_sort(list(c)) FROM p GROUP BY t HAVING count(*) > 1"""

WATCHLIST_PAIRS_SQL = """
SELECT c.list_id, c.position AS pair_index, c.value AS cik_value, t.value AS ticker_value
FROM (SELECT * FROM tracked_lists WHERE side = 'cik') c
JOIN (SELECT * FROM tracked_lists WHERE side = 'ticker') t ON c.list_id = t.list_id AND c.position = t.position"""

BRONZE_REQUEST_MANIFEST_SQL = f"""
WITH t AS (SELECT list_id, list_date, {ticker('value')} AS tk,
                  row_number() OVER (PARTITION BY list_id ORDER BY position, entry_id) - 1 AS o
           FROM tracked_lists WHERE side = 'ticker')
SELECT list_id, CAST(o // 5 AS INTEGER) AS chunk_no,
       'bronze/market_data/ingestion_date=' || strftime(min(list_date), '%Y-%m-%d') AS target,
       list(tk ORDER BY o) AS tickers
FROM t GROUP BY list_id, o // 5"""


def _long_form(table_name: str) -> str:
    return (f"SELECT '{table_name}' AS table_name, column_name, value FROM "
            f"(SELECT COLUMNS(*)::VARCHAR FROM {table_name}) "
            f"UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))")


QUALITY_REPORT_SQL = f"""
WITH long AS ({' UNION ALL '.join(_long_form(t) for t in ('market_feed', 'filing_feed', 'security_universe', 'silver_prices'))}),
joined AS (SELECT r.rule_id, r.check_name, r.accepted_values, l.value
           FROM quality_rules r JOIN long l ON r.table_name = l.table_name AND r.column_name = l.column_name),
nn AS (SELECT rule_id, count(*) FILTER (WHERE value IS NULL) AS failures FROM joined WHERE check_name = 'not_null' GROUP BY 1),
un AS (SELECT rule_id, count(*) AS failures FROM (
         SELECT rule_id, value FROM joined WHERE check_name = 'unique' AND value IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
       GROUP BY 1),
av AS (SELECT rule_id, count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND NOT list_contains(coalesce(accepted_values, CAST([] AS VARCHAR[])), value))
              AS failures FROM joined WHERE check_name = 'accepted_values' GROUP BY 1),
f AS (SELECT * FROM nn UNION ALL SELECT * FROM un UNION ALL SELECT * FROM av)
SELECT r.rule_id, r.table_name, r.column_name, r.check_name, CAST(coalesce(f.failures, 0) AS BIGINT) AS failures,
       coalesce(f.failures, 0) = 0 AS passed
FROM quality_rules r LEFT JOIN f ON r.rule_id = f.rule_id"""

QUARANTINE_FIX_BACKLOG_SQL = f"""
WITH held AS (
  SELECT DISTINCT arrival_seq, ingestion_date,
         'missing:' || concat_ws(',', CASE WHEN {ticker('symbol')} IS NULL OR {ticker('symbol')} = '' THEN 'symbol' END,
                                      CASE WHEN price_date IS NULL THEN 'price_date' END) AS quarantine_reason
  FROM market_feed WHERE {ticker('symbol')} IS NULL OR {ticker('symbol')} = '' OR price_date IS NULL)
SELECT ingestion_date, quarantine_reason, count(*) AS open_rows,
       CAST(DATE '2026-05-02' - ingestion_date AS INTEGER) AS age_days
FROM held WHERE arrival_seq NOT IN (SELECT arrival_seq FROM quarantine_fixes WHERE arrival_seq IS NOT NULL)
GROUP BY ingestion_date, quarantine_reason"""

VENUE_ADOPTION_SQL = """
SELECT ingestion_date, count(*) AS rows, count(venue) AS rows_with_venue, count(DISTINCT venue) AS distinct_venues
FROM market_feed GROUP BY ingestion_date"""

FILING_FORM_MIX_SQL = f"""
WITH {silver_filings_ctes()}
SELECT CAST(date_trunc('month', filing_date) AS DATE) AS filing_month, form_type, count(*) AS filings,
       count(DISTINCT cik) AS filers
FROM silver_filings GROUP BY 1, 2"""
