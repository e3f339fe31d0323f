"""Explicit schemas of every stored table.

Reads never infer types: a producer that changes a column's type must fail
loudly instead of silently changing the meaning of downstream marts.
All fields are nullable; constraints are enforced by quality checks.
"""

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
L = T.LongType()
I = T.IntegerType()
F = T.DoubleType()
B = T.BooleanType()
NTZ = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MARKET_FEED = _struct(
    ("arrival_seq", L), ("batch_seq", L), ("ingestion_date", D), ("symbol", S),
    ("price", F), ("close_price", F), ("volume", L), ("trade_volume", L),
    ("price_date", D), ("source_system", S), ("extracted_at", S), ("venue", S),
)

FILING_FEED = _struct(
    ("arrival_seq", L), ("batch_seq", L), ("ingestion_date", D), ("cik", S), ("ticker", S),
    ("filing_url", S), ("form_type", S), ("filing_date", D), ("source_system", S),
    ("extracted_at", S),
)

SECURITY_UNIVERSE = _struct(
    ("ticker", S), ("company_name", S), ("sector", S), ("is_active", B),
    ("primary_exchange", S), ("asset_class", S), ("country_code", S), ("currency_code", S),
    ("listing_status", S), ("security_type", S), ("issuer_category", S), ("region", S),
    ("industry_group", S),
)

SILVER_PRICES = _struct(
    ("symbol", S), ("price_date", D), ("close_price", F), ("trade_volume", L),
    ("source_system", S), ("extracted_at", S), ("processing_timestamp", S), ("batch_seq", L),
)

LISTING_EVENTS = _struct(
    ("listing_event_id", L), ("ticker", S), ("event_date", D), ("listing_status", S),
    ("company_name", S), ("sector", S), ("region", S), ("primary_exchange", S), ("recorded_at", NTZ),
)

REPLAY_REQUESTS = _struct(
    ("request_id", L), ("pipeline_name", S), ("dataset", S), ("window_start", D),
    ("window_end", D), ("batch_size_days", I), ("requested_at", NTZ),
)

REPLAY_OUTCOMES = _struct(
    ("outcome_id", L), ("request_id", L), ("partition_key", S), ("status", S),
    ("attempt", I), ("reported_at", NTZ), ("rows_written", L),
)

QUARANTINE_FIXES = _struct(
    ("fix_id", L), ("arrival_seq", L), ("symbol", S), ("price", F), ("volume", L),
    ("price_date", D), ("source_system", S), ("extracted_at", S), ("fixed_at", NTZ),
)

TRACKED_LISTS = _struct(
    ("entry_id", L), ("list_id", L), ("list_date", D), ("side", S), ("position", I),
    ("value", S),
)

QUALITY_RULES = T.StructType([
    T.StructField("rule_id", L, True),
    T.StructField("table_name", S, True),
    T.StructField("column_name", S, True),
    T.StructField("check_name", S, True),
    T.StructField("accepted_values", T.ArrayType(S, True), True),
])

TABLES = {
    "market_feed": MARKET_FEED,
    "filing_feed": FILING_FEED,
    "security_universe": SECURITY_UNIVERSE,
    "silver_prices": SILVER_PRICES,
    "listing_events": LISTING_EVENTS,
    "replay_requests": REPLAY_REQUESTS,
    "replay_outcomes": REPLAY_OUTCOMES,
    "quarantine_fixes": QUARANTINE_FIXES,
    "tracked_lists": TRACKED_LISTS,
    "quality_rules": QUALITY_RULES,
}
