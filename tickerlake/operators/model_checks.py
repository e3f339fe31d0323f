"""Declared checks of the Gold models, as a rules table.

These restate the column tests declared for the staged, snapshot, master,
enriched and summary models.  They are kept at the grain of our tables: the
staged price table holds one row per (symbol, price_date), so the
"symbol is unique" test of a one-day seed becomes "ticker is unique" on the
snapshot and master, which are one row per security.  Uniqueness of CIK and
filing URL in staged filings fitted only single-filing seeds and is left out.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas

COVERAGE_STATUSES = ["market_only", "market_and_sec"]

# (table, column, check, accepted values) - the declared model tests.
MODEL_RULES = [
    ("staged_market", "symbol", "not_null", None),
    ("staged_market", "close_price", "not_null", None),
    ("staged_market", "trade_volume", "not_null", None),
    ("staged_market", "source_system", "not_null", None),
    ("staged_market", "source_system", "accepted_values", ["market_api"]),
    ("staged_market", "extracted_at", "not_null", None),
    ("staged_filings", "cik", "not_null", None),
    ("staged_filings", "ticker", "not_null", None),
    ("staged_filings", "filing_url", "not_null", None),
    ("staged_filings", "source_system", "not_null", None),
    ("staged_filings", "source_system", "accepted_values", ["sec_submissions"]),
    ("staged_filings", "extracted_at", "not_null", None),
    ("security_snapshot", "ticker", "not_null", None),
    ("security_snapshot", "ticker", "unique", None),
    ("security_snapshot", "close_price", "not_null", None),
    ("security_snapshot", "trade_volume", "not_null", None),
    ("security_snapshot", "market_extracted_at", "not_null", None),
    ("security_master", "ticker", "not_null", None),
    ("security_master", "ticker", "unique", None),
    ("security_master", "close_price", "not_null", None),
    ("security_master", "trade_volume", "not_null", None),
    ("security_master", "market_extracted_at", "not_null", None),
    ("security_master", "coverage_status", "not_null", None),
    ("security_master", "coverage_status", "accepted_values", COVERAGE_STATUSES),
    ("security_enriched", "ticker", "not_null", None),
    ("security_enriched", "ticker", "unique", None),
    ("security_enriched", "company_name", "not_null", None),
    ("security_enriched", "sector", "not_null", None),
    ("security_enriched", "primary_exchange", "not_null", None),
    ("security_enriched", "asset_class", "not_null", None),
    ("security_enriched", "country_code", "not_null", None),
    ("security_enriched", "currency_code", "not_null", None),
    ("security_enriched", "region", "not_null", None),
    ("security_enriched", "industry_group", "not_null", None),
    ("security_enriched", "close_price", "not_null", None),
    ("security_enriched", "trade_volume", "not_null", None),
    ("security_enriched", "market_extracted_at", "not_null", None),
    ("security_enriched", "coverage_status", "not_null", None),
    ("security_enriched", "coverage_status", "accepted_values", COVERAGE_STATUSES),
    ("coverage_summary", "sector", "not_null", None),
    ("coverage_summary", "region", "not_null", None),
    ("coverage_summary", "coverage_status", "not_null", None),
    ("coverage_summary", "coverage_status", "accepted_values", COVERAGE_STATUSES),
    ("coverage_summary", "security_count", "not_null", None),
    ("coverage_summary", "total_trade_volume", "not_null", None),
    ("coverage_summary", "average_close_price", "not_null", None),
    ("coverage_summary", "latest_market_extract_at", "not_null", None),
]

# What must hold before the Gold tables replace the published ones.
GOLD_RULES = [
    ("gold_security_master", "ticker", "not_null", None),
    ("gold_security_master", "ticker", "unique", None),
    ("gold_security_master", "close_price", "not_null", None),
    ("gold_security_master", "trade_volume", "not_null", None),
    ("gold_security_master", "market_extracted_at", "not_null", None),
    ("gold_security_master", "coverage_status", "not_null", None),
    ("gold_security_master", "coverage_status", "accepted_values", COVERAGE_STATUSES),
    ("gold_security_coverage_summary", "sector", "not_null", None),
    ("gold_security_coverage_summary", "region", "not_null", None),
    ("gold_security_coverage_summary", "coverage_status", "not_null", None),
    ("gold_security_coverage_summary", "coverage_status", "accepted_values", COVERAGE_STATUSES),
    ("gold_security_coverage_summary", "security_count", "not_null", None),
    ("gold_security_coverage_summary", "total_trade_volume", "not_null", None),
    ("gold_security_coverage_summary", "average_close_price", "not_null", None),
    ("gold_security_coverage_summary", "latest_market_extract_at", "not_null", None),
]

MODEL_RULE_ID_BASE = 1000


def model_rules(spark: SparkSession) -> DataFrame:
    """The model checks as a rules table (ids from 1001), shaped like ``quality_rules``."""
    return _numbered(spark, MODEL_RULES)


def gold_rules(spark: SparkSession) -> DataFrame:
    """The checks that gate publishing, in the same shape."""
    return _numbered(spark, GOLD_RULES)


def _numbered(spark: SparkSession, rules: list) -> DataFrame:
    rows = [(MODEL_RULE_ID_BASE + i, t, c, k, v) for i, (t, c, k, v) in enumerate(rules, start=1)]
    return spark.createDataFrame(rows, schemas.QUALITY_RULES)
