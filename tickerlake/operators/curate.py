"""Curation with the simple one-batch rules of the extract jobs.

These are the simple one-batch rules: conform the key, then keep the first row
per key in arrival order.  The Silver upsert (``operators.silver``) uses the
stricter keys the merge needs; these two remain for jobs that only curate one
batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import conform_cik, conform_ticker, strip_ws
from tickerlake.operators.dedup import keep_first

MARKET_SOURCE = "market_api"
FILINGS_SOURCE = "sec_submissions"


def curate_market(df: DataFrame) -> DataFrame:
    """One row per conformed symbol: its lowest-arrival row, renamed to Silver names.

    Blank or null symbols are dropped.  ``close_price`` is the producer's
    ``price`` and ``trade_volume`` its ``volume``; ``source_system`` defaults
    to 'market_api'; ``extracted_at`` passes through unchanged.
    """
    conformed = df.withColumn("_symbol", conform_ticker("symbol")).where(
        F.col("_symbol").isNotNull() & (F.col("_symbol") != "")
    )
    first = keep_first(conformed, ["_symbol"], [F.col("arrival_seq").asc_nulls_last()])
    return first.select(
        F.col("_symbol").alias("symbol"),
        F.col("price").alias("close_price"),
        F.col("volume").alias("trade_volume"),
        F.coalesce(F.col("source_system"), F.lit(MARKET_SOURCE)).alias("source_system"),
        F.col("extracted_at"),
    )


def curate_filings(df: DataFrame) -> DataFrame:
    """One row per stripped filing URL: its lowest-arrival row, with conformed ids.

    Blank or null URLs are dropped; the surviving row keeps its unstripped URL.
    CIKs are zero-padded to ten characters and tickers conformed.
    """
    keyed = df.withColumn("_url", strip_ws("filing_url")).where(
        F.col("_url").isNotNull() & (F.col("_url") != "")
    )
    first = keep_first(keyed, ["_url"], [F.col("arrival_seq").asc_nulls_last()])
    return first.select(
        conform_cik("cik").alias("cik"),
        conform_ticker("ticker").alias("ticker"),
        F.col("filing_url"),
        F.col("form_type"),
        F.col("filing_date"),
        F.coalesce(F.col("source_system"), F.lit(FILINGS_SOURCE)).alias("source_system"),
        F.col("extracted_at"),
    )
