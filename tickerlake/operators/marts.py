"""Gold marts: staging, latest snapshot, security master, enrichment, summaries.

Lineage::

    silver prices  -> stage_market --> latest_market --+
                                                        +-> security_snapshot -> security_master -+
    silver filings -> stage_filings -> latest_filing --+                                         |
    security universe ---------------------------------------------------------------> security_enriched -> coverage_summary

Filings are reduced to one row per ticker before the join, so the join never
fans out on the filings side.  Joins with the universe are left to adaptive
execution: it broadcasts the universe when its measured size is small and
falls back to a sort-merge join when it is not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions import utc_instant
from tickerlake.operators.dedup import keep_first

MARKET_ONLY = "market_only"
MARKET_AND_SEC = "market_and_sec"

UNIVERSE_ATTRIBUTES = [
    "company_name", "sector", "primary_exchange", "asset_class", "country_code",
    "currency_code", "region", "industry_group",
]
# Scale of the exact decimal sum behind mean prices.
EXACT_SUM_TYPE = "decimal(30,10)"


def utc_timestamp(df: DataFrame, name: str) -> Column:
    """A column as a zoneless UTC timestamp: ISO text is parsed, timestamps pass through.

    Silver stores extraction times as canonical UTC text; reference seeds and
    staged tables already hold zoneless timestamps.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return utc_instant(name)
    if isinstance(dtype, T.TimestampNTZType):
        return F.col(name)
    raise TypeError(f"{name} must be ISO text or TIMESTAMP_NTZ, not {dtype.simpleString()}")


def stage_market(silver_prices: DataFrame) -> DataFrame:
    """Five typed columns; ``extracted_at`` as a zoneless UTC timestamp."""
    return silver_prices.select(
        "symbol",
        F.col("close_price").cast("double").alias("close_price"),
        F.col("trade_volume").cast("bigint").alias("trade_volume"),
        "source_system",
        utc_timestamp(silver_prices, "extracted_at").alias("extracted_at"),
    )


def stage_filings(silver_filings: DataFrame) -> DataFrame:
    """cik, ticker, filing_url, source_system and ``extracted_at`` as a UTC timestamp."""
    return silver_filings.select(
        "cik", "ticker", "filing_url", "source_system",
        utc_timestamp(silver_filings, "extracted_at").alias("extracted_at"),
    )


def latest_market(silver_prices: DataFrame) -> DataFrame:
    """Each symbol's row with the greatest ``price_date``."""
    return keep_first(silver_prices, ["symbol"], [F.col("price_date").desc_nulls_last()])


def latest_filing(staged_filings: DataFrame) -> DataFrame:
    """Greatest filing extraction time per ticker (a null ticker is its own group)."""
    return staged_filings.groupBy("ticker").agg(F.max("extracted_at").alias("latest_filing_at"))


def security_snapshot(latest_prices: DataFrame, latest_filings: DataFrame) -> DataFrame:
    """One row per traded symbol with its latest price and latest filing time.

    Market rows drive the join; tickers that only file are absent.
    """
    market = latest_prices.select(
        F.col("symbol").alias("ticker"),
        F.col("close_price").cast("double").alias("close_price"),
        F.col("trade_volume").cast("bigint").alias("trade_volume"),
        utc_timestamp(latest_prices, "extracted_at").alias("market_extracted_at"),
    )
    filings = latest_filings.where(F.col("ticker").isNotNull())
    return market.join(filings, "ticker", "left").select(
        "ticker", "close_price", "trade_volume", "market_extracted_at", "latest_filing_at"
    )


def coverage_status(latest_filing_at: Column) -> Column:
    return F.when(latest_filing_at.isNull(), F.lit(MARKET_ONLY)).otherwise(F.lit(MARKET_AND_SEC))


def security_master(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows plus ``coverage_status``: market_only when no filing time is known."""
    return snapshot.withColumn("coverage_status", coverage_status(F.col("latest_filing_at")))


def security_enriched(master: DataFrame, universe: DataFrame) -> DataFrame:
    """Master rows left-joined to universe attributes on exact ticker text.

    Unknown tickers keep one row of null attributes; a ticker listed n times
    yields n rows; ``is_active`` is not filtered.
    """
    attrs = universe.select("ticker", *UNIVERSE_ATTRIBUTES)
    return master.join(attrs, "ticker", "left").select(
        "ticker", *UNIVERSE_ATTRIBUTES,
        "close_price", "trade_volume", "market_extracted_at", "latest_filing_at", "coverage_status",
    )


def exact_mean(c: str) -> Column:
    """Mean of non-null values summed exactly as decimal, divided as double.

    A double sum depends on the order rows reach each task; the decimal sum
    does not, so results are identical at any parallelism.
    """
    total = F.sum(F.col(c).cast(EXACT_SUM_TYPE)).cast("double")
    n = F.count(F.col(c))
    return F.when(n > 0, total / n)


def coverage_summary(enriched: DataFrame) -> DataFrame:
    """Per (sector, region, coverage_status): securities, volume, mean price, latest extract.

    Null sector or region form their own groups.  ``security_count`` counts
    rows (fan-out and null measures included); sums and means skip nulls.
    Partial aggregation runs before the shuffle.
    """
    return enriched.groupBy("sector", "region", "coverage_status").agg(
        F.count(F.lit(1)).alias("security_count"),
        F.sum("trade_volume").cast("bigint").alias("total_trade_volume"),
        exact_mean("close_price").alias("average_close_price"),
        F.max("market_extracted_at").alias("latest_market_extract_at"),
    )


def daily_coverage_summary(silver_prices: DataFrame, silver_filings: DataFrame, universe: DataFrame) -> DataFrame:
    """Coverage summary for each price date.

    A ticker counts as covered on day D when it has a curated filing dated on
    or before D.  Filings are first reduced to each ticker's earliest filing
    date, so the per-day test is an equi-join plus a comparison, not a range
    join.
    """
    first_filing = (
        silver_filings.where(F.col("ticker").isNotNull() & F.col("filing_date").isNotNull())
        .groupBy("ticker").agg(F.min("filing_date").alias("_first_filing"))
    )
    market = silver_prices.select(
        F.col("symbol").alias("ticker"), "price_date",
        F.col("close_price").cast("double").alias("close_price"),
        F.col("trade_volume").cast("bigint").alias("trade_volume"),
    )
    covered = F.col("_first_filing").isNotNull() & (F.col("_first_filing") <= F.col("price_date"))
    tagged = market.join(first_filing, "ticker", "left").withColumn(
        "coverage_status", F.when(covered, F.lit(MARKET_AND_SEC)).otherwise(F.lit(MARKET_ONLY))
    )
    enriched = tagged.join(universe.select("ticker", "sector", "region"), "ticker", "left")
    return enriched.groupBy("price_date", "sector", "region", "coverage_status").agg(
        F.count(F.lit(1)).alias("security_count"),
        F.sum("trade_volume").cast("bigint").alias("total_trade_volume"),
        exact_mean("close_price").alias("average_close_price"),
    )


def price_quantiles(silver_prices: DataFrame, universe: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of latest close prices per sector and region.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges
    partial sketches across tasks, so a group holding most securities stays
    cheap.  Relative rank error is about 1/accuracy.
    """
    latest = latest_market(silver_prices).select(F.col("symbol").alias("ticker"), "close_price")
    joined = latest.join(universe.select("ticker", "sector", "region"), "ticker", "left")
    q = F.percentile_approx("close_price", [0.5, 0.95], accuracy)
    return joined.groupBy("sector", "region").agg(
        F.count(F.lit(1)).alias("securities"),
        F.count("close_price").alias("priced_securities"),
        q.alias("_q"),
    ).select(
        "sector", "region", "securities", "priced_securities",
        F.col("_q")[0].alias("median_close_price"), F.col("_q")[1].alias("p95_close_price"),
    )
