"""Prices and listings over time: periods in force, gaps, late corrections, odd volumes and moves around filings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import conform_ticker

LISTING_STATE = ("listing_status", "company_name", "sector", "region", "primary_exchange")


def listing_periods(events: DataFrame) -> DataFrame:
    """Listing events as periods that neither overlap nor leave a gap.

    Of several events of one ticker and day, the last recorded decides, then
    the higher id.  A period ends the day before the next begins; the last one
    is open (null).
    """
    deciding = events.groupBy("ticker", "event_date").agg(
        F.max(F.struct("recorded_at", "listing_event_id", *LISTING_STATE)).alias("event"))
    following = F.lead("event_date").over(Window.partitionBy("ticker").orderBy("event_date"))
    return deciding.select(
        "ticker", F.col("event_date").alias("effective_from"), F.date_sub(following, 1).alias("effective_to"),
        *[F.col(f"event.{c}").alias(c) for c in LISTING_STATE])


def prices_as_listed(silver_prices: DataFrame, periods: DataFrame) -> DataFrame:
    """Every price with the listing in force on its date; nulls where there was none.

    A ticker's periods don't overlap, so each price matches one at most and no
    row is doubled.
    """
    in_force = ((F.col("symbol") == F.col("ticker")) & (F.col("price_date") >= F.col("effective_from"))
                & (F.col("effective_to").isNull() | (F.col("price_date") <= F.col("effective_to"))))
    return silver_prices.join(periods, in_force, "left").select(
        "symbol", "price_date", "close_price", "trade_volume", *LISTING_STATE)


def correction_latency(market: DataFrame) -> DataFrame:
    """Per symbol and month of arrival, how many days after their price date late rows came."""
    late = market.where(F.col("price_date") < F.col("ingestion_date")).select(
        "arrival_seq", conform_ticker("symbol").alias("symbol"), F.date_format("ingestion_date", "yyyy-MM").alias("month"),
        F.datediff("ingestion_date", "price_date").alias("days_late"))
    return late.where(F.col("symbol") != "").dropDuplicates(["arrival_seq"]).groupBy("symbol", "month").agg(
        F.count(F.lit(1)).alias("corrections"), F.median("days_late").alias("median_days_late"),
        F.max("days_late").alias("max_days_late"))


def price_gaps(silver_prices: DataFrame) -> DataFrame:
    """Runs of market days, between a symbol's first and last price, on which it has none.

    Market days are the dates on which any symbol has a price.  Only these
    distinct dates are numbered in one task; prices are compared with the one
    before within their symbol.
    """
    calendar = Window.orderBy("price_date")
    days = silver_prices.select("price_date").distinct().select(
        "price_date", F.row_number().over(calendar).alias("day"), F.lag("price_date").over(calendar).alias("day_before"),
        F.lead("price_date").over(calendar).alias("day_after"))
    history = Window.partitionBy("symbol").orderBy("price_date")
    steps = silver_prices.select("symbol", "price_date").join(days, "price_date").select(
        "symbol", F.lag("day_after").over(history).alias("gap_start"), F.col("day_before").alias("gap_end"),
        (F.col("day") - F.lag("day").over(history) - 1).cast("bigint").alias("missing_days"))
    return steps.where(F.col("missing_days") > 0)


def volume_outliers(silver_prices: DataFrame, factor: float) -> DataFrame:
    """Rows whose volume is over ``factor`` times the median volume of their symbol."""
    typical = silver_prices.groupBy("symbol").agg(F.median("trade_volume").alias("typical_volume"))
    return silver_prices.join(typical, "symbol").where(F.col("trade_volume") > factor * F.col("typical_volume")).select(
        "symbol", "price_date", "trade_volume", "typical_volume", "batch_seq")


def filing_moves(filings: DataFrame, silver_prices: DataFrame) -> DataFrame:
    """Every filing with its ticker's last price before and first price after the filing date.

    Prices are looked up once per ticker and filing date, so a ticker shared by
    very many filings (or missing from them) never gathers in one window.
    """
    priced = silver_prices.where(F.col("close_price").isNotNull()).select(
        F.col("symbol").alias("ticker"), F.col("price_date").alias("date"), F.struct("price_date", "close_price").alias("price"))
    asked = filings.where(F.col("ticker").isNotNull()).select("ticker", F.col("filing_date").alias("date")).distinct()
    day = F.unix_date("date")
    # Both frames run from the start of their order, which Spark keeps up in one pass.
    earlier = Window.partitionBy("ticker").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("ticker").orderBy(-day).rangeBetween(Window.unboundedPreceding, -1)
    found = priced.unionByName(asked, allowMissingColumns=True).select(
        F.col("ticker"), F.col("date").alias("filing_date"), "price",
        F.max("price").over(earlier).alias("before"), F.min("price").over(later).alias("after")).where(F.col("price").isNull())
    return filings.join(found, ["ticker", "filing_date"], "left").select(
        "cik", "filing_date", "form_type", "ticker",
        F.col("before.price_date").alias("before_date"), F.col("before.close_price").alias("price_before"),
        F.col("after.price_date").alias("after_date"), F.col("after.close_price").alias("price_after"),
        (F.try_divide("after.close_price", "before.close_price") - 1).alias("price_change"))
