"""Jobs over the history of prices, listings and filings."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import price_history
from tickerlake.plans import settings
from tickerlake.plans.inputs import merged_prices, silver_filings, table
from tickerlake.sources.lakehouse import Lakehouse, write_table


def listing_periods(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Store the periods in which each listing was in force; returns the stored table."""
    path = (lake or Lakehouse.for_session(spark)).silver("listing_periods")
    periods = price_history.listing_periods(table(spark, tables_dir, "listing_events"))
    write_table(periods, path)
    return spark.read.schema(periods.schema).parquet(path)


def prices_as_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver prices with the company, sector and exchange of their ticker on the price date."""
    periods = price_history.listing_periods(table(spark, tables_dir, "listing_events"))
    return price_history.prices_as_listed(table(spark, tables_dir, "silver_prices"), periods)


def correction_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late corrections arrive, per symbol and month, to size replay windows."""
    return price_history.correction_latency(table(spark, tables_dir, "market_feed"))


def price_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of market days without a price, to decide what to backfill."""
    return price_history.price_gaps(table(spark, tables_dir, "silver_prices"))


def volume_unit_errors(spark: SparkSession, tables_dir: str, factor: float = settings.VOLUME_FACTOR,
                       execution_time: str = settings.EXECUTION_TIME) -> DataFrame:
    """Silver rows, after merging the whole feed, whose volume looks like a wrong unit."""
    return price_history.volume_outliers(merged_prices(spark, tables_dir, execution_time), factor)


def filing_price_moves(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME) -> DataFrame:
    """How the market moved around every filing."""
    return price_history.filing_moves(silver_filings(spark, tables_dir, execution_time),
                                      merged_prices(spark, tables_dir, execution_time))
