"""Shared inputs of the jobs: stored tables, and the filings and prices they derive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import silver
from tickerlake.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def silver_filings(spark: SparkSession, tables_dir: str, execution_time: str) -> DataFrame:
    """Silver filings built from every filing_feed row into an empty table.

    Merging into an empty target keeps the deduplicated batch as it is, so
    this is the batch itself; no storage is needed to derive it.
    """
    batch, _ = silver.filings_batch(table(spark, tables_dir, "filing_feed"), execution_time)
    return batch.drop(silver.ORDER_COLUMN)


def merged_prices(spark: SparkSession, tables_dir: str, execution_time: str) -> DataFrame:
    """Silver prices after merging every market_feed row into the stored table, which stays as it is."""
    stored = table(spark, tables_dir, "silver_prices").withColumn("venue", F.lit(None).cast("string"))
    batch, _ = silver.market_batch(table(spark, tables_dir, "market_feed"), execution_time)
    merged = silver.merge_upsert(stored.withColumn(silver.ORDER_COLUMN, F.lit(None).cast("bigint")), batch, silver.MARKET_KEYS)
    return merged.drop(silver.ORDER_COLUMN)
