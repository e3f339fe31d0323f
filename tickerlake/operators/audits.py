"""Feed audits and monitoring reports over Bronze, Silver and the universe."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import conform_cik, conform_ticker, partition_label, strip_ws, utc_instant
from tickerlake.operators import quarantine


def partition_labels(df: DataFrame, dataset: str) -> DataFrame:
    """One row per ingestion day: its Bronze folder label and row count."""
    return df.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(dataset).alias("dataset"), "ingestion_date",
        partition_label("ingestion_date").alias("partition_label"), "row_count",
    )


def partition_row_counts(df: DataFrame, dataset: str, business_date: str) -> DataFrame:
    """Rows, distinct arrivals and late rows per (ingestion_date, batch_seq)."""
    return df.groupBy("ingestion_date", "batch_seq").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("arrival_seq").alias("distinct_arrivals"),
        F.count_if(F.col(business_date) < F.col("ingestion_date")).alias("late_rows"),
    ).select(F.lit(dataset).alias("dataset"), "ingestion_date", "batch_seq", "row_count",
             "distinct_arrivals", "late_rows")


def rerun_duplicates(df: DataFrame, dataset: str) -> DataFrame:
    """Exact repeated rows per ingestion day: repeated arrival keys and surplus rows.

    Rows are grouped on (ingestion_date, arrival_seq) and a 96-bit hash of the
    whole row (two independent hashes), so the shuffle carries three narrow
    columns instead of every column; partial aggregation collapses copies
    before the shuffle.  Rows with equal arrival are copies by the feed's guarantee, so the
    hash only separates rows that break that promise.
    """
    row_hash = F.struct(F.xxhash64(*df.columns).alias("a"), F.hash(*df.columns).alias("b"))
    per_key = df.groupBy("ingestion_date", "arrival_seq").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct(row_hash).alias("_distinct")
    )
    per_day = per_key.groupBy("ingestion_date").agg(
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.sum(F.col("_rows") - F.col("_distinct")).alias("surplus_rows"),
    )
    return per_day.where(F.col("surplus_rows") > 0).select(
        F.lit(dataset).alias("dataset"), "ingestion_date", "repeated_keys",
        F.col("surplus_rows").cast("bigint"),
    )


def price_corrections(market: DataFrame) -> DataFrame:
    """Keys whose delivered price changed across deliveries, with first and final values; blank symbols are no keys.

    first_price comes from the lowest (batch_seq, arrival_seq); final_price from
    the highest batch_seq, then lowest arrival_seq.  Both are picked with
    ``min``/``max`` over structs, so each key is reduced in one aggregation.
    """
    rows = market.select(
        conform_ticker("symbol").alias("symbol"), "price_date", "batch_seq", "arrival_seq",
        F.coalesce(F.col("price"), F.col("close_price")).alias("price"),
    ).where((F.col("symbol") != "") & F.col("price_date").isNotNull() & F.col("price").isNotNull())
    agg = rows.groupBy("symbol", "price_date").agg(
        F.min(F.struct("batch_seq", "arrival_seq", "price")).alias("_first"),
        F.max(F.struct(F.col("batch_seq"), (-F.col("arrival_seq")).alias("neg_arrival"), F.col("price"))).alias("_final"),
        F.count_distinct("price").alias("distinct_prices"),
        F.count_distinct("batch_seq").alias("batches"),
    )
    return agg.where(F.col("distinct_prices") > 1).select(
        "symbol", "price_date",
        F.col("_first.price").alias("first_price"), F.col("_final.price").alias("final_price"),
        "distinct_prices", "batches",
    )


def filing_only_tickers(silver_filings: DataFrame, silver_prices: DataFrame) -> DataFrame:
    """Curated filing tickers that match no Silver price symbol (anti-join)."""
    symbols = silver_prices.select(F.col("symbol").alias("ticker")).distinct()
    return (
        silver_filings.where(F.col("ticker").isNotNull())
        .join(symbols, "ticker", "left_anti")
        .groupBy("ticker").agg(
            F.count(F.lit(1)).alias("filings"),
            F.max(utc_instant("extracted_at")).alias("latest_filing_at"),
        )
    )


def stale_symbols(silver_prices: DataFrame, as_of: str, days: int) -> DataFrame:
    """Symbols whose latest price date is more than ``days`` before ``as_of``."""
    a = F.to_date(F.lit(as_of))
    latest = silver_prices.groupBy("symbol").agg(F.max("price_date").alias("latest_price_date"))
    return latest.where(F.col("latest_price_date") < F.date_sub(a, days)).select(
        "symbol", "latest_price_date", F.datediff(a, F.col("latest_price_date")).cast("int").alias("days_stale")
    )


def universe_gaps(universe: DataFrame, silver_prices: DataFrame, filing_feed: DataFrame) -> DataFrame:
    """Active universe tickers lacking prices, filings or both."""
    active = universe.where(F.col("is_active")).select("ticker").distinct()
    priced = silver_prices.select(F.col("symbol").alias("ticker")).distinct().withColumn("_p", F.lit(True))
    filed = filing_feed.select(conform_ticker("ticker").alias("ticker")).distinct().withColumn("_f", F.lit(True))
    j = active.join(priced, "ticker", "left").join(filed, "ticker", "left")
    gap = (
        F.when(F.col("_p").isNull() & F.col("_f").isNull(), F.lit("neither"))
        .when(F.col("_p").isNull(), F.lit("no_prices"))
        .when(F.col("_f").isNull(), F.lit("no_filings"))
    )
    return j.select("ticker", gap.alias("gap")).where(F.col("gap").isNotNull())


def cik_ticker_conflicts(filing_feed: DataFrame) -> DataFrame:
    """Company ids with several tickers, and tickers with several company ids.

    Pairs are made distinct first, so each side's partner list holds distinct
    values only and a heavy filer contributes one row per partner.
    """
    pairs = filing_feed.select(conform_cik(F.when(strip_ws("cik") != "", F.col("cik"))).alias("cik"),
                               conform_ticker("ticker").alias("ticker"))
    pairs = pairs.where(F.col("cik").isNotNull() & F.col("ticker").isNotNull() & (F.col("ticker") != "")).distinct()
    by_cik = pairs.groupBy(F.col("cik").alias("value")).agg(F.sort_array(F.collect_list("ticker")).alias("partners"))
    by_ticker = pairs.groupBy(F.col("ticker").alias("value")).agg(F.sort_array(F.collect_list("cik")).alias("partners"))
    return (
        by_cik.where(F.size("partners") > 1).select(F.lit("cik").alias("kind"), "value", "partners")
        .unionByName(by_ticker.where(F.size("partners") > 1).select(F.lit("ticker").alias("kind"), "value", "partners"))
    )


def approx_daily_symbols(market: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct conformed symbols per ingestion day (HyperLogLog++), with exact rows.

    Each task keeps a fixed-size sketch per day, so feed breadth is measured
    without shuffling the symbols themselves.
    """
    sym = conform_ticker("symbol")
    return market.groupBy("ingestion_date").agg(
        F.approx_count_distinct(F.when(sym != "", sym), rsd).alias("approx_symbols"),
        F.count(F.lit(1)).alias("rows"),
    )


def fix_backlog(market: DataFrame, fixes: DataFrame, as_of: str) -> DataFrame:
    """Quarantined market rows that no correction addresses yet, per landing day and reason.

    A row is quarantined when its conformed symbol is null or empty or its
    price_date is null; rows are counted once per arrival.  ``age_days`` is the
    number of days from the landing day to ``as_of``.  Fixes are matched on the
    row id, reduced to distinct ids first (an anti-join, no fan-out).
    """
    tagged = quarantine.tag_missing(market, quarantine.MARKET_REQUIRED, {"symbol": conform_ticker("symbol")})
    held = tagged.where(F.col("quarantine_reason").isNotNull()).select(
        "arrival_seq", "ingestion_date", "quarantine_reason").distinct()
    fixed = fixes.select("arrival_seq").distinct()
    open_rows = held.join(fixed, "arrival_seq", "left_anti")
    return open_rows.groupBy("ingestion_date", "quarantine_reason").agg(
        F.count(F.lit(1)).alias("open_rows")
    ).select(
        "ingestion_date", "quarantine_reason", "open_rows",
        F.datediff(F.to_date(F.lit(as_of)), F.col("ingestion_date")).alias("age_days"),
    )


def change_counts(changes: DataFrame) -> DataFrame:
    """Per business date, how many keys a merge inserts, updates or deletes."""
    return changes.groupBy("price_date").agg(
        F.count_if(F.col("_change_type") == "insert").alias("inserted"),
        F.count_if(F.col("_change_type") == "update_postimage").alias("updated"),
        F.count_if(F.col("_change_type") == "delete").alias("deleted"),
    )


def venue_adoption(market: DataFrame) -> DataFrame:
    """Per ingestion day: rows, rows carrying a venue, and distinct venues.

    Tracks a producer's rollout of a new field (schema evolution in Silver).
    """
    return market.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("venue").alias("rows_with_venue"),
        F.count_distinct("venue").alias("distinct_venues"),
    )


def filing_form_mix(silver_filings: DataFrame) -> DataFrame:
    """Curated filings per filing month and form type, with distinct filers."""
    month = F.trunc(F.col("filing_date"), "month")
    return silver_filings.groupBy(month.alias("filing_month"), "form_type").agg(
        F.count(F.lit(1)).alias("filings"),
        F.count_distinct("cik").alias("filers"),
    )
