"""Read-only jobs: conforming lookups, quarantine reports, checks, audits and replay plans.

Each job takes a Spark session and the folder holding the stored tables, and
returns a DataFrame; nothing is collected to the Spark driver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import conform_cik, conform_ticker, utc_date, utc_text
from tickerlake.operators import audits, curate, ordering, quality, quarantine, replay, requests
from tickerlake.plans import settings
from tickerlake.plans.inputs import silver_filings, table
from tickerlake.sources.lakehouse import Lakehouse, write_table

MARKET = "market_data"
FILINGS = "sec_submissions"


def _distinct_raw(frames: list) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("raw_value").isNotNull()).distinct()


def conformed_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical ticker for every distinct raw spelling in both feeds."""
    raw = _distinct_raw([
        table(spark, tables_dir, "market_feed").select(F.col("symbol").alias("raw_value")),
        table(spark, tables_dir, "filing_feed").select(F.col("ticker").alias("raw_value")),
    ])
    return raw.select("raw_value", conform_ticker("raw_value").alias("ticker"))


def conformed_ciks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-character CIK for every distinct raw CIK in filings and watch lists."""
    lists = table(spark, tables_dir, "tracked_lists")
    raw = _distinct_raw([
        table(spark, tables_dir, "filing_feed").select(F.col("cik").alias("raw_value")),
        lists.where(F.col("side") == "cik").select(F.col("value").alias("raw_value")),
    ])
    return raw.select("raw_value", conform_cik("raw_value").alias("cik"))


def utc_extraction_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC date and canonical UTC text of every distinct extraction time text."""
    raw = _distinct_raw([
        table(spark, tables_dir, "market_feed").select(F.col("extracted_at").alias("raw_value")),
        table(spark, tables_dir, "filing_feed").select(F.col("extracted_at").alias("raw_value")),
    ])
    return raw.select("raw_value", utc_date("raw_value").alias("utc_date"), utc_text("raw_value").alias("utc_text"))


def ingestion_partition_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze folder label and row count of every ingestion day of both feeds."""
    return audits.partition_labels(table(spark, tables_dir, "market_feed"), MARKET).unionByName(
        audits.partition_labels(table(spark, tables_dir, "filing_feed"), FILINGS))


def curated_market_first_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market rows curated by the one-batch rule: first arrival per conformed symbol."""
    return curate.curate_market(table(spark, tables_dir, "market_feed"))


def curated_filings_first_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filing rows curated by the one-batch rule: first arrival per filing URL."""
    return curate.curate_filings(table(spark, tables_dir, "filing_feed"))


def _market_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = quarantine.tag_missing(table(spark, tables_dir, "market_feed"), quarantine.MARKET_REQUIRED)
    return quarantine.split(tagged)[1]


def quarantine_sample(spark: SparkSession, tables_dir: str, k: int = settings.SAMPLE_PER_REASON) -> DataFrame:
    """First k distinct rejected market rows per reason, with each reason's total."""
    cols = ["arrival_seq", "ingestion_date", "symbol", "price_date", "extracted_at"]
    return quarantine.sample(_market_rejected(spark, tables_dir), k, cols).select(
        "quarantine_reason", *cols, "reason_total")


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rejected-row counts per dataset and reason, for alerting."""
    filings = quarantine.tag_missing(table(spark, tables_dir, "filing_feed"), quarantine.FILINGS_REQUIRED)
    return quarantine.reason_counts(_market_rejected(spark, tables_dir), MARKET).unionByName(
        quarantine.reason_counts(quarantine.split(filings)[1], FILINGS))


def not_null_failures(spark: SparkSession, tables_dir: str, table_name: str = "market_feed",
                      column: str = "symbol") -> DataFrame:
    """Rows of a table whose column is null."""
    return quality.check_not_null(table(spark, tables_dir, table_name), column)


def unique_failures(spark: SparkSession, tables_dir: str, table_name: str = "security_universe",
                    column: str = "ticker") -> DataFrame:
    """Values of a column that occur more than once."""
    return quality.check_unique(table(spark, tables_dir, table_name), column)


def accepted_value_failures(spark: SparkSession, tables_dir: str, table_name: str = "market_feed",
                            column: str = "source_system", values: tuple = ("market_api",)) -> DataFrame:
    """Values of a column outside the accepted list."""
    return quality.check_accepted_values(table(spark, tables_dir, table_name), column, values)


CHECKED_TABLES = ("market_feed", "filing_feed", "security_universe", "silver_prices")


def quality_checks(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Every declared check applied to its stored table; the report is written.

    Publishing downstream is allowed only when every check passed: the job
    then writes a ``_CHECKS_PASSED`` marker beside the report, which
    publishing steps require.  Returns the report as stored.
    """
    lake = lake or Lakehouse.for_session(spark)
    tables = {name: table(spark, tables_dir, name) for name in CHECKED_TABLES}
    path = lake.gold("quality_report")
    write_table(quality.quality_report(tables, table(spark, tables_dir, "quality_rules")), path)
    report = spark.read.parquet(path)
    if report.where(~F.col("passed")).limit(1).count() == 0:
        spark.range(1).select(F.lit(True).alias("passed")).write.mode("overwrite").json(f"{path}/_CHECKS_PASSED")
    return report


def backfill_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day batches with partition labels for every replay request."""
    return replay.backfill_batches(table(spark, tables_dir, "replay_requests"), settings.DEFAULT_BATCH_DAYS)


def late_replay_plan(spark: SparkSession, tables_dir: str, batch_days: int = settings.DEFAULT_BATCH_DAYS) -> DataFrame:
    """Replay batches covering every price date touched by late market rows."""
    return replay.late_replay_plan(table(spark, tables_dir, "market_feed"), batch_days)


def replay_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Succeeded and failed partitions and the rerun flag per replay request."""
    return replay.replay_manifest(table(spark, tables_dir, "replay_requests"), table(spark, tables_dir, "replay_outcomes"))


def replay_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected versus reported partitions of every replay request."""
    return replay.replay_reconcile(table(spark, tables_dir, "replay_requests"), table(spark, tables_dir, "replay_outcomes"))


def impacted_business_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business dates touched by late market rows, per ingestion day."""
    return replay.impacted_business_dates(table(spark, tables_dir, "market_feed"))


def rerun_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated Bronze rows per dataset and ingestion day."""
    return audits.rerun_duplicates(table(spark, tables_dir, "market_feed"), MARKET).unionByName(
        audits.rerun_duplicates(table(spark, tables_dir, "filing_feed"), FILINGS))


def bronze_partition_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct arrivals and late rows per Bronze partition and run."""
    return audits.partition_row_counts(table(spark, tables_dir, "market_feed"), MARKET, "price_date").unionByName(
        audits.partition_row_counts(table(spark, tables_dir, "filing_feed"), FILINGS, "filing_date"))


def price_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market prices corrected by later deliveries, with first and final values."""
    return audits.price_corrections(table(spark, tables_dir, "market_feed"))


def filing_only_tickers(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME) -> DataFrame:
    """Curated filing tickers with no Silver prices."""
    return audits.filing_only_tickers(silver_filings(spark, tables_dir, execution_time),
                                      table(spark, tables_dir, "silver_prices"))


def stale_price_symbols(spark: SparkSession, tables_dir: str, as_of: str = settings.STALE_AS_OF,
                        days: int = settings.STALE_DAYS) -> DataFrame:
    """Symbols whose latest Silver price is older than ``days`` before ``as_of``."""
    return audits.stale_symbols(table(spark, tables_dir, "silver_prices"), as_of, days)


def universe_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active universe securities lacking prices, filings or both."""
    return audits.universe_gaps(table(spark, tables_dir, "security_universe"),
                                table(spark, tables_dir, "silver_prices"), table(spark, tables_dir, "filing_feed"))


def cik_ticker_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CIKs linked to several tickers and tickers linked to several CIKs."""
    return audits.cik_ticker_conflicts(table(spark, tables_dir, "filing_feed"))


def approx_daily_symbol_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct symbols and exact rows per ingestion day."""
    return audits.approx_daily_symbols(table(spark, tables_dir, "market_feed"))


def watchlist_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The n-th CIK paired with the n-th ticker of each watch list; fails on a mismatch."""
    lists = table(spark, tables_dir, "tracked_lists")
    ciks = lists.where(F.col("side") == "cik")
    tickers = lists.where(F.col("side") == "ticker")
    pairs = ordering.pair_by_position(ciks, tickers, ["list_id"], "position")
    return pairs.select(
        "list_id", F.col("position").cast("int").alias("pair_index"),
        F.col("left_value").alias("cik_value"), F.col("right_value").alias("ticker_value"),
    )


def bronze_request_manifest(spark: SparkSession, tables_dir: str, chunk_size: int = settings.REQUEST_CHUNK_SIZE) -> DataFrame:
    """Each watch list's conformed tickers cut into ordered chunks with their Bronze target."""
    return requests.request_chunks(table(spark, tables_dir, "tracked_lists"), chunk_size)


def quarantine_fix_backlog(spark: SparkSession, tables_dir: str, as_of: str = settings.BACKLOG_AS_OF) -> DataFrame:
    """Quarantined market rows still waiting for a correction, per landing day and reason, with age."""
    return audits.fix_backlog(table(spark, tables_dir, "market_feed"), table(spark, tables_dir, "quarantine_fixes"), as_of)


def venue_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, rows with a venue and distinct venues per ingestion day of the market feed."""
    return audits.venue_adoption(table(spark, tables_dir, "market_feed"))


def filing_form_mix(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME) -> DataFrame:
    """Curated filings and distinct filers per filing month and form type."""
    return audits.filing_form_mix(silver_filings(spark, tables_dir, execution_time))
