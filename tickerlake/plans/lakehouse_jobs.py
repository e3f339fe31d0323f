"""Jobs that write: Bronze landing, Silver upserts and refreshes, compaction, catalog.

Each job works inside a :class:`~tickerlake.sources.lakehouse.Lakehouse`; when
none is given a fresh one is created under the session's checkpoint folder,
so concurrent or repeated runs never share files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import audits, quarantine, silver
from tickerlake.plans import settings
from tickerlake.plans.inputs import merged_prices, table
from tickerlake.sources import bronze, catalog, quarantine_store, silver_store
from tickerlake.sources.extract_lines import read_extract_lines
from tickerlake.sources.lakehouse import Lakehouse, catalog_suffix, write_table
from tickerlake.sources.published import PublishedTables
from tickerlake.sources.seeds import load_csv
from tickerlake.sources.sinks import write_quarantine

SILVER_PRICES = "silver_prices"
SILVER_FILINGS = "silver_filings"


def _lake(spark: SparkSession, lake: Lakehouse | None) -> Lakehouse:
    return lake or Lakehouse.for_session(spark)


def bronze_market_landing(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Land every market extract in Bronze and return what a read-back of the folder gives."""
    lake = _lake(spark, lake)
    path = lake.bronze("market_data")
    bronze.append(bronze.shape_market(table(spark, tables_dir, "market_feed")), path)
    register_bronze_market(spark, lake)
    return bronze.scan(spark, path, bronze.BRONZE_MARKET)


def bronze_filings_landing(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Land every filing extract in Bronze and return the folder's read-back."""
    lake = _lake(spark, lake)
    path = lake.bronze("sec_submissions")
    bronze.append(bronze.shape_filings(table(spark, tables_dir, "filing_feed")), path)
    return bronze.scan(spark, path, bronze.BRONZE_FILINGS)


def bronze_window_scan(spark: SparkSession, tables_dir: str, start: str = settings.WINDOW_START,
                       end: str = settings.WINDOW_END) -> DataFrame:
    """Raw market rows of an inclusive ingestion-date window, as Silver's input."""
    return bronze.window(table(spark, tables_dir, "market_feed"), start, end)


def upsert_market_window(spark: SparkSession, lake: Lakehouse, feed: DataFrame, start, end,
                         execution_time: str) -> silver_store.Upserted:
    """Quarantine, curate and merge one ingestion window of raw market rows into Silver."""
    rows = bronze.window(feed, start, end)
    batch, rejected = silver.market_batch(rows, execution_time)
    quarantine_store.hold(spark, lake, "market_data", rejected, execution_time)
    return silver_store.upsert(spark, batch, lake.silver(SILVER_PRICES), silver.MARKET, lake.staging("market-upsert"))


def upsert_filings_window(spark: SparkSession, lake: Lakehouse, feed: DataFrame, start, end,
                          execution_time: str) -> silver_store.Upserted:
    """Quarantine, curate and merge one ingestion window of raw filing rows into Silver."""
    rows = bronze.window(feed, start, end)
    batch, rejected = silver.filings_batch(rows, execution_time)
    quarantine_store.hold(spark, lake, "sec_submissions", rejected, execution_time)
    return silver_store.upsert(spark, batch, lake.silver(SILVER_FILINGS), silver.FILINGS, lake.staging("filings-upsert"))


def seed_silver_prices(spark: SparkSession, tables_dir: str, lake: Lakehouse) -> None:
    """Store the given Silver price table in a lakehouse that has none yet; a stored one stays as it is."""
    if silver_store.exists(spark, lake.silver(SILVER_PRICES)):
        return
    silver_store.initialize(spark, table(spark, tables_dir, "silver_prices"), lake.silver(SILVER_PRICES), silver.MARKET)


def register_bronze_market(spark: SparkSession, lake: Lakehouse) -> str:
    return catalog.register_table(spark, f"bronze_{catalog_suffix(lake)}.market_data", lake.bronze("market_data"), fmt="json",
                                  partitioned=True, schema=bronze.BRONZE_MARKET, partition_column=bronze.PARTITION_COLUMN)


def register_silver(spark: SparkSession, lake: Lakehouse, name: str) -> str:
    return catalog.register_table(spark, f"silver_{catalog_suffix(lake)}.{name}", lake.silver(name), partitioned=True)


def silver_market_upsert(spark: SparkSession, tables_dir: str, start: str | None = settings.WINDOW_START,
                         end: str | None = settings.WINDOW_END, execution_time: str = settings.EXECUTION_TIME,
                         lake: Lakehouse | None = None) -> DataFrame:
    """Upsert one ingestion window of market rows into the Silver price table; returns the table."""
    lake = _lake(spark, lake)
    seed_silver_prices(spark, tables_dir, lake)
    upsert_market_window(spark, lake, table(spark, tables_dir, "market_feed"), start, end, execution_time)
    register_silver(spark, lake, SILVER_PRICES)
    return silver_store.read_public(spark, lake.silver(SILVER_PRICES), silver.MARKET)


def silver_filings_upsert(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None,
                          execution_time: str = settings.EXECUTION_TIME, lake: Lakehouse | None = None) -> DataFrame:
    """Upsert one ingestion window of filing rows (all days by default) into Silver filings."""
    lake = _lake(spark, lake)
    upsert_filings_window(spark, lake, table(spark, tables_dir, "filing_feed"), start, end, execution_time)
    register_silver(spark, lake, SILVER_FILINGS)
    return silver_store.read_public(spark, lake.silver(SILVER_FILINGS), silver.FILINGS)


def silver_full_refresh(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME,
                        lake: Lakehouse | None = None) -> DataFrame:
    """Rebuild the Silver price table from all of Bronze, replacing data and schema."""
    lake = _lake(spark, lake)
    seed_silver_prices(spark, tables_dir, lake)
    batch, rejected = silver.market_batch(table(spark, tables_dir, "market_feed"), execution_time)
    quarantine_store.hold(spark, lake, "market_data", rejected, execution_time)
    silver_store.replace(spark, batch, lake.silver(SILVER_PRICES), silver.MARKET, lake.staging("full-refresh"))
    return silver_store.read_public(spark, lake.silver(SILVER_PRICES), silver.MARKET)


def compact_silver_prices(spark: SparkSession, tables_dir: str, rows_per_file: int = settings.ROWS_PER_FILE,
                          lake: Lakehouse | None = None) -> DataFrame:
    """Rewrite badly sized files of the stored Silver price table into files of at most ``rows_per_file`` rows."""
    lake = _lake(spark, lake)
    seed_silver_prices(spark, tables_dir, lake)
    silver_store.compact(spark, lake.silver(SILVER_PRICES), silver.MARKET, rows_per_file)
    return silver_store.read(spark, lake.silver(SILVER_PRICES)).select(*schemas.SILVER_PRICES.fieldNames())


def silver_upkeep(spark: SparkSession, lake: Lakehouse, rows_per_file: int = settings.UPKEEP_ROWS_PER_FILE) -> DataFrame:
    """Take stock of both stored Silver tables and rewrite what is badly sized; a row per partition."""
    out = None
    for name, spec in ((SILVER_PRICES, silver.MARKET), (SILVER_FILINGS, silver.FILINGS)):
        done = silver_store.compact(spark, lake.silver(name), spec, rows_per_file).withColumnRenamed(spec.partition_column, "partition_date")
        done = done.select(F.lit(spec.name).alias("dataset"), "*")
        out = done if out is None else out.unionByName(done)
    return out


def market_bronze_to_silver(spark: SparkSession, tables_dir: str, execution_time: str = settings.MIDNIGHT_RUN,
                            lake: Lakehouse | None = None) -> DataFrame:
    """Land every market extract in Bronze, then upsert the Silver price table from the landed records alone."""
    lake = _lake(spark, lake)
    seed_silver_prices(spark, tables_dir, lake)
    bronze.append(bronze.shape_market(table(spark, tables_dir, "market_feed")), lake.bronze("market_data"))
    landed = bronze.scan(spark, lake.bronze("market_data"), bronze.BRONZE_MARKET)
    upsert_market_window(spark, lake, landed, None, None, execution_time)
    return silver_store.read_public(spark, lake.silver(SILVER_PRICES), silver.MARKET)


def silver_filings_month_partitions(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None,
                                    execution_time: str = settings.MIDNIGHT_RUN, lake: Lakehouse | None = None) -> DataFrame:
    """Upsert filings into a table stored by filing month; a table stored by day is carried over first."""
    lake = _lake(spark, lake)
    path, by_day = lake.silver(f"{SILVER_FILINGS}_by_month"), lake.silver(SILVER_FILINGS)
    if not silver_store.exists(spark, path) and silver_store.exists(spark, by_day):
        silver_store.initialize(spark, silver_store.read(spark, by_day), path, silver.FILINGS_BY_MONTH)
    batch, rejected = silver.filings_batch(bronze.window(table(spark, tables_dir, "filing_feed"), start, end), execution_time)
    quarantine_store.hold(spark, lake, silver.FILINGS.name, rejected, execution_time)
    silver_store.upsert(spark, batch, path, silver.FILINGS_BY_MONTH, lake.staging("filings-by-month"))
    return silver_store.read_public(spark, path, silver.FILINGS_BY_MONTH)


def market_line_intake(spark: SparkSession, lines_path: str, lake: Lakehouse, execution_time: str = settings.EXECUTION_TIME) -> DataFrame:
    """Type the lines of raw market extracts; malformed ones are stored whole in quarantine and returned with their reason."""
    rows = read_extract_lines(spark, lines_path, schemas.MARKET_FEED)
    broken = rows.where(F.col("quarantine_reason").isNotNull()).select("ingestion_date", "quarantine_reason", "payload")
    write_quarantine(broken, lake.quarantine("market_lines"), execution_time, "intake")
    return rows


def _reference_tables(spark: SparkSession, lake: Lakehouse) -> PublishedTables:
    return PublishedTables(spark, lake.silver("reference"), f"reference_{catalog_suffix(lake)}")


def stored_universe(spark: SparkSession, lake: Lakehouse) -> DataFrame | None:
    """The security universe as last loaded from a file, or None."""
    return _reference_tables(spark, lake).read("security_universe")


def universe_csv_load(spark: SparkSession, csv_path: str, lake: Lakehouse, execution_time: str = settings.EXECUTION_TIME) -> DataFrame:
    """Replace the security universe by the content of a CSV file; a bad file leaves the earlier table in place."""
    store = _reference_tables(spark, lake)
    version = store.new_version()
    store.stage(load_csv(spark, csv_path, schemas.SECURITY_UNIVERSE), "security_universe", version)
    store.publish(["security_universe"], version, execution_time)
    return stored_universe(spark, lake)


def silver_price_changes(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME) -> DataFrame:
    """Change feed of Silver prices from the stored state to the state after merging the whole feed."""
    before = table(spark, tables_dir, "silver_prices").withColumn("venue", F.lit(None).cast("string"))
    after = merged_prices(spark, tables_dir, execution_time)
    return silver.change_feed(before, after, silver.MARKET_KEYS, silver.MARKET_COLUMNS)


def universe_load(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Load the security universe with its declared types and register it as a table."""
    lake = _lake(spark, lake)
    path = lake.silver("security_universe")
    write_table(table(spark, tables_dir, "security_universe"), path)
    name = catalog.register_table(spark, f"silver_{catalog_suffix(lake)}.security_universe", path)
    return spark.table(name).select(*schemas.SECURITY_UNIVERSE.fieldNames())


def register_silver_tables(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Register stored Bronze and Silver folders as catalog tables (twice: idempotent) and report them."""
    lake = _lake(spark, lake)
    bronze_path = lake.bronze("market_data")
    if not bronze.landed(spark, bronze_path):
        bronze.append(bronze.shape_market(table(spark, tables_dir, "market_feed")), bronze_path)
    seed_silver_prices(spark, tables_dir, lake)
    registered = []
    for _ in range(2):
        registered = [
            (register_bronze_market(spark, lake), bronze.PARTITION_COLUMN),
            (register_silver(spark, lake, SILVER_PRICES), "price_date"),
        ]
    out = None
    for name, part in registered:
        stats = spark.table(name).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(part).alias("partitions")
        ).select(F.lit(name).alias("table_name"), "row_count", "partitions")
        out = stats if out is None else out.unionByName(stats)
    return out


def quarantine_split(spark: SparkSession, df: DataFrame, required, lake: Lakehouse, dataset: str,
                     execution_time: str) -> DataFrame:
    """Tag every row; store the rejected ones; return all rows with their reason."""
    tagged = quarantine.tag_missing(df, required)
    write_quarantine(quarantine.split(tagged)[1], lake.quarantine(dataset), execution_time, "split")
    return tagged


def market_quarantine_split(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME,
                            lake: Lakehouse | None = None) -> DataFrame:
    """Every market row tagged accepted (null reason) or quarantined by (symbol, price_date)."""
    return quarantine_split(spark, table(spark, tables_dir, "market_feed"), quarantine.MARKET_REQUIRED,
                            _lake(spark, lake), "market_data", execution_time)


def filings_quarantine_split(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME,
                             lake: Lakehouse | None = None) -> DataFrame:
    """Every filing row tagged accepted or quarantined by (cik, filing_url, filing_date, form_type)."""
    return quarantine_split(spark, table(spark, tables_dir, "filing_feed"), quarantine.FILINGS_REQUIRED,
                            _lake(spark, lake), "sec_submissions", execution_time)


def silver_change_counts(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME) -> DataFrame:
    """Per price date, keys inserted, updated and deleted by merging the whole feed into Silver prices.

    Sizes a replay before running it: dates with many updates are the ones a
    correction replay will rewrite.
    """
    return audits.change_counts(silver_price_changes(spark, tables_dir, execution_time))
