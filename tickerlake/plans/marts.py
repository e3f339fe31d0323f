"""Jobs that build the Gold marts from Silver prices, curated filings and the universe."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import marts, model_checks, quality
from tickerlake.plans import settings
from tickerlake.plans.inputs import silver_filings, table
from tickerlake.sources import catalog
from tickerlake.sources.lakehouse import Lakehouse, catalog_suffix, write_table
from tickerlake.sources.published import PublishedTables


def _sources(spark: SparkSession, tables_dir: str, execution_time: str):
    prices = table(spark, tables_dir, "silver_prices")
    filings = silver_filings(spark, tables_dir, execution_time)
    return prices, filings


def publish(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Fully rebuild a Gold table and return it as stored."""
    write_table(df, path)
    return spark.read.parquet(path)


def master_frame(prices: DataFrame, filings: DataFrame) -> DataFrame:
    latest = marts.latest_filing(marts.stage_filings(filings))
    return marts.security_master(marts.security_snapshot(marts.latest_market(prices), latest))


def staged_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver prices staged for the marts (typed, UTC timestamps)."""
    return marts.stage_market(table(spark, tables_dir, "silver_prices"))


def staged_filings(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME) -> DataFrame:
    """Curated filings staged for the marts."""
    return marts.stage_filings(silver_filings(spark, tables_dir, execution_time))


def latest_filing_per_ticker(spark: SparkSession, tables_dir: str,
                             execution_time: str = settings.EXECUTION_TIME) -> DataFrame:
    """Latest filing extraction time per ticker of the curated filings."""
    return marts.latest_filing(staged_filings(spark, tables_dir, execution_time))


def security_snapshot(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME) -> DataFrame:
    """Latest Silver price of every traded symbol joined to its latest filing time."""
    prices, filings = _sources(spark, tables_dir, execution_time)
    latest = marts.latest_filing(marts.stage_filings(filings))
    return marts.security_snapshot(marts.latest_market(prices), latest)


def security_master(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME,
                    lake: Lakehouse | None = None) -> DataFrame:
    """Gold security master, written as a Gold table and read back."""
    lake = lake or Lakehouse.for_session(spark)
    prices, filings = _sources(spark, tables_dir, execution_time)
    return publish(spark, master_frame(prices, filings), lake.gold("security_master"))


def security_enriched(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME,
                      lake: Lakehouse | None = None) -> DataFrame:
    """Security master enriched with universe attributes, written as a table."""
    lake = lake or Lakehouse.for_session(spark)
    prices, filings = _sources(spark, tables_dir, execution_time)
    enriched = marts.security_enriched(master_frame(prices, filings), table(spark, tables_dir, "security_universe"))
    return publish(spark, enriched, lake.gold("security_enriched"))


def coverage_summary(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME,
                     lake: Lakehouse | None = None) -> DataFrame:
    """Gold coverage summary by sector, region and coverage status, fully rebuilt."""
    lake = lake or Lakehouse.for_session(spark)
    prices, filings = _sources(spark, tables_dir, execution_time)
    enriched = marts.security_enriched(master_frame(prices, filings), table(spark, tables_dir, "security_universe"))
    return publish(spark, marts.coverage_summary(enriched), lake.gold("coverage_summary"))


def daily_coverage_summary(spark: SparkSession, tables_dir: str,
                           execution_time: str = settings.EXECUTION_TIME) -> DataFrame:
    """Coverage summary for each price date of the Silver price table."""
    prices, filings = _sources(spark, tables_dir, execution_time)
    return marts.daily_coverage_summary(prices, filings, table(spark, tables_dir, "security_universe"))


def approx_sector_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of latest close prices per sector and region."""
    return marts.price_quantiles(table(spark, tables_dir, "silver_prices"), table(spark, tables_dir, "security_universe"))


MASTER, ENRICHED, SUMMARY = "gold_security_master", "gold_security_enriched", "gold_security_coverage_summary"


@dataclass(frozen=True)
class GoldCandidates:
    """The Gold tables that one run built, beside the published ones."""

    version: str
    tables: dict[str, DataFrame]


def gold_tables(spark: SparkSession, lake: Lakehouse) -> PublishedTables:
    """The published Gold tables of a lakehouse; they are also named views in a database of their own."""
    return PublishedTables(spark, lake.gold("marts"), f"gold_{catalog_suffix(lake)}")


def build_gold(spark: SparkSession, lake: Lakehouse, prices: DataFrame, filings: DataFrame, universe: DataFrame) -> GoldCandidates:
    """Build master, enriched and summary tables from staged views, without touching the published ones.

    Staged inputs are exposed as temporary views (cheap, recomputed on use);
    each table is built from the stored one before it, so no plan is computed
    twice.
    """
    catalog.materialize(spark, marts.stage_market(prices), "staged_market", catalog.VIEW)
    catalog.materialize(spark, marts.stage_filings(filings), "staged_filings", catalog.VIEW)
    store = gold_tables(spark, lake)
    version = store.new_version()
    master = store.stage(master_frame(prices, filings), MASTER, version)
    enriched = store.stage(marts.security_enriched(master, universe), ENRICHED, version)
    summary = store.stage(marts.coverage_summary(enriched), SUMMARY, version)
    return GoldCandidates(version, {MASTER: master, ENRICHED: enriched, SUMMARY: summary})


def publish_gold(spark: SparkSession, lake: Lakehouse, built: GoldCandidates, execution_time: str) -> None:
    """Replace all published Gold tables by those of one run, in one step."""
    gold_tables(spark, lake).publish(sorted(built.tables), built.version, execution_time)


def rebuild_gold(spark: SparkSession, lake: Lakehouse, prices: DataFrame, filings: DataFrame, universe: DataFrame,
                 execution_time: str) -> tuple[GoldCandidates, DataFrame, bool]:
    """Build the Gold tables, check them, and publish them if every check passes.

    Returns what was built, the report of the checks and whether it was
    published.  If a check fails, or the run stops on the way, readers keep the
    tables published last.
    """
    built = build_gold(spark, lake, prices, filings, universe)
    report_path = f"{lake.gold('check_reports')}/{built.version}"
    write_table(quality.quality_report(built.tables, model_checks.gold_rules(spark)), report_path)
    report = spark.read.parquet(report_path)
    passed = report.where("NOT passed").isEmpty()
    if passed:
        publish_gold(spark, lake, built, execution_time)
    return built, report, passed


def gold_rebuild(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME,
                 lake: Lakehouse | None = None) -> DataFrame:
    """Rebuild every Gold table from Silver prices, curated filings and the universe; returns the summary that it built."""
    lake = lake or Lakehouse.for_session(spark)
    prices, filings = _sources(spark, tables_dir, execution_time)
    built, _, _ = rebuild_gold(spark, lake, prices, filings, table(spark, tables_dir, "security_universe"), execution_time)
    return built.tables[SUMMARY]


def publish_gold_marts(spark: SparkSession, tables_dir: str, execution_time: str = settings.EXECUTION_TIME,
                       lake: Lakehouse | None = None) -> DataFrame:
    """Rebuild and check the Gold tables; returns a row per check, and whether the tables were published."""
    lake = lake or Lakehouse.for_session(spark)
    prices, filings = _sources(spark, tables_dir, execution_time)
    _, report, published = rebuild_gold(spark, lake, prices, filings, table(spark, tables_dir, "security_universe"), execution_time)
    return report.select("table_name", "column_name", "check_name", "failures", "passed", F.lit(published).alias("published"))
