"""Quarantine: tag rows that lack required fields instead of dropping them.

A field fails when it is null or, for a text column, exactly the empty string;
white space, zero and false pass.  Rejected rows get ``quarantine_reason`` =
'missing:' plus the failing field names, comma-joined in the order given.
Accepted rows keep a null reason, so accepted + rejected is always the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions import conform_ticker

MARKET_REQUIRED = ("symbol", "price_date")
FILINGS_REQUIRED = ("cik", "filing_url", "filing_date", "form_type")
REASON_PREFIX = "missing:"


def missing_flag(df: DataFrame, name: str, value: Column | None = None) -> Column:
    """True when the field is null, or the empty string for text fields."""
    col = F.col(name) if value is None else value
    if isinstance(df.schema[name].dataType, T.StringType):
        return col.isNull() | (col == "")
    return col.isNull()


def reason_expr(flags: Sequence[tuple[str, Column]]) -> Column:
    """'missing:a,b' for the failing fields in order, or null when none fails."""
    any_missing = F.lit(False)
    for _, flag in flags:
        any_missing = any_missing | flag
    names = F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in flags])
    return F.when(any_missing, F.concat(F.lit(REASON_PREFIX), names))


def tag_missing(df: DataFrame, required: Sequence[str], values: dict | None = None) -> DataFrame:
    """Add ``quarantine_reason`` to every row; no row is lost or added.

    ``values`` may map a field name to the expression to test in its place
    (for example the conformed symbol instead of the raw one).
    """
    values = values or {}
    flags = [(name, missing_flag(df, name, values.get(name))) for name in required]
    return df.withColumn("quarantine_reason", reason_expr(flags))


def split(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two complementary filters over one tagged frame: (accepted, rejected)."""
    accepted = tagged.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    rejected = tagged.where(F.col("quarantine_reason").isNotNull())
    return accepted, rejected


def reason_counts(rejected: DataFrame, dataset: str) -> DataFrame:
    """Rejected rows per (dataset, ingestion_date, reason), with distinct arrivals."""
    return (
        rejected.groupBy("ingestion_date", "quarantine_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"),
             F.count_distinct("arrival_seq").alias("distinct_rows"))
        .select(F.lit(dataset).alias("dataset"), "ingestion_date", "quarantine_reason",
                "rejected_rows", "distinct_rows")
    )


def sample(rejected: DataFrame, k: int, columns: Sequence[str]) -> DataFrame:
    """First ``k`` distinct rejected rows per reason by arrival, with reason totals.

    ``dense_rank() <= k`` becomes a WindowGroupLimit that Spark also applies
    before the shuffle, so a reason holding most of the rows still moves only
    k rows per input partition.  Copies share their rank and collapse in the
    final distinct.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    w = Window.partitionBy("quarantine_reason").orderBy("arrival_seq")
    first_k = (
        rejected.select("quarantine_reason", *columns)
        .withColumn("_rank", F.dense_rank().over(w))
        .where(F.col("_rank") <= k)
        .drop("_rank")
        .distinct()
    )
    totals = rejected.groupBy("quarantine_reason").agg(F.count(F.lit(1)).alias("reason_total"))
    return first_k.join(totals, "quarantine_reason", "inner")


def decide_fixes(held: DataFrame, fixes: DataFrame) -> DataFrame:
    """What corrections make of quarantined market rows: one row for each that has any.

    ``held`` has arrival_seq, ingestion_date and payload (the delivered row as
    JSON).  The latest fix decides, among equal times the higher fix_id.  It
    releases its row if its symbol and price date are there; else the row stays,
    with the reason judged on that fix.  Returns arrival_seq, ingestion_date,
    quarantine_reason (null if released), fix_attempts, last_fixed_at, and the
    corrected row in the shape of a raw extract, with its original run.
    """
    values = ["symbol", "price", "volume", "price_date", "source_system", "extracted_at"]
    latest = fixes.groupBy("arrival_seq").agg(
        F.max(F.struct("fixed_at", "fix_id", *values)).alias("fix"), F.count("*").alias("fix_attempts"))
    symbol = conform_ticker(F.col("fix.symbol"))
    reason = reason_expr([("symbol", symbol.isNull() | (symbol == "")), ("price_date", F.col("fix.price_date").isNull())])
    delivered = F.from_json("payload", "batch_seq long, venue string")
    return held.select("arrival_seq", "ingestion_date", delivered.alias("delivered")).join(latest, "arrival_seq").select(
        "arrival_seq", "ingestion_date", reason.alias("quarantine_reason"), "fix_attempts", F.col("fix.fixed_at").alias("last_fixed_at"),
        "delivered.*", *(f"fix.{v}" for v in values))
