"""Silver batch shaping, schema evolution, merge and change feed.

A Silver batch is built in three steps: conform the keys, quarantine rows that
lack required fields, and keep one row per merge key (newest run first, then
earliest arrival).  The merge replaces a stored row unless the stored row comes
from a newer run, inserts new keys and never deletes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions import conform_cik_or_null, conform_ticker, strip_ws, utc_text
from tickerlake.operators import quarantine
from tickerlake.operators.dedup import latest_version

MARKET_KEYS = ("symbol", "price_date")
FILINGS_KEYS = ("cik", "filing_date", "form_type")
MARKET_SOURCE = "market_api"
FILINGS_SOURCE = "sec_submissions"

MARKET_COLUMNS = [
    "symbol", "price_date", "close_price", "trade_volume", "source_system",
    "extracted_at", "processing_timestamp", "batch_seq", "venue",
]
FILINGS_COLUMNS = [
    "cik", "ticker", "filing_url", "form_type", "filing_date", "source_system",
    "extracted_at", "processing_timestamp", "batch_seq",
]
# Stored beside the public columns: the arrival of the surviving row, used only
# to break ties between rows of the same run arriving in different loads.
ORDER_COLUMN = "arrival_seq"


@dataclass(frozen=True)
class DatasetSpec:
    """What differs between the stored tables.

    The partition column must follow from the merge key, so that a key never
    changes partition: it is a key column itself, or ``partition_value``
    derives it from one.
    """

    name: str
    keys: tuple[str, ...]
    columns: list[str]
    partition_column: str
    partition_value: Callable[[], Column] | None = None

    def with_partition(self, df: DataFrame) -> DataFrame:
        return df if self.partition_value is None else df.withColumn(self.partition_column, self.partition_value())


MARKET = DatasetSpec("market_data", MARKET_KEYS, MARKET_COLUMNS, "price_date")
FILINGS = DatasetSpec("sec_submissions", FILINGS_KEYS, FILINGS_COLUMNS, "filing_date")
#: Filings are sparse: a folder per month instead of one per day.
FILINGS_BY_MONTH = replace(FILINGS, columns=[*FILINGS_COLUMNS, "filing_month"], partition_column="filing_month",
                           partition_value=lambda: F.date_format("filing_date", "yyyy-MM"))
#: Columns of raw extracts and Bronze records that Silver shapes; others are new to it and pass as they are.
SHAPED_COLUMNS = {
    "arrival_seq", "batch_seq", "ingestion_date", "symbol", "price", "volume", "close_price", "trade_volume", "price_date",
    "cik", "ticker", "filing_url", "form_type", "filing_date", "source_system", "extracted_at", "venue",
}


def execution_text(execution_time: str) -> Column:
    """The run's execution time as canonical UTC text (a literal, no clock read)."""
    return utc_text(F.lit(execution_time))


def _first_present(df: DataFrame, *names: str) -> Column:
    """The first non-null value among those of the named columns that the frame has."""
    return F.coalesce(*[F.col(n) for n in names if n in df.columns])


def new_columns(df: DataFrame) -> list[str]:
    """Columns that a producer sends and Silver doesn't know."""
    return [c for c in df.columns if c not in SHAPED_COLUMNS]


def market_batch(df: DataFrame, execution_time: str, per: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Shape raw market rows into a deduplicated Silver batch.

    Returns ``(batch, rejected)``.  A row is rejected when its conformed symbol
    is null or empty or its ``price_date`` is null; rejected rows keep their raw
    columns and gain ``quarantine_reason``.  Accepted rows take ``price`` (else
    ``close_price``), ``volume`` (else ``trade_volume``), default the source to
    'market_api' and carry UTC ``extracted_at`` text.  Raw extracts have both
    pairs of price and volume columns, Bronze records one; either is accepted.
    Columns that Silver doesn't know pass under their own names and types.
    ``per`` names columns, such as the ingestion day, of which every value gets
    a batch of its own; the result keeps them.
    """
    conformed = conform_ticker("symbol")
    tagged = quarantine.tag_missing(df, quarantine.MARKET_REQUIRED, {"symbol": conformed})
    accepted, rejected = quarantine.split(tagged)
    venue = F.col("venue") if "venue" in df.columns else F.lit(None).cast("string")
    shaped = accepted.select(
        conform_ticker("symbol").alias("symbol"),
        F.col("price_date"),
        _first_present(df, "price", "close_price").alias("close_price"),
        _first_present(df, "volume", "trade_volume").alias("trade_volume"),
        F.coalesce(F.col("source_system"), F.lit(MARKET_SOURCE)).alias("source_system"),
        F.col("extracted_at"),
        execution_text(execution_time).alias("processing_timestamp"),
        F.col("batch_seq"),
        venue.alias("venue"),
        F.col("arrival_seq"),
        *new_columns(df),
        *per,
    )
    # Times are converted after deduplication, so only surviving rows are parsed.
    return latest_version(shaped, (*MARKET_KEYS, *per)).withColumn("extracted_at", utc_text("extracted_at")), rejected


def filings_batch(df: DataFrame, execution_time: str, per: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Shape raw filing rows into a deduplicated Silver batch keyed by (cik, filing_date, form_type).

    CIK and form type are stripped; blank ones become null and a short CIK is
    zero-padded.  Rows with null cik, filing_date or form_type are rejected.
    Tickers are conformed, the source defaults to 'sec_submissions' and
    ``extracted_at`` becomes UTC text.  Form type case is kept.  ``per`` is as
    in :func:`market_batch`.
    """
    cik = conform_cik_or_null("cik")
    form = F.nullif(strip_ws("form_type"), F.lit(""))
    keyed = df.withColumn("_cik", cik).withColumn("_form", form)
    flags = [
        ("cik", F.col("_cik").isNull()),
        ("filing_date", F.col("filing_date").isNull()),
        ("form_type", F.col("_form").isNull()),
    ]
    tagged = keyed.withColumn("quarantine_reason", quarantine.reason_expr(flags))
    accepted, rejected = quarantine.split(tagged)
    shaped = accepted.select(
        F.col("_cik").alias("cik"),
        conform_ticker("ticker").alias("ticker"),
        F.col("filing_url"),
        F.col("_form").alias("form_type"),
        F.col("filing_date"),
        F.coalesce(F.col("source_system"), F.lit(FILINGS_SOURCE)).alias("source_system"),
        F.col("extracted_at"),
        execution_text(execution_time).alias("processing_timestamp"),
        F.col("batch_seq"),
        F.col("arrival_seq"),
        *new_columns(df),
        *per,
    )
    deduped = latest_version(shaped, (*FILINGS_KEYS, *per)).withColumn("extracted_at", utc_text("extracted_at"))
    return deduped, rejected.drop("_cik", "_form")


def evolved_schema(table: T.StructType, batch: T.StructType) -> T.StructType:
    """The table's columns, then those that only the batch has.

    A column present on both sides with different types is a conflict and
    raises ``TypeError`` rather than silently casting.
    """
    known = {f.name: f.dataType for f in table.fields}
    for field in batch.fields:
        if field.name in known and known[field.name] != field.dataType:
            raise TypeError(f"column {field.name!r} is {known[field.name].simpleString()} in the table "
                            f"but {field.dataType.simpleString()} in the batch")
    fields = [*table.fields, *(f for f in batch.fields if f.name not in known)]
    return T.StructType([T.StructField(f.name, f.dataType) for f in fields])


def align_schemas(target: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give both frames the same columns in the same order; what a side lacks is null there."""
    fields = evolved_schema(target.schema, batch.schema).fields
    return tuple(df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
                 for df in (target, batch))


INSERTED, REPLACED = "inserted", "replaced"


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], change_column: str | None = None) -> DataFrame:
    """Upsert a deduplicated batch into a target on ANDed equality of ``keys``.

    A batch row replaces the stored row unless the stored row has a higher
    ``batch_seq`` (or the same run with an earlier arrival); unmatched batch
    rows are inserted; stored rows are never deleted.  Null keys never match.
    Running the same batch twice gives the same table.  Both sides are
    partitioned on the keys by one shuffle each; each key has at most one row
    per side, so no key can be skewed.  ``change_column`` tells what became of
    each row's key: 'inserted', 'replaced' or null if it stayed as it was.
    """
    target, batch = align_schemas(target, batch)
    columns = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in columns], F.lit(True).alias("_t"))
    # A null or repeated batch key would make the result depend on row order and
    # break idempotence, so it fails the job.  The count runs over the join's own
    # partitioning on the keys, so it adds no shuffle.
    b_keys = [f"b_{k}" for k in keys]
    per_key = F.count(F.lit(1)).over(Window.partitionBy(*b_keys))
    null_key = F.lit(False)
    for k in b_keys:
        null_key = null_key | F.col(k).isNull()
    guard = F.when(null_key, F.raise_error(F.lit("batch has a null merge key")).cast("boolean")).when(
        per_key > 1, F.raise_error(F.lit("batch repeats a merge key; deduplicate it first")).cast("boolean")
    ).otherwise(F.lit(True))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in columns]).withColumn("_b", guard)
    cond = None
    for k in keys:
        term = F.col(f"t_{k}") == F.col(f"b_{k}")
        cond = term if cond is None else cond & term
    joined = t.join(b, cond, "full_outer")
    has_order = ORDER_COLUMN in columns
    tb, bb = F.col("t_batch_seq"), F.col("b_batch_seq")
    newer_or_same = tb.isNull() | (bb > tb)
    if has_order:
        ta, ba = F.col(f"t_{ORDER_COLUMN}"), F.col(f"b_{ORDER_COLUMN}")
        newer_or_same = newer_or_same | ((bb == tb) & (ta.isNull() | ba.isNull() | (ba <= ta)))
    else:
        newer_or_same = newer_or_same | (bb == tb)
    take_batch = F.col("_b").isNotNull() & (F.col("_t").isNull() | newer_or_same)
    out = [F.when(take_batch, F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in columns]
    if change_column:
        out.append(F.when(take_batch, F.when(F.col("_t").isNull(), INSERTED).otherwise(REPLACED)).alias(change_column))
    return joined.select(*out)


# Columns of a day's changes: the day, the day whose row replaces the change's row, and what became of the key.
DAY, UNTIL, CHANGE = "_day", "_until", "_change"


def changes_by_day(target: DataFrame | None, batches: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """The rows that enter a table when the batches of many days are upserted in the order of their days.

    ``batches`` has one row per key and ``day``.  The rules are those of
    :func:`merge_upsert`: a row enters unless its key holds one of a newer run,
    or of the same run and an earlier arrival; a stored row without an arrival
    yields to its own run.  All days are decided in one pass over each key's
    rows, for which the stored rows give only their key and order.
    """
    rows = batches.withColumnRenamed(day, DAY).where(F.col(DAY).isNotNull())  # only stored rows have no day
    if target is not None:
        rows = rows.unionByName(target.select(*keys, "batch_seq", ORDER_COLUMN), allowMissingColumns=True)
    in_order = Window.partitionBy(*keys).orderBy(F.col(DAY).asc_nulls_first())
    # nulls are the lowest values of a struct
    rank = F.struct(F.col("batch_seq"), -F.col(ORDER_COLUMN))
    held = F.max(rank).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    entered = rows.withColumn("_rank", rank).withColumn("_held", held).where(
        F.col(DAY).isNotNull() & (F.col("_held").isNull() | (F.col("_rank") >= F.col("_held"))))
    return entered.withColumn(CHANGE, F.when(F.col("_held").isNull(), INSERTED).otherwise(REPLACED)).drop("_rank", "_held").withColumn(
        UNTIL, F.lead(DAY).over(in_order))


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Row changes between two states of a keyed table.

    Keys only in ``after`` give 'insert', only in ``before`` 'delete'; keys in
    both with any column different (nulls equal to nulls) give an
    'update_preimage' and an 'update_postimage' row.  Unchanged keys give
    nothing.  One full outer join on the keys, then one explode.
    """
    values = [c for c in columns if c not in keys]
    bf = before.select(*keys, F.struct(*[F.col(c) for c in columns]).alias("_before"))
    af = after.select(*keys, F.struct(*[F.col(c) for c in columns]).alias("_after"))
    j = bf.join(af, list(keys), "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"_before.{c}").eqNullSafe(F.col(f"_after.{c}"))
    rows = (
        F.when(F.col("_before").isNull(), F.array(F.struct(F.lit("insert").alias("t"), F.col("_after").alias("v"))))
        .when(F.col("_after").isNull(), F.array(F.struct(F.lit("delete").alias("t"), F.col("_before").alias("v"))))
        .when(~same, F.array(
            F.struct(F.lit("update_preimage").alias("t"), F.col("_before").alias("v")),
            F.struct(F.lit("update_postimage").alias("t"), F.col("_after").alias("v")),
        ))
    )
    exploded = j.where(rows.isNotNull()).select(F.explode(rows).alias("_c"))
    return exploded.select(*[F.col(f"_c.v.{c}").alias(c) for c in columns], F.col("_c.t").alias("_change_type"))


def public_columns(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The table's published columns in order, then those it has gained since (storage-only columns dropped)."""
    gained = [c for c in df.columns if c not in spec.columns and c != ORDER_COLUMN]
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in spec.columns], *gained)
