"""Silver tables on plain Parquet: keyed, partitioned by business date, upserted by partition.

Both merge keys contain the business date (``price_date`` or ``filing_date``),
so a key never changes partition.  An upsert therefore stages its batch,
reads only the partitions the batch touches, merges them, and overwrites
exactly those partitions with dynamic partition overwrite, which stages the
new files and replaces each partition at job commit.  Partitions the batch
does not touch are never rewritten.  The
scheme assumes a single writer per table, and is not atomic across
partitions; a failed upsert is recovered by replaying its window.

Many days in a row are upserted with :func:`prepare_days` and :func:`add_day`:
their changes wait beside the table, where :func:`read` finds them, until
:func:`merge_days` rewrites the touched partitions once for all of them.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.operators import maintenance, silver
from tickerlake.operators.silver import DatasetSpec
from tickerlake.sources import day_changes
from tickerlake.sources.declared_schema import declare, declared
from tickerlake.sources.lakehouse import path_exists

MAX_ROWS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class Upserted:
    """What an upsert changed: the partitions it rewrote, and the keys it added and replaced."""

    partitions: list
    inserted_keys: int = 0
    replaced_keys: int = 0


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table."""
    return stored_schema(spark, path) is not None


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """All columns of the stored table: as declared, or else gathered from its files once."""
    if not path_exists(spark, path):
        return None
    schema = declared(spark, path)
    if schema is None:
        try:
            schema = spark.read.option("mergeSchema", "true").parquet(path).schema
        except AnalysisException:
            return None
        declare(spark, path, schema)
    return schema


def _write_partitions(df: DataFrame, path: str, spec: DatasetSpec, mode: str) -> None:
    writer = (
        df.hint("rebalance", spec.partition_column)
        .write.mode(mode)
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy(spec.partition_column)
    )
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _reads_from(df: DataFrame, path: str) -> bool:
    root = path.rstrip("/").replace("file://", "").replace("file:", "")
    for f in df.inputFiles():
        if f.replace("file://", "").replace("file:", "").startswith(root + "/"):
            return True
    return False


def initialize(spark: SparkSession, df: DataFrame, path: str, spec: DatasetSpec) -> None:
    """Store an existing Silver state (for example a migrated table) in the partitioned layout.

    Refuses a frame that reads from ``path`` itself: overwriting a folder
    while reading it would delete the rows being copied.
    """
    if _reads_from(df, path):
        raise ValueError(f"cannot initialize {path} from a frame that reads it")
    df = _storable(df, spec)
    merge_days(spark, path, spec)
    declare(spark, path, silver.evolved_schema(df.schema, T.StructType()))
    _write_partitions(df, path, spec, "overwrite")


def _storable(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    df = spec.with_partition(df)
    return df if silver.ORDER_COLUMN in df.columns else df.withColumn(silver.ORDER_COLUMN, F.lit(None).cast("bigint"))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with every stored column; rows from before a column was added read null."""
    rows = spark.read.schema(stored_schema(spark, path)).parquet(path)
    waiting = day_changes.waiting(spark, path)
    if waiting is None:
        return rows
    return silver.merge_upsert(rows, day_changes.rows_after(spark, path, waiting, waiting.through), waiting.keys)


def read_partitions(spark: SparkSession, path: str, spec: DatasetSpec, values: list, schema: T.StructType | None = None) -> DataFrame | None:
    """The rows in the files of the given partitions, or None when none of them is stored.

    Only those folders are looked up and listed, however many others there are.
    """
    folders = [f"{path.rstrip('/')}/{spec.partition_column}={v}" for v in values]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return None
    return spark.read.schema(schema or stored_schema(spark, path)).option("basePath", path).parquet(*folders)


def read_public(spark: SparkSession, path: str, spec: DatasetSpec) -> DataFrame:
    """The stored table's published columns."""
    return silver.public_columns(read(spark, path), spec)


def touched_partitions(batch: DataFrame, spec: DatasetSpec) -> list:
    """Distinct partition values of a batch: one per day or month, bounded by the calendar."""
    rows = batch.select(spec.partition_column).distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def upsert(spark: SparkSession, batch: DataFrame, path: str, spec: DatasetSpec, staging: str) -> Upserted:
    """Merge a deduplicated batch into the stored table.

    The batch is written to staging once, so the rest of the upsert (and any
    retry of it) reads a fixed input instead of recomputing the lineage.  Its
    columns are compared with those of the whole table before anything is
    written: new ones are added, a conflicting type fails and changes nothing.
    """
    batch_path = f"{staging}/batch"
    spec.with_partition(batch).write.mode("overwrite").parquet(batch_path)
    merge_days(spark, path, spec)
    return _merge(spark, spark.read.parquet(batch_path), path, spec)


def _merge(spark: SparkSession, staged_batch: DataFrame, path: str, spec: DatasetSpec) -> Upserted:
    values = touched_partitions(staged_batch, spec)
    if not values:
        return Upserted([])
    current = stored_schema(spark, path) or T.StructType()
    schema = silver.evolved_schema(current, staged_batch.schema)
    target = read_partitions(spark, path, spec, values, current) if current.fields else None
    if target is None:
        # nothing to merge with, but the batch's keys are still checked
        target = spark.createDataFrame([], schema)
    changes = Observation()
    change = F.col("_change")
    merged = silver.merge_upsert(target, staged_batch, spec.keys, "_change").observe(
        changes, F.count_if(change == silver.INSERTED).alias("inserted"), F.count_if(change == silver.REPLACED).alias("replaced"))
    if schema != current:
        declare(spark, path, schema)
    # Dynamic partition overwrite writes every task's output to the job's own
    # staging folder and swaps in whole partitions only at job commit, after
    # all reads of the old files have finished; a failed or retried task
    # leaves the table untouched.
    _write_partitions(merged.drop("_change"), path, spec, "overwrite")
    return Upserted(values, changes.get["inserted"], changes.get["replaced"])


def prepare_days(spark: SparkSession, batches: DataFrame, values: list, path: str, spec: DatasetSpec, day: str) -> day_changes.Waiting:
    """Work out and store what the batches of many days change, each on what the day before left.

    ``batches`` has one row per merge key and ``day``, all in the partitions
    ``values``.  The table stays as it is until :func:`add_day`.
    """
    batches = spec.with_partition(batches)
    current = stored_schema(spark, path)
    schema = silver.evolved_schema(current or T.StructType(), batches.drop(day).schema)
    if current is None:
        spark.createDataFrame([], schema).write.mode("append").partitionBy(spec.partition_column).parquet(path)
    if schema != current:
        declare(spark, path, schema)
    target = read_partitions(spark, path, spec, values, schema)
    return day_changes.store(spark, path, silver.changes_by_day(target, batches, spec.keys, day), spec.keys)


def day_counts(spark: SparkSession, path: str, prepared: day_changes.Waiting) -> dict[dt.date, Upserted]:
    """The keys that each prepared day adds and replaces; days that change nothing are left out."""
    change = F.col(silver.CHANGE)
    rows = day_changes.stored(spark, path, prepared).groupBy(silver.DAY).agg(
        F.count_if(change == silver.INSERTED).alias("inserted"), F.count_if(change == silver.REPLACED).alias("replaced"))
    return {r[silver.DAY]: Upserted([], r["inserted"], r["replaced"]) for r in rows.collect()}


def add_day(spark: SparkSession, path: str, prepared: day_changes.Waiting, day: dt.date) -> None:
    """Upsert the next prepared day: from now on, readers find its rows in the table."""
    day_changes.add_day(spark, path, prepared, day)


def merge_days(spark: SparkSession, path: str, spec: DatasetSpec, through: dt.date | None = None) -> None:
    """Merge the changes that wait beside the table into its files.

    Days after ``through`` leave the table again, for a run that repeats them.
    """
    waiting = day_changes.waiting(spark, path)
    if waiting is not None:
        _merge(spark, day_changes.rows_after(spark, path, waiting, through or waiting.through), path, spec)
        day_changes.merged(spark, path, waiting)


def replace(spark: SparkSession, df: DataFrame, path: str, spec: DatasetSpec, staging: str) -> None:
    """Full refresh: replace data and schema of the table in one explicit step, via staging."""
    df = _storable(df, spec)
    df.write.mode("overwrite").partitionBy(spec.partition_column).parquet(staging)
    merge_days(spark, path, spec)
    staged = spark.read.parquet(staging)
    (
        staged.hint("rebalance", spec.partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy(spec.partition_column)
        .parquet(path)
    )
    declare(spark, path, silver.evolved_schema(df.schema, T.StructType()))


def compact(spark: SparkSession, path: str, spec: DatasetSpec, rows_per_file: int) -> DataFrame:
    """Rewrite the partitions with badly sized files, each into the fewest files of at most ``rows_per_file`` rows.

    The files of all other partitions stay as they are.  Returns a row per
    partition: its value, row_count, files_before, files_after and rewritten.
    """
    column = spec.partition_column
    merge_days(spark, path, spec)
    stock = maintenance.file_inventory(read(spark, path), column, rows_per_file).collect()  # one row per day or month
    bad = [r[column] for r in stock if r["badly_sized"]]
    if bad:
        plan = maintenance.compaction_plan(read_partitions(spark, path, spec, bad), column, rows_per_file)
        maintenance.write_compacted(plan, path, column, rows_per_file)
    after = {r[column]: r["files"] for r in maintenance.file_inventory(read_partitions(spark, path, spec, bad), column, rows_per_file).collect()} if bad else {}
    rows = [(r[column], r["row_count"], r["files"], after.get(r[column], r["files"]), r[column] in after) for r in stock]
    kind = read(spark, path).schema[column].dataType.simpleString()
    return spark.createDataFrame(rows, f"{column} {kind}, row_count long, files_before long, files_after long, rewritten boolean")
