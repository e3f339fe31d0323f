"""Table maintenance: take stock of a table's files, and rewrite badly sized ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

DEFAULT_SPREAD = 64


def compaction_plan(df: DataFrame, partition_col: str | None, rows_per_file: int,
                    spread: int = DEFAULT_SPREAD) -> DataFrame:
    """Assign every row a ``_file`` number so files hold exactly ``rows_per_file`` rows.

    Inside each table partition rows are numbered without a single-task
    window: rows are hashed into ``spread`` buckets, numbered inside their
    bucket, and offset by the counts of the earlier buckets.  Consecutive
    ordinals share a file, so every file of a partition is full except at
    most one.
    """
    if rows_per_file <= 0:
        raise ValueError("rows_per_file must be positive")
    part = [partition_col] if partition_col else []
    hashed = df.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread)))
    counts = hashed.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    prev = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(prev), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*part, "_bucket").orderBy(*[F.col(c) for c in df.columns if c not in part])
    numbered = hashed.withColumn("_rn", F.row_number().over(inner)).join(offsets, [*part, "_bucket"])
    ordinal = F.col("_offset") + F.col("_rn") - 1
    return numbered.withColumn("_file", F.floor(ordinal / F.lit(rows_per_file))).drop("_bucket", "_rn", "_offset")


def write_compacted(planned: DataFrame, path: str, partition_col: str, rows_per_file: int) -> None:
    """Write a planned frame so each (partition, file number) becomes one file.

    Rows are clustered by (partition, file) and sorted by it inside each task;
    with ``maxRecordsPerFile`` equal to the target, the writer rolls to a new
    file exactly at every file boundary.  Partitions without planned rows stay
    as they are.  The new files are complete before they replace the old ones,
    so the frame may read the partitions that it rewrites.
    """
    clustered = planned.repartition(partition_col, "_file").sortWithinPartitions(partition_col, "_file")
    clustered.drop("_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option(
        "maxRecordsPerFile", rows_per_file).partitionBy(partition_col).parquet(path)


def file_inventory(table: DataFrame, partition_col: str, rows_per_file: int) -> DataFrame:
    """Rows and data files of every partition of a stored table, and whether its files are badly sized.

    They are if one holds more rows than the target, or at least two hold less
    than half of it.  Only row counts are read, no column.
    """
    files = table.groupBy(partition_col, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))
    crowded, small = F.max("n") > rows_per_file, F.count_if(2 * F.col("n") < rows_per_file) >= 2
    return files.groupBy(partition_col).agg(F.sum("n").alias("row_count"), F.count("*").alias("files"), (crowded | small).alias("badly_sized"))
