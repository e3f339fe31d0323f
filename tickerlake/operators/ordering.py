"""Order-dependent list operations without single-task windows.

A window with no partition puts every row on one task.  For an ordinal
inside a group that may be very large, :func:`group_ordinal` ranges the order
key into fixed-width buckets, numbers rows inside each bucket, and adds the
running total of the counts of earlier buckets.  Every window then covers
one bucket, and the running total is over the per-bucket counts only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 4096


def group_ordinal(df: DataFrame, group_cols: Sequence[str], order_col: str, tie_col: str,
                  bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``_ordinal`` (0-based) ordering rows by (order_col, tie_col) inside each group.

    ``order_col`` must be a non-negative integer (positions, sequence numbers).
    """
    if bucket_width <= 0:
        raise ValueError("bucket_width must be positive")
    b = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_prev = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_prev), F.lit(0))).drop("_n")
    w_in = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col, tie_col)
    numbered = b.withColumn("_rn", F.row_number().over(w_in))
    return numbered.join(offsets, [*group_cols, "_bucket"], "inner").withColumn(
        "_ordinal", (F.col("_offset") + F.col("_rn") - 1).cast("bigint")
    ).drop("_bucket", "_rn", "_offset")


def chunk_number(ordinal: Column, size: int) -> Column:
    """0-based chunk of an ordinal for chunks of ``size`` (the last may be short)."""
    if size <= 0:
        raise ValueError("size must be positive")
    return F.floor(ordinal / F.lit(size)).cast("int")


def chunk_rows(df: DataFrame, size: int, order_col: str, tie_col: str, partition_by: Sequence[str] = (),
               bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Number consecutive rows (by order_col, tie_col) into chunks of ``size``; adds ``chunk_no``.

    Chunks are 0-based per ``partition_by`` group and the last one may be
    short.  ``size <= 0`` raises ``ValueError``.
    """
    if size <= 0:
        raise ValueError("size must be positive")
    groups = list(partition_by)
    base = df if groups else df.withColumn("_all", F.lit(0))
    numbered = group_ordinal(base, groups or ["_all"], order_col, tie_col, bucket_width)
    out = numbered.withColumn("chunk_no", chunk_number(F.col("_ordinal"), size)).drop("_ordinal")
    return out if groups else out.drop("_all")


def pair_by_position(left: DataFrame, right: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Pair rows of two sides on (keys, position); fail on any unmatched or repeated position.

    Each side is first reduced to one row per (keys, position) with a count, so
    repeated positions are detected without emitting pairs.  Bad positions are
    looked for at once, so a bad input fails here whatever is read of the result.
    """
    lk = left.groupBy(*keys, position).agg(F.count(F.lit(1)).alias("_ln"), F.min("value").alias("_lv"))
    rk = right.groupBy(*keys, position).agg(F.count(F.lit(1)).alias("_rn"), F.min("value").alias("_rv"))
    j = lk.join(rk, [*keys, position], "full_outer")
    bad = F.col("_ln").isNull() | F.col("_rn").isNull() | (F.col("_ln") > 1) | (F.col("_rn") > 1)
    first = j.where(bad).select(*keys, position).first()
    if first is not None:
        raise ValueError(f"unpaired or repeated position {first[position]} in group {'/'.join(str(first[k]) for k in keys)}")
    return j.select(*keys, position, F.col("_lv").alias("left_value"), F.col("_rv").alias("right_value"))
