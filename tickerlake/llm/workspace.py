"""Tables that one run writes to the cluster's shared folder and reads again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.sources.lakehouse import session_root

_PART_BITS = 33  # monotonically_increasing_id(): partition number above, row number below


_opened: ContextVar[list[Workspace] | None] = ContextVar("opened", default=None)


class Workspace:
    """Intermediate tables of one run.

    ``keep`` writes a DataFrame as Parquet under ``spark.checkpoint.dir`` and
    returns it read back, so that a lost executor costs a reread and not a
    recomputation.  ``drop`` deletes a table that this object wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = session_root(spark, name)
        self._paths: dict[int, tuple[DataFrame, str]] = {}
        if _opened.get() is not None:
            _opened.get().append(self)

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self._paths):03d}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[len(self._paths)] = (table, path)
        return table

    def drop(self, table: DataFrame) -> None:
        for made, path in self._paths.values():
            if made is table:
                target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)


@contextmanager
def released_after() -> Iterator[None]:
    """Delete the intermediate tables of all operators called inside, once their result has been written."""
    token = _opened.set([])
    try:
        yield
    finally:
        for space in _opened.get():
            for table, _ in list(space._paths.values()):
                space.drop(table)
        _opened.reset(token)


def in_order(space: Workspace, df: DataFrame, order: list[Column], amount: Column | None = None) -> DataFrame:
    """Add ``place``, the row's number from 0 in a total order, and ``before``, the amounts of all earlier rows.

    Rows are range-partitioned, so no task holds more than its share and a key
    with a third of the rows spreads over many tasks as long as the order ends
    in a column that tells its rows apart.  Only one row per task (its row
    count and amount) is gathered to find where each task's rows begin.
    Without ``amount``, ``before`` is absent.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = space.keep(ranged.withColumn("_id", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_part", F.shiftright("_id", _PART_BITS))
    amount = F.lit(0) if amount is None else amount
    totals = ranged.groupBy("_part").agg(F.count("*").alias("_rows"), F.sum(amount.cast("long")).alias("_amount"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                      for c in ("_rows", "_amount")))
    out = ranged.join(F.broadcast(starts), "_part").withColumn(
        "place", F.col("_rows_before") + F.col("_id").bitwiseAND((1 << _PART_BITS) - 1))
    return out.drop("_rows_before")


def with_running_amount(ordered: DataFrame, amount: Column) -> DataFrame:
    """``before``: the sum of ``amount`` over all earlier rows of a table that ``in_order`` made with that amount."""
    earlier = Window.partitionBy("_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum(amount.cast("long")).over(earlier), F.lit(0))
    return ordered.withColumn("before", F.col("_amount_before") + own)


def joined_evenly(rows: DataFrame, table: DataFrame, keys: list[str], spread: Column, most: int = 100_000) -> DataFrame:
    """Inner join of rows with a table that has each key once and tells its number of rows in ``copies``.

    A key with over ``most`` rows is dealt to several tasks by ``spread``, a
    column that tells its rows apart, and its table row goes to each of them.
    There is at most one such key for every ``most`` rows, which bounds what is
    broadcast: 30 bytes for every 100,000 rows.
    """
    heavy = table.where(F.col("copies") > most).select(*keys, F.ceil(F.col("copies") / most).cast("long").alias("_parts"))
    dealt = rows.join(F.broadcast(heavy), keys, "left").withColumn("_part", F.coalesce(F.pmod(F.xxhash64(spread), "_parts"), F.lit(0))).drop("_parts")
    parts = F.when(F.col("copies") > most, F.ceil(F.col("copies") / most).cast("long")).otherwise(1)
    return dealt.join(table.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))), [*keys, "_part"]).drop("_part")


def placed_rows(rows: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """Join whole rows with a table of slim ones made from them, one to one.

    Rows with equal ``keys`` are interchangeable and numbered on both sides, so
    repeated rows get a place each.  Whole rows are shuffled once, by hash.
    """
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return rows.withColumn("_number", number).join(places.withColumn("_number", number), [*keys, "_number"]).drop("_number")
