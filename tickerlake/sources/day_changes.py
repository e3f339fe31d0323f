"""Changes of many days that wait beside a stored table until they are merged into its files.

Late rows reach far back, so merging every day by itself rewrites most of the
table each time.  Here the changes of all days are stored once and join the
table day by day; one merge at the end takes them over.  A change knows its day
and the day whose row replaces it, so the table's rows after any day are found
by a filter.  A log tells which changes wait and which day is the last that
counts; it is only appended to, and its newest row is the one in force.
"""

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.silver import CHANGE, DAY, UNTIL
from tickerlake.sources.lakehouse import path_exists

LOG = "version long, through date, name string, keys array<string>"


@dataclass(frozen=True)
class Waiting:
    """Stored changes, and the last day whose changes belong to the table (None: no day yet)."""

    version: int
    name: str | None
    keys: tuple[str, ...]
    through: dt.date | None = None


def _folder(path: str) -> str:
    return f"{path.rstrip('/')}__changes"


def _newest(spark: SparkSession, path: str) -> Waiting | None:
    log = f"{_folder(path)}/log"
    if not path_exists(spark, log):
        return None
    row = spark.read.schema(LOG).json(log).agg(F.max(F.struct("version", "through", "name", "keys")).alias("x")).first()["x"]
    return Waiting(row["version"], row["name"], tuple(row["keys"]), row["through"])


def _log(spark: SparkSession, path: str, entry: Waiting) -> None:
    row = spark.range(1).select(F.lit(entry.version).cast("long").alias("version"), F.lit(entry.through).cast("date").alias("through"),
                                F.lit(entry.name).cast("string").alias("name"), F.array(*map(F.lit, entry.keys)).alias("keys"))
    row.coalesce(1).write.mode("append").json(f"{_folder(path)}/log")


def store(spark: SparkSession, path: str, changes: DataFrame, keys: tuple[str, ...]) -> Waiting:
    """Store the changes of many days; none of them belongs to the table yet."""
    newest, name = _newest(spark, path), uuid.uuid4().hex
    changes.write.parquet(f"{_folder(path)}/{name}")
    return Waiting(newest.version + 1 if newest else 1, name, keys)


def stored(spark: SparkSession, path: str, entry: Waiting) -> DataFrame:
    """All stored changes, whatever day they are of."""
    return spark.read.parquet(f"{_folder(path)}/{entry.name}")


def add_day(spark: SparkSession, path: str, entry: Waiting, day: dt.date) -> None:
    """Make the changes up to and of ``day`` part of the table."""
    _log(spark, path, Waiting(entry.version, entry.name, entry.keys, day))


def waiting(spark: SparkSession, path: str) -> Waiting | None:
    """The changes that belong to the table and aren't merged into its files yet, if any."""
    newest = _newest(spark, path)
    return newest if newest and newest.name else None


def merged(spark: SparkSession, path: str, entry: Waiting) -> None:
    """Record that the table's files hold all changes that belong to it."""
    _log(spark, path, Waiting(entry.version + 1, None, entry.keys))


def rows_after(spark: SparkSession, path: str, entry: Waiting, day: dt.date) -> DataFrame:
    """One row per key changed up to ``day``: the one that the table holds after that day."""
    last = F.lit(day)
    rows = stored(spark, path, entry).where((F.col(DAY) <= last) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > last)))
    return rows.drop(DAY, UNTIL, CHANGE)
