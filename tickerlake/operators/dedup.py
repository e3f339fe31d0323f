"""Keep one row per key under an explicit order.

``row_number() == 1`` is planned as a WindowGroupLimit both before and after
the shuffle, so a hot key (one symbol holding a large share of the feed)
contributes at most one row per input partition to the exchange.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import strip_ws


def keep_first(df: DataFrame, keys: Sequence, order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``; other columns unchanged."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_version(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key the row of the newest run (highest ``batch_seq``), earliest arrival within it."""
    return keep_first(df, keys, [F.col("batch_seq").desc_nulls_last(), F.col("arrival_seq").asc_nulls_last()])


def dedup_first(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """First row per key, keys compared as stripped, case-sensitive text.

    Rows whose key is null or blank are dropped; the surviving row is returned
    unchanged, including its unstripped key: ``" A"``, ``"A"``, ``"a"`` keep
    ``" A"`` and ``"a"`` when they arrive in that order.
    """
    token = strip_ws(F.col(key).cast("string"))
    keyed = df.withColumn("_token", token).where(F.col("_token").isNotNull() & (F.col("_token") != ""))
    return keep_first(keyed, ["_token"], order).drop("_token")
