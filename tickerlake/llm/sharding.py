"""Shards ordered along a Hilbert curve over several metadata columns.

Documents that are close in language, source and length come to lie in the
same runs, so a reader that filters on any of them skips most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.workspace import Workspace, in_order, placed_rows, with_running_amount

BITS = 5


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of integer coordinates below 2**bits (Skilling, 2004)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(n):
            high = x[i] & level != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, level = np.zeros_like(x[0]), 1 << (bits - 1)
    while level > 1:
        turn ^= np.where(x[n - 1] & level != 0, level - 1, 0)
        level >>= 1
    x ^= turn
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            out = out << 1 | (x[i] >> bit & 1)
    return out


def _cells(space: Workspace, values: DataFrame, column: str) -> DataFrame:
    """Each distinct value's cell, from 0 to 2**BITS - 1, so that cells hold similar numbers of rows."""
    counts = space.keep(values.groupBy(column).agg(F.sum("count").alias("n")))
    ranked = with_running_amount(in_order(space, counts, [F.col(column)], F.col("n")), F.col("n"))
    total = counts.agg(F.sum("n").alias("all"))
    return ranked.join(F.broadcast(total)).select(
        F.col(column), F.floor(F.col("before") * (1 << BITS) / F.col("all")).cast("int").alias(f"{column}_cell"))


def hilbert_order(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Cut the corpus into shards whose row counts differ by one at most.

    Returns every input row in ``row``, with size (UTF-8 bytes of the text plus
    1), text_crc32, curve (Hilbert index), shard and slot (gapless from 0 in
    each shard).  The curve runs over language, source and the logarithm of the
    length; null counts as a value of its own.  Rows with equal metadata follow
    by text, so equal texts are neighbours.  Only metadata and hashes are
    sorted; whole rows are joined to their places.
    """
    space = Workspace(docs.sparkSession, "sharding")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.floor(2 * F.log2(F.octet_length(text) + 1)).cast("int").alias("length"), F.xxhash64("doc_id", text, "lang", "source").alias("draw"))
    slim = space.keep(rows.drop("row"))
    values = space.keep(slim.groupBy("lang", "source", "length").count())
    cells = values.drop("count")
    for column in ("lang", "source", "length"):
        cells = cells.join(_cells(space, values, column), column)

    @F.pandas_udf("long")
    def curve(lang: pd.Series, source: pd.Series, length: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([lang, source, length], axis=1)))

    cells = space.keep(cells.select("lang", "source", "length", curve("lang_cell", "source_cell", "length_cell").alias("curve")))
    slim = slim.join(cells, ["lang", "source", "length"]).select("size", "text_crc32", "curve", "draw")
    ordered = in_order(space, slim, [F.col("curve"), F.col("text_crc32"), F.col("draw")])
    count = ordered.agg(F.count("*").alias("rows"))
    ordered = ordered.join(F.broadcast(count)).withColumn("shard", F.expr(f"int(place * {shards} div rows)"))
    start = F.expr(f"(shard * rows + {shards - 1}) div {shards}")
    keys = ["draw", "size", "text_crc32"]
    places = ordered.select(*keys, "curve", "shard", (F.col("place") - start).alias("slot"))
    return placed_rows(rows.select("row", *keys), places, keys).select("row", "size", "text_crc32", "curve", "shard", "slot")


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write a folder for each shard; within it, files hold consecutive slots and so narrow ranges of metadata."""
    ordered.select("row.*", "shard", "slot").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
