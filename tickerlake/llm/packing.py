"""Batches of documents of similar length, in buckets that minimise padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.workspace import Workspace, in_order, placed_rows

BUCKETS, BATCH_TOKENS = 12, 65_536
#: Lengths over this many are counted in steps of 1/64 of their size or less, so the histogram stays small.
EXACT_LENGTHS = 128


def bucket_widths(tops: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """Upper bounds of at most ``buckets`` runs of a length histogram, with the least total of padded tokens.

    ``tops`` are the ascending greatest lengths of the histogram's cells.
    Every document of a run is padded to the run's greatest length.
    """
    n = len(tops)
    before = np.concatenate(([0], np.cumsum(counts))).astype(np.float64)
    best = np.where(np.arange(n + 1) == 0, 0.0, np.inf)
    cuts = []
    for _ in range(min(buckets, n)):
        made, cut = best.copy(), np.full(n + 1, -1)
        for to in range(1, n + 1):
            cost = best[:to] + (before[to] - before[:to]) * tops[to - 1]
            at = int(cost.argmin())
            if cost[at] < made[to]:
                made[to], cut[to] = cost[at], at
        best = made
        cuts.append(cut)
    out, to = [], n
    for cut in reversed(cuts):
        if to and cut[to] >= 0:
            out.append(tops[to - 1])
            to = int(cut[to])
    return np.array(out[::-1], dtype=np.int64)


def _cell(length: F.Column) -> F.Column:
    """The greatest length of the histogram cell that holds this length."""
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) - 6).cast("long")
    return F.when(length <= EXACT_LENGTHS, length).otherwise(F.ceil(length / step) * step).cast("long")


def pack(docs: DataFrame, length: F.Column | None = None, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Put every row into a batch of its length bucket.

    Returns every input row in ``row`` with length, padded_length (the bucket's),
    batch (numbered from 0 in each bucket) and slot.  A batch holds as many
    padded documents as fit ``batch_tokens``, and at least one.  ``length``
    defaults to the number of words; null counts as 0.  Boundaries come from
    the histogram of all rows, which has a few thousand cells at any scale.
    Only lengths and hashes are sorted; whole rows are joined to their places.
    """
    space = Workspace(docs.sparkSession, "packing")
    if length is None:
        length = F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]++"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(length.cast("long"), F.lit(0)).alias("length"),
                       F.xxhash64("doc_id", "text").alias("draw"))
    ordered = in_order(space, space.keep(rows.drop("row")), [F.col("length"), F.col("draw")])
    cells = ordered.groupBy(_cell(F.col("length")).alias("top")).agg(
        F.count("*").alias("n"), F.min("place").alias("first")).orderBy("top").collect()
    tops = np.array([c["top"] for c in cells], dtype=np.int64)
    widths = bucket_widths(tops, np.array([c["n"] for c in cells], dtype=np.int64), buckets)
    low = np.concatenate(([-1], widths[:-1]))
    table = [(c["top"], int(w), int(cells[int(np.searchsorted(tops, low[b], side="right"))]["first"]))
             for c in cells for b in [int(np.searchsorted(widths, c["top"]))] for w in [widths[b]]]
    table = docs.sparkSession.createDataFrame(table, "top long, padded_length long, first long")
    ordered = ordered.withColumn("top", _cell(F.col("length"))).join(F.broadcast(table), "top")
    room = f"greatest(1, {batch_tokens} div greatest(1, padded_length))"
    places = ordered.select("length", "draw", "padded_length", F.expr(f"(place - first) div {room}").alias("batch"),
                            F.expr(f"(place - first) % {room}").alias("slot"))
    return placed_rows(rows, places, ["length", "draw"]).select("row", "length", "padded_length", "batch", "slot")
