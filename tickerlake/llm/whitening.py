"""Whitening of embeddings: principal components with unit variance.

Identical vectors are grouped first.  Each distinct vector enters the
covariance once, or as often as it occurs, and is whitened once; the result is
joined back to its rows.  Vectors hold integers (scaled and rounded
embeddings), so sums are exact in any order and a large common offset costs no
precision: entries are centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.words import lists
from tickerlake.llm.workspace import Workspace, joined_evenly

COMPONENTS = 16
#: Components with less than this share of the total variance are rounding errors of constant directions.
LEAST_SHARE = 1e-12


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _covariance(table: DataFrame, column: str, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Weighted covariance of a column of arrays; each task sends one matrix, and these are summed by cell."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                rows = np.column_stack((centred(_matrix(batch.column("values"))), np.ones(batch.num_rows)))
                total += (rows * batch.column("weight").to_numpy()[:, None]).T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "part"])

    parts = table.select(F.col(column).alias("values"), F.col("weight").cast("double").alias("weight")).mapInArrow(products, "cell long, part double")
    total = np.zeros((size + 1) ** 2)
    for row in parts.groupBy("cell").agg(F.sum("part").alias("part")).collect():
        total[row["cell"]] = row["part"]
    total = total.reshape(size + 1, size + 1)
    mean = total[-1, :-1] / total[-1, -1]
    return total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean)


def whiten(rows: DataFrame, vector: str, components: int = COMPONENTS, weigh_copies: bool = False) -> DataFrame:
    """Whiten the integer vectors in column ``vector``.

    Returns every input row that has a vector without nulls in ``row``, with
    n (the weights' sum), deviation (exact sum over dimensions of the squared
    difference between n times the entry and the sum of all; null if over the
    range of a long), whitened (array, by falling variance), explained (array:
    each component's share of the variance) and identity_error (largest entry
    of the whitened vectors' covariance minus the identity).  Distinct vectors
    weigh one each, or their number of rows with ``weigh_copies``.  Directions
    without variance have no component, so equal vectors alone give empty
    arrays.  Vectors of different lengths are an error.
    """
    space = Workspace(rows.sparkSession, "whitening")
    keys = ["key1", "key2"]
    rows = rows.select(F.struct(*rows.columns).alias("row"), F.col(vector).cast("array<long>").alias("x")).where(
        (F.size("x") > 0) & ~F.exists("x", lambda e: e.isNull()))
    rows = rows.select("row", "x", F.xxhash64("x").alias("key1"), F.xxhash64(F.lit(1), F.reverse("x")).alias("key2"))
    distinct = rows.groupBy(*keys).agg(F.first("x").alias("x"), F.count("*").alias("copies"))
    distinct = space.keep(distinct.withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long")))
    sizes = distinct.agg(F.min(F.size("x")), F.max(F.size("x")), F.sum("weight")).first()
    if sizes[0] != sizes[1]:
        raise ValueError(f"vectors have between {sizes[0]} and {sizes[1]} entries")
    size, n = sizes[0] or 0, sizes[2] or 1
    sums = np.zeros(size, dtype=np.int64)
    entries = distinct.select("weight", F.posexplode("x").alias("at", "entry"))
    for row in entries.groupBy("at").agg(F.sum(F.col("entry") * F.col("weight")).alias("total")).collect():
        sums[row["at"]] = row["total"]

    centred = lambda x: (x * n - sums) / n
    covariance = _covariance(distinct, "x", centred, size)
    values, vectors = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > LEAST_SHARE * np.trace(covariance)]
    turn, explained = vectors[:, order] / np.sqrt(values[order]), (values[order] / np.trace(covariance)).tolist()

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = _matrix(batch.column("x")) * n - sums
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 - 2.0**40
            white = (away / n) @ turn
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("key1", "key2", "copies", "weight")), pa.array((away**2).sum(axis=1), mask=~fits),
                 lists(white.ravel(), np.full(len(white), len(order)), pa.float64())],
                names=["key1", "key2", "copies", "weight", "deviation", "whitened"])

    white = space.keep(distinct.mapInArrow(turned, "key1 long, key2 long, copies long, weight long, deviation long, whitened array<double>"))
    error = np.abs(_covariance(white, "whitened", lambda x: x, len(order)) - np.eye(len(order))).max(initial=0.0) if order else 0.0
    out = joined_evenly(rows.drop("x"), white.drop("weight"), keys, F.col("row"))
    return out.select("row", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                      F.lit(explained).cast("array<double>").alias("explained"), F.lit(float(error)).alias("identity_error"))
