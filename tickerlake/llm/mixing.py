"""Mix the sources of a corpus to target weights.

A source below its target is read again (three times at most), one above it is
read in part.  Words are counted in blocks of a permuted source.  A splitting
tree deals the exact number of blocks of every source to the output shards by
multivariate hypergeometric draws, so each shard is a fair draw from the whole
mix; then each shard takes its own blocks of each source's permutation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.workspace import Workspace, in_order, with_running_amount

MOST_PASSES = 3
BLOCKS_PER_SHARD = 64
GAP_STEPS = 4


def targets(sizes: list[int], weights: list[float], most: int = MOST_PASSES) -> list[float]:
    """Share the total size by weight; what a source can't fill in ``most`` passes goes to the others by weight."""
    out, free, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s], float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > most * sizes[i]]
        for i in full or free:
            out[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        free = [i for i in free if i not in full]
    return out


def split_quotas(blocks: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Deal blocks[source] to shards, as equal in blocks as can be: a row for each shard."""
    if shards == 1:
        return blocks[None, :]
    half = shards // 2
    taken = random.multivariate_hypergeometric(blocks, int(blocks.sum()) * half // shards, method="marginals")
    return np.concatenate((split_quotas(taken, half, random), split_quotas(blocks - taken, shards - half, random)))


def mix_sources(docs: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """Plan the mix: one row per input row, with the columns of ``docs`` in ``row``.

    Adds size (words), source_size, target (of the source), and ``shards``: the
    output shard of each time that the document is taken, empty if never.
    Sources in code point order, null last, weigh 1, 2, 3, repeating.  A
    source's part pass stops where the next document would exceed the target;
    up to four documents that fit best then fill the gap.  Texts without words
    have size 0 and go with the first pass that covers them.  The list of
    sources, not of documents, is handled on the Spark driver.  Reruns give the same plan.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "mixing")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).cast("long")
    # Texts stay out of the ordering; a row is known by its draw, and by a number among rows with the same draw.
    draw = F.xxhash64(F.lit(seed), "doc_id", text, F.col("source").cast("string")).alias("draw")
    slim = space.keep(docs.select(F.col("source").cast("string").alias("source"), size.alias("size"), draw))
    order = [F.col("source").asc_nulls_last(), F.col("draw")]
    placed = with_running_amount(in_order(space, slim, order, F.col("size")), F.col("size"))
    placed = space.keep(placed.select("draw", "source", "size", "place", "before"))

    listed = placed.groupBy("source").agg(F.sum("size").alias("size"), F.min("before").alias("start")).collect()
    listed.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["size"] for r in listed]
    wanted = targets(sizes, [1 + i % 3 for i in range(len(listed))])
    passes = [int(min(MOST_PASSES, t // s)) if s else 1 for t, s in zip(wanted, sizes)]
    rest = [t - p * s for t, p, s in zip(wanted, passes, sizes)]
    plan = spark.createDataFrame(
        [(r["source"], r["size"], r["start"], t, p, x) for r, t, p, x in zip(listed, wanted, passes, rest)],
        "name string, source_size long, start long, target double, passes int, rest double")
    same = F.col("source").eqNullSafe(F.col("name"))
    placed = placed.join(F.broadcast(plan), same).withColumn("at", F.col("before") - F.col("start"))
    in_part = (F.col("at") + F.col("size") <= F.col("rest")) & (F.col("rest") > 0)
    extra = _gap_fillers(placed.where(~in_part & (F.col("rest") > 0) & (F.col("size") > 0)), placed.where(in_part))
    in_part = in_part | F.col("place").isin(extra) if extra else in_part
    copies = F.col("passes") + in_part.cast("int")

    total = max(1, sum(sizes))
    width = -(-total // (shards * BLOCKS_PER_SHARD))
    blocks = np.array([-(-(MOST_PASSES + 1) * s // width) if s else 1 for s in sizes], dtype=np.int64)
    used = np.array([min(int(b), int(t // width) + 1) for b, t in zip(blocks, wanted)], dtype=np.int64)
    random = np.random.default_rng(seed)
    dealt = []
    if len(used):
        quotas = split_quotas(used, shards, random)
        for i, r in enumerate(listed):
            dealt.append((r["source"], random.permutation(np.repeat(np.arange(shards), quotas[:, i])).tolist()))
    dealt = spark.createDataFrame(dealt, "dealt_to string, block_shards array<int>")
    offset = F.expr(f"transform(sequence(1, copies), k -> block_shards[int(least(size(block_shards) - 1, ((k - 1) * source_size + at) div {width}))])")
    out = placed.withColumn("copies", copies).join(F.broadcast(dealt), F.col("source").eqNullSafe(F.col("dealt_to")))
    shards_taken = F.when(F.col("copies") > 0, offset).otherwise(F.array().cast("array<int>")).alias("shards")
    repeat = F.row_number().over(Window.partitionBy("draw").orderBy("draw")).alias("repeat")
    plan = out.select("draw", repeat, "size", "source_size", "target", shards_taken)
    rows = docs.select(F.struct(*docs.columns).alias("row"), draw).select("row", "draw", repeat)
    return rows.join(plan, ["draw", "repeat"]).select("row", "size", "source_size", "target", "shards")


def _gap_fillers(left: DataFrame, taken: DataFrame) -> list[int]:
    """Places of a few documents per source that bring its part pass closest to the target."""
    filled = {r["name"]: r["n"] for r in taken.groupBy("name").agg(F.sum("size").alias("n")).collect()}
    gaps = {r["name"]: r["rest"] - filled.get(r["name"], 0) for r in left.select("name", "rest").distinct().collect()}
    chosen: list[int] = []
    for _ in range(GAP_STEPS if gaps else 0):
        gap = left.sparkSession.createDataFrame(list(gaps.items()), "of string, gap double")
        fits = left.where(~F.col("place").isin(chosen)) if chosen else left
        fits = fits.join(F.broadcast(gap), F.col("name").eqNullSafe(F.col("of"))).where("size <= gap")
        best = fits.groupBy("name").agg(F.max(F.struct("size", "place")).alias("best")).collect()
        for r in best:
            gaps[r["name"]] -= r["best"]["size"]
            chosen.append(r["best"]["place"])
        if not best:
            break
    return chosen


def mixed_rows(plan: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: each document as often as taken, with its shard and its shuffled position key there."""
    taken = plan.select("row", F.posexplode("shards").alias("pass", "shard"))
    return taken.select("row.*", "shard", F.xxhash64(F.lit(seed), "row.doc_id", "pass").alias("shuffle_key"))
