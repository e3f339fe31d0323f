"""Spelling variants: words that differ by one inserted, deleted or replaced character.

The words of a corpus become padded matrices of code points, and blocks of
words are compared tile by tile.  Two words are one edit apart exactly if their
common prefix and common suffix together reach the longer length minus one.
Then they share two thirds of a word: at the start, at the end, or a third at
each.  Only words that share such a part ever meet in a tile.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.workspace import Workspace

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 7, 2
#: A near word is the form of a word if it occurs this many times as often.
FORM_FACTOR = 10
#: Words on one side of a tile, and rows that one task compares at a time.
TILE_WORDS, BATCH_ROWS = 1024, 65_536
PAIRS_AT_ONCE = 1 << 21
#: Counts grow at least tenfold from a word to its form, so no chain is longer than 2**5.
CHAIN_DOUBLINGS = 5


def count_words(docs: DataFrame) -> DataFrame:
    """word and n: runs of letters with 7 code points or more that occur twice or more; only A to Z are lower-cased."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"([{LETTERS}]{{{LEAST_LENGTH},}}+)"))
    spelled = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    word = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word")
    return spelled.groupBy(word).agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def padded(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, aligned left and aligned right, with 0 in the empty places."""
    left = np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)
    left = left.astype(np.uint8) if left.max(initial=0) < 256 else left
    sizes = (left != 0).sum(axis=1)
    at = np.arange(width)[None, :] - (width - sizes)[:, None]
    return left, np.where(at >= 0, np.take_along_axis(left, np.maximum(at, 0), axis=1), 0)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every tile and pair of its words: how many code points agree from the first column on."""
    total = np.zeros((len(a), a.shape[1], b.shape[1]), dtype=np.uint8 if a.shape[2] < 128 else np.uint32)
    same = np.ones(total.shape, dtype=bool)
    for column in range(a.shape[2]):
        x, y = a[:, :, None, column], b[:, None, :, column]
        same &= (x == y) & (x != 0)
        if not same.any():
            break
        total += same
    return total


def shared_part(shorter):
    """Length of the longer part, about two thirds, that words one edit apart may share."""
    return 2 * shorter // 3


def near_pairs(words: list[str], shorter: int, part: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs one edit apart, within tiles, whose shorter word has ``shorter`` code points.

    ``a`` and ``b`` give the rows (from, to) of each tile's two blocks; a block
    may meet itself.  ``part`` tells what the words of a tile share: 0 the
    start, 1 the end, 2 a piece of both.  A pair that shares several is found
    in the first of these tiles only.
    """
    left, right = padded(words, shorter + 1)
    size = 1 << np.ceil(np.log2(np.maximum(a[:, 1] - a[:, 0], b[:, 1] - b[:, 0]))).astype(np.int64)
    found = [np.zeros((2, 0), dtype=np.int64)]
    for many in np.unique(size):
        alike = np.flatnonzero(size == many)
        for tiles in np.array_split(alike, -(-len(alike) * many * many // PAIRS_AT_ONCE)):
            at = [block[tiles, :1] + np.arange(many) for block in (a, b)]
            inside = [x < block[tiles, 1:] for x, block in zip(at, (a, b))]
            at = [np.where(i, x, 0) for x, i in zip(at, inside)]
            (left_a, left_b), (right_a, right_b) = ([side[x] * i[:, :, None] for x, i in zip(at, inside)] for side in (left, right))
            prefix, suffix = _common(left_a, left_b), _common(right_a[:, :, ::-1], right_b[:, :, ::-1])
            long_a, long_b = left_a[:, :, None, shorter] != 0, left_b[:, None, :, shorter] != 0
            near = (prefix + suffix >= shorter - 1 + (long_a | long_b)) & ~(long_a & long_b) & inside[0][:, :, None] & inside[1][:, None, :]
            kind, most = part[tiles][:, None, None], shared_part(shorter)
            near &= ((kind == 0) | (prefix < most)) & ((kind < 2) | (suffix < most))
            t, i, j = np.nonzero(near)
            i, j = at[0][t, i], at[1][t, j]
            found.append(np.stack((i, j))[:, i < j])
    return tuple(np.concatenate(found, axis=1))


def _compared(rows: pa.Table) -> pa.Table:
    """For each word of the tiles: number of near words, and the most frequent of them."""
    frame = rows.to_pandas().sort_values(["shorter", "tile", "side"], kind="stable")
    words, counts, sides, tile, part = (frame[c].to_numpy() for c in ("word", "n", "side", "tile", "part"))
    found = []
    for shorter, at in frame.reset_index().groupby("shorter").indices.items():
        low, high = at[0], at[-1] + 1
        first = np.flatnonzero(np.concatenate(([True], tile[low + 1:high] != tile[low:high - 1])))
        last = np.append(first[1:], high - low)
        cut = first + np.add.reduceat((sides[low:high] == 0).astype(np.int64), first)
        alone = sides[low + first] == 2
        a, b = np.stack((first, np.where(alone, last, cut)), axis=1), np.stack((np.where(alone, first, cut), last), axis=1)
        i, j = near_pairs(list(words[low:high]), int(shorter), part[low + first], a, b)
        found.append((low + i, low + j))
    a, b = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    a, b = np.concatenate((a, b)), np.concatenate((b, a))
    pairs = pd.DataFrame({"word": words[a], "near": words[b], "near_n": counts[b]}).sort_values(["near_n", "near"], ascending=[False, True])
    best = pairs.groupby("word", sort=False).agg(n_near=("near", "size"), near=("near", "first"), near_n=("near_n", "first")).reset_index()
    return pa.Table.from_arrays([pa.array(best["word"], pa.string()), pa.array(best["n_near"], pa.int64()), pa.array(best["near"], pa.string()),
                                 pa.array(best["near_n"], pa.int64())], names=["word", "n_near", "near", "near_n"])


def _tiles(space: Workspace, words: DataFrame) -> DataFrame:
    """The words by tile: each block of words that share a part, against itself and against the other blocks.

    ``side`` tells the two blocks of a tile apart (0 and 1; 2 is a block
    against itself).  However many words share a part, a tile holds about two
    blocks.
    """
    cases = [F.struct(F.lit(part).alias("part"), (F.length("word") - less).alias("shorter")) for part in range(3) for less in (0, 1)]
    parts = words.select("word", "n", F.explode(F.array(*cases)).alias("case")).select("word", "n", "case.*")
    most = F.expr("2 * shorter div 3").cast("int")
    shared = F.when(F.col("part") == 0, F.left("word", most)).when(F.col("part") == 1, F.right("word", most)).otherwise(
        F.concat(F.left("word", F.col("shorter") - most), F.right("word", F.col("shorter") - most)))
    parts = parts.withColumn("key", F.xxhash64("part", "shorter", shared))
    crowds = space.keep(parts.groupBy("key").agg(F.count("*").alias("crowd")).where("crowd > 1"))
    blocks = F.ceil(F.col("crowd") / TILE_WORDS).cast("int")
    rows = parts.join(crowds, "key").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int"))
    return rows.select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
                       side.alias("side"), "part", "shorter", "word", "n")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Link each word to the frequent spelling that it varies.

    ``words`` has distinct words and their counts n; rows with a null are left
    out.  Returns word, n, n_near (words one edit apart), form (the near word
    with the largest count, the first in code point order among equals, if it
    occurs ten times as often; else null), form_n, and root (where following
    the forms ends; the word itself if it has none).
    """
    space = Workspace(words.sparkSession, "spelling")
    words = space.keep(words.select("word", "n").dropna())
    tiles = space.keep(_tiles(space, words))
    batches = tiles.agg(F.ceil(F.count("*") / BATCH_ROWS).cast("long").alias("batches"))
    dealt = tiles.join(F.broadcast(batches)).withColumn("batch", F.pmod("tile", "batches"))
    near = dealt.groupBy("batch").applyInArrow(_compared, "word string, n_near long, near string, near_n long")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    out = words.join(near, "word", "left")
    is_form = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    out = space.keep(out.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
                                F.when(is_form, -F.col("best.less")).alias("form_n")))
    return out.join(_roots(space, out), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(space: Workspace, out: DataFrame) -> DataFrame:
    """word and root of every word with a form; each step doubles the links followed."""
    up = space.keep(out.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    for _ in range(CHAIN_DOUBLINGS):
        further = up.select(F.col("word").alias("root"), F.col("root").alias("next"))
        up = space.keep(up.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return up
