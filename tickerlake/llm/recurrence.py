"""Which lines recur across independent documents.

Copies of a document are no evidence that its lines are boilerplate, so exact
and near copies count as one document here.  They are recognised from small
sketches: no text is moved, and a wrong guess only shifts a line's count by one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.fingerprints import likeness
from tickerlake.llm.workspace import Workspace

#: A line recurs when so many independent documents hold it, however large the corpus is.
LEAST_DOCUMENTS = 4
#: A sketch holds the smallest hashes of a text's pieces; the very smallest are keys to find copies by.
SKETCH_SIZE, KEYS, LEAST_KEYS, LEAST_LIKENESS = 64, 8, 3, 0.7
#: A piece ends with a word that ends in one of these letters: two or three words on average, wherever they stand.
PIECE_END = r"\x20(?<=[a-m]\x20)"


def sketch(text: str) -> Column:
    """The smallest distinct hashes of a text's pieces, ascending; null for a null text."""
    pieces = F.array_distinct(F.transform(F.split(text, PIECE_END), lambda piece: F.xxhash64(piece)))
    return F.slice(F.sort_array(pieces), 1, SKETCH_SIZE)


def copy_groups(space: Workspace, sketches: DataFrame) -> DataFrame:
    """``id`` and ``group`` of every text: likely copies of a document share one group.

    ``sketches`` has id and sketch, once per id.  Texts with equal sketches are
    one node.  Each key of a node proposes one partner, the smallest node with
    that key; those proposed by several keys are compared.  A crowd of copies
    so costs one comparison each.
    """
    known = sketches.select("id", "sketch", F.xxhash64("sketch").alias("node"))
    nodes = known.select("node", "sketch").dropDuplicates(["node"])
    keyed = nodes.select("node", F.explode(F.slice("sketch", 1, KEYS)).alias("key"))
    centres = keyed.groupBy("key").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = keyed.join(centres, "key").where("node <> centre").groupBy("node", "centre").count()
    pairs = space.keep(pairs.where(F.col("count") >= LEAST_KEYS).select("node", "centre"))
    there = nodes.select(F.col("node").alias("centre"), F.col("sketch").alias("other"))
    links = pairs.join(nodes, "node").join(there, "centre").where(likeness("sketch", "other", SKETCH_SIZE) >= LEAST_LIKENESS)
    roots = connected_components(space, links.select(F.col("node").alias("a"), F.col("centre").alias("b")))
    return known.select("id", "node").join(roots, "node", "left").select("id", F.coalesce("root", "node").alias("group"))


def recurring(lines: DataFrame, key: list[str]) -> DataFrame:
    """Keys of lines found in several groups of copies.

    ``lines`` has a row per line with the ``group`` of its document.  Both steps
    combine before the shuffle, so a very common line costs one row per task and
    group.
    """
    counts = lines.select(*key, "group").distinct().groupBy(*key).agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= LEAST_DOCUMENTS).select(*key)


def without_lines(text: str, numbers: str) -> Column:
    """The text without the lines of the given numbers, from 0; unchanged where there are none."""
    left = F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains(numbers, at))
    return F.when(F.col(numbers).isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
