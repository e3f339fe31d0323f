"""Near-duplicate documents: fast similarity sketches, banding, and an exact check of every link.

A document's set is its distinct five-word shingles (A-Z lower-cased).  A
sketch has 128 coordinates.  Rounds of hashing place every element into a
random coordinate with a value that grows with the round; once each has a
value, the smallest stays (Dahlgaard, Knudsen and Thorup, 2017).  Extra rounds
aim at one coordinate each, so none stays empty.  Four coordinates make a
band; documents that share one of 32 bands are candidates.  A pair at
similarity 0.75 shares none with a probability of about 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.words import Texts, lists, mix, texts, windows
from tickerlake.llm.workspace import Workspace

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
COORDINATES, BANDS = 128, 32
#: Two sketches whose low bits differ in more coordinates are under the limit but for odds of one in ten million.
MOST_BITS_APART = 36
STAR_PASSES = 2
#: Sets are split by hash into so many classes (a power of two) to bound what two of them can share.
CLASSES = 32

_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def sketch(elements: np.ndarray) -> np.ndarray:
    """The similarity sketch of a non-empty set of 64-bit hashes."""
    out = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    at, many = 0, max(1, 1024 // len(elements))
    while at < 2 * COORDINATES:
        rounds = np.arange(at, min(at + many, 2 * COORDINATES))
        hashed = mix(elements[None, :] ^ _SEEDS[rounds, None])
        aimed = np.where(rounds[:, None] < COORDINATES, hashed % np.uint64(COORDINATES), np.uint64(0)).astype(np.int64)
        aimed += np.where(rounds < COORDINATES, 0, rounds - COORDINATES)[:, None]
        values = (rounds.astype(np.uint64) << np.uint64(56))[:, None] | (hashed >> np.uint64(8))
        np.minimum.at(out, aimed.ravel(), values.ravel())
        at += many
        if out.max() >> np.uint64(56) < 2 * COORDINATES and out.max() != np.iinfo(np.uint64).max:
            break
    return out


def shingle_sets(chunk: Texts) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles; a text with fewer words than a shingle has one of all its words."""
    starts, ends, rows = chunk.words()
    hashes = chunk.hashes(starts, ends, lower=True)
    found, first = windows(hashes, rows, SHINGLE_WORDS)
    words, shingles = chunk.per_row(rows), chunk.per_row(rows[first])
    word_at, at = np.concatenate(([0], np.cumsum(words))), np.concatenate(([0], np.cumsum(shingles)))
    for row in range(chunk.rows):
        if 0 < words[row] < SHINGLE_WORDS:
            whole = np.uint64(words[row])
            for h in hashes[word_at[row] : word_at[row + 1]]:
                whole = mix(np.array([whole]) ^ h)[0]
            yield np.array([whole], dtype=np.uint64)
        else:
            yield np.unique(found[at[row] : at[row + 1]])


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values, dtype=np.uint64).view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band_seeds = mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(77))
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for batch in batches:
        sizes, keys, bands, bits = [], [], [], []
        for chunk in texts(batch.column("text")):
            for elements in shingle_sets(chunk):
                sizes.append(len(elements))
                if not len(elements):
                    keys.append((0, 0)), bits.append((0, 0))
                    continue
                keys.append(_keys(elements))
                made = sketch(elements)
                band = band_seeds.copy()
                for column in made.reshape(BANDS, -1).T:
                    band = mix(band ^ column)
                bands.append(band)
                low = (made & np.uint64(1)).reshape(2, 64)
                bits.append((low * weights).sum(axis=1, dtype=np.uint64))
        sizes = np.array(sizes, dtype=np.int64)
        keys, bits = _signed(np.array(keys, dtype=np.uint64).reshape(-1, 2)), _signed(np.array(bits, dtype=np.uint64).reshape(-1, 2))
        flat = _signed(np.concatenate(bands)) if bands else np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sizes), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
             lists(flat, np.where(sizes > 0, BANDS, 0), pa.int64()), pa.array(bits[:, 0]), pa.array(bits[:, 1])],
            names=["doc_id", "n_shingles", "key1", "key2", "bands", "bits1", "bits2"])


def _keys(elements: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """128 bits that are equal for equal sets."""
    return np.add.reduce(mix(elements)), np.add.reduce(mix(elements ^ np.uint64(0xABCDEF)))


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements of each node; a row whose text isn't the node's (its doc_id repeats) is left out."""
    for batch in batches:
        wanted = np.stack([batch.column(c).to_numpy() for c in ("key1", "key2")], axis=1)
        found = [s for chunk in texts(batch.column("text")) for s in shingle_sets(chunk)]
        right = [i for i, s in enumerate(found) if (_signed(np.array(_keys(s))) == wanted[i]).all()]
        found = [found[i] for i in right]
        values = _signed(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node").take(pa.array(right, type=pa.int64())),
             lists(values, np.array([len(s) for s in found], dtype=np.int64), pa.int64())],
            names=["node", "elements"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    left, right = (sets.select(F.col("node").alias(side), F.col("elements").alias(f"set_{side}")) for side in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= SIMILAR_PERCENT * (F.size("set_a") + F.size("set_b") - both)).select("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents linked by similar shingle sets.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row
    per input row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (doc_id = component_id).  A null or empty
    text, or one without words, has no shingles and no links.  Rows with equal
    sets are one node from the start, so thousands of copies cost one
    comparison.  A row without doc_id takes part and gets the component of its
    group (null if no member has an id); it is kept only when alone.
    """
    space = Workspace(docs.sparkSession, "near-duplicates")
    slim = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    made = space.keep(slim.mapInArrow(
        _sketched, "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>, bits1 long, bits2 long"))
    keys = ["key1", "key2"]
    nodes = space.keep(
        made.where("n_shingles > 0").groupBy(*keys).agg(
            F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "bits1", "bits2")))
        .withColumn("node", F.monotonically_increasing_id()))

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = banded.join(shared, "band")
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    members = space.keep(members.join(company, "node").join(nodes.select("node", "n_shingles", "bits1", "bits2"), "node")
                         .select("band", "node", "n_shingles", "bits1", "bits2", "company"))

    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi")
    carriers = slim.join(wanted, slim["doc_id"].eqNullSafe(wanted["first_id"])).select("node", *keys, "text")
    sets = space.keep(carriers.mapInArrow(_whole_sets, "node long, elements array<long>"))

    stars = _linked(space, members, sets)
    rooted = nodes.select("node", "first_id", *keys).join(stars, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = space.keep(rooted.join(smallest, "root").select(*keys, "component_id"))
    out = made.select("doc_id", "n_shingles", *keys).join(groups, keys, "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def _similar_enough(a: str, b: str) -> F.Column:
    """What sizes and sketch bits allow; a pair that fails can't be a link."""
    apart = F.bit_count(F.col(f"{a}.bits1").bitwiseXOR(F.col(f"{b}.bits1"))) + F.bit_count(
        F.col(f"{a}.bits2").bitwiseXOR(F.col(f"{b}.bits2")))
    small, large = (f(f"{a}.n_shingles", f"{b}.n_shingles") for f in (F.least, F.greatest))
    return (apart <= MOST_BITS_APART) & (100 * small >= SIMILAR_PERCENT * large)


def _linked(space: Workspace, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Components over all confirmed links between nodes that share a band.

    First nodes are compared with one centre of each band only, the one with
    most company in its bands, which joins nearly all of a large group of near
    copies without pairing its members.  Then every pair of a band whose nodes
    still lie in different components is checked, unless the elements that
    they can share are too few, so no link is lost; the members of a band's
    largest component aren't paired with each other.
    """
    links, stars = None, None
    for step in range(STAR_PASSES + 1):
        if stars is None:
            rooted = members.withColumn("root", F.col("node"))
        else:
            rooted = members.join(stars, "node", "left").withColumn("root", F.coalesce("root", "node"))
            split = rooted.groupBy("band").agg((F.min("root") < F.max("root")).alias("split")).where("split")
            rooted = space.keep(rooted.join(split.select("band"), "band"))
        found = _centre_pairs(rooted, step) if step < STAR_PASSES else _crossing_pairs(_with_class_counts(space, rooted, sets))
        found = space.keep(_confirmed(found, sets))
        links = found if links is None else links.union(found)
        stars = connected_components(space, links)
    return stars


def _centre_pairs(rooted: DataFrame, step: int) -> DataFrame:
    """Each node with the centres of its bands that are in other components; in the first step only the one it shares most bands with."""
    columns = [c for c in rooted.columns if c != "band"]
    centres = rooted.groupBy("band").agg(F.max(F.struct(F.col("company").alias("rank"), *columns)).alias("centre")).select("band", "centre.*").alias("b")
    pairs = rooted.alias("a").join(centres, "band").where(F.expr("a.root <> b.root") & _similar_enough("a", "b"))
    pairs = pairs.groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b")).count()
    return pairs.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")) if step == 0 else pairs.select("a", "b")


def _shared_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node, how many elements it has in each class that another node has too."""
    for batch in batches:
        rows, counts = batch.num_rows, np.zeros(batch.num_rows * CLASSES, dtype=np.int64)
        for column, sign in ((batch.column("elements"), 1), (batch.column("alone"), -1)):
            sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
            classes = column.flatten().to_numpy(zero_copy_only=False) & (CLASSES - 1)
            counts += sign * np.bincount(np.repeat(np.arange(rows) * CLASSES, sizes) + classes, minlength=len(counts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), lists(counts, np.full(rows, CLASSES), pa.int32())], names=["node", "classes"])


def _with_class_counts(space: Workspace, rooted: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``classes``, the numbers of elements that a node may share with others, by class.

    An element that no other of these nodes has can't be in an intersection.
    Nodes with too many of those have no link among these nodes and are left out.
    """
    sets = sets.join(rooted.select("node").distinct(), "node", "left_semi")
    owners = sets.select("node", F.explode("elements").alias("element")).groupBy("element").agg(
        F.count("*").alias("n"), F.min("node").alias("node"))
    alone = owners.where("n = 1").groupBy("node").agg(F.collect_list("element").alias("alone"))
    counts = space.keep(sets.join(alone, "node", "left").select("node", "elements", "alone").mapInArrow(
        _shared_by_class, "node long, classes array<int>"))
    shared = F.aggregate("classes", F.lit(0), lambda total, n: total + n)
    return rooted.join(counts, "node").where(100 * shared >= SIMILAR_PERCENT * F.col("n_shingles"))


def _may_overlap(a: str, b: str) -> F.Column:
    """Whether the sets could be similar enough if they shared all that their classes allow."""
    most = sum((F.least(F.col(f"{a}.classes")[k], F.col(f"{b}.classes")[k]) for k in range(CLASSES)), F.lit(0))
    return (100 + SIMILAR_PERCENT) * most >= SIMILAR_PERCENT * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


def _crossing_pairs(rooted: DataFrame) -> DataFrame:
    """Every candidate pair whose nodes lie in different components."""
    sizes = rooted.groupBy("band", "root").count().groupBy("band").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    all_rows = rooted.join(sizes, "band")
    pairs = all_rows.where("root <> main").alias("a").join(all_rows.alias("b"), "band").where(
        F.expr("a.root <> b.root AND (b.root = b.main OR a.node < b.node)") & _similar_enough("a", "b") & _may_overlap("a", "b"))
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
