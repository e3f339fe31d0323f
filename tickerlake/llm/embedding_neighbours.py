"""Near-duplicate embeddings, found with an inverted multi-index.

The two halves of a unit vector are quantised by a codebook each; a pair of
codes is a cell of the product grid.  A vector visits the cells whose halves
together are nearest to it, up to a bound that was calibrated to find the
wanted share of neighbours at the very limit of similarity (nearer ones are
found more often).  All pairs found are then checked exactly.

A crowd of near copies would still need every pair checked.  So vectors of a
cell that lie within half the limit's angle of a common centre form a ball:
they are all linked to each other, and a visitor is usually linked to all of
them or to none, by its angle to the centre alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import acos, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tickerlake.llm.components import connected_components
from tickerlake.llm.words import lists
from tickerlake.llm.workspace import Workspace, joined_evenly

LEAST_COSINE = 0.93
#: Share of pairs at exactly the least cosine whose cell must be visited.
TARGET_RECALL = 0.97
#: The codebooks are fitted on so many distinct vectors at most; the index holds all of them.
SAMPLE_ROWS = 20_000
VECTORS_PER_CELL, MOST_CODES = 64, 256
#: Buckets of a cell with so many vectors are tried as balls; a cell has 2**BUCKET_BITS buckets.
BALL_VECTORS, BUCKET_BITS = 64, 8
#: A task compares up to so many visitors with so many residents of a cell at a time.
MOST_VISITORS, MOST_RESIDENTS = 16_384, 2_048
#: Ranks of balls come after those of single vectors.
_BALLS = 1 << 62
_ROUNDING = 1e-6
PLACES = {"home": IntegerType(), "bucket": IntegerType(), "visits": ArrayType(IntegerType())}


def _codebook(points: np.ndarray, codes: int, random: np.random.Generator) -> np.ndarray:
    """Centres of ``codes`` clusters of the points."""
    centres = points[random.permutation(len(points))[:codes]]
    for _ in range(10):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


@dataclass(frozen=True)
class ProductGrid:
    """Two codebooks, and the bound up to which cells are visited."""

    first: np.ndarray
    second: np.ndarray
    bound: float = 0.0

    def crossings(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half: the nearest code, and how far (squared) the half lies from every other code's region."""
        out, cut = [], self.first.shape[1]
        for half, codes in ((vectors[:, :cut], self.first), (vectors[:, cut:], self.second)):
            away = (codes**2).sum(axis=1) - 2 * half @ codes.T
            own = away.argmin(axis=1)
            apart = np.sqrt(((codes[:, None] - codes[None]) ** 2).sum(axis=2))[own]
            step = (away - away[np.arange(len(half)), own][:, None]) / np.where(apart > 0, 2 * apart, 1)
            out.append((own, step**2))
        return out

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Home cell of each vector, and (row, cell) of every visit to a cell after it.

        Both halves' codes are walked in order of distance; for each code of
        the first half, those of the second follow as long as the sum stays
        within the bound.  Of two cells, only the lower one's vectors visit the
        other, so no pair of vectors meets twice.
        """
        (a, far_a), (b, far_b) = self.crossings(vectors)
        home = a * len(self.second) + b
        order_a, order_b = far_a.argsort(axis=1), far_b.argsort(axis=1)
        far_a, far_b = np.take_along_axis(far_a, order_a, axis=1), np.take_along_axis(far_b, order_b, axis=1)
        rows, cells = [], []
        for rank in range(far_a.shape[1]):
            left = self.bound - far_a[:, rank]
            if not (left >= 0).any():
                break
            row, other = np.nonzero(far_b[:, :max(1, int((far_b <= left.max()).sum(axis=1).max()))] <= left[:, None])
            cell = order_a[row, rank] * len(self.second) + order_b[row, other]
            rows.append(row[cell > home[row]]), cells.append(cell[cell > home[row]])
        return home, np.concatenate(rows or [home[:0]]), np.concatenate(cells or [home[:0]])


def fitted_grid(sample: np.ndarray, codes: int, least_cosine: float, recall: float, seed: int = 3) -> ProductGrid:
    """Codebooks of a sample of unit vectors, and the bound for the wanted recall.

    The bound is measured on made-up neighbours of the sample at exactly the
    least cosine, in random directions.
    """
    random, half = np.random.default_rng(seed), sample.shape[1] // 2
    codes = min(codes, len(sample))
    grid = ProductGrid(_codebook(sample[:, :half], codes, random), _codebook(sample[:, half:], codes, random))
    aside = random.standard_normal(sample.shape)
    aside -= (aside * sample).sum(axis=1)[:, None] * sample
    norm = np.linalg.norm(aside, axis=1)[:, None]
    neighbours = least_cosine * sample + sqrt(1 - least_cosine**2) * aside / np.where(norm > 0, norm, 1)
    rows = np.arange(len(sample))
    cost = sum(far[rows, own] for (_, far), (own, _) in zip(grid.crossings(sample), grid.crossings(neighbours)))
    return ProductGrid(grid.first, grid.second, float(np.quantile(cost, recall)))


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, initial=0)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _placed(grid: ProductGrid, seed: int = 5) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each vector's home cell, its bucket there, and the other cells that it visits."""
    planes = np.random.default_rng(seed).standard_normal((grid.first.shape[1] + grid.second.shape[1], BUCKET_BITS))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 2048) for at in range(0, batch.num_rows, 2048)):
                vectors = _unit(part.column("vector"))
                home, rows, cells = grid.visits(vectors)
                order = np.argsort(rows, kind="stable")
                centre = np.concatenate((grid.first[home // len(grid.second)], grid.second[home % len(grid.second)]), axis=1)
                bucket = ((vectors - centre) @ planes > 0) @ (1 << np.arange(BUCKET_BITS))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(home, pa.int32()), pa.array(bucket, pa.int32()),
                     lists(cells[order], np.bincount(rows, minlength=len(home)), pa.int32())], names=[*part.schema.names, *PLACES])
    return place


def _joined(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few (row, column) pairs that connect all that a matrix of links connects: each row and column with the first row of its component."""
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    part, none = linked[np.ix_(rows, columns)], np.int32(len(rows))
    lowest = np.arange(len(rows), dtype=np.int32)
    while True:
        reached = np.where(part, lowest[:, None], none).min(axis=0, initial=none)
        lower = np.minimum(lowest, np.where(part, reached[None, :], none).min(axis=1, initial=none))
        if (lower == lowest).all():
            break
        lowest = lower
    # A component's first row meets one of its columns directly; that column stands for it.
    first_column = part.argmax(axis=1)
    return (np.concatenate((rows, rows[reached])), np.concatenate((columns[first_column[lowest]], columns)))


def _met(least_cosine: float) -> Callable[[pa.Table], pa.Table]:
    """Compares all visitors of a tile with its residents.

    Gives rows of three kinds: "links" (number of links n that a vector, or
    every member of a ball, gains), "joined" (two nodes of one component) and
    "unsure" (vector a must be compared with each member of ball b).
    """
    limit = acos(least_cosine)

    def meet(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        visiting = tile["radius"].is_null().to_numpy() if tile.num_rows else np.zeros(0, dtype=bool)
        guests, hosts = tile.filter(pa.array(visiting)), tile.filter(pa.array(~visiting))
        out: dict[str, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {"links": [], "joined": [], "unsure": []}
        if guests.num_rows and hosts.num_rows:
            number = lambda table, name: table[name].to_numpy()
            here, radius, weight = _unit(hosts["vector"].combine_chunks()), number(hosts, "radius"), number(hosts, "copies")
            balls, gained = np.flatnonzero(radius > 0), np.zeros(hosts.num_rows)
            for part in (guests.slice(at, 2048) for at in range(0, guests.num_rows, 2048)):
                cosine = _unit(part["vector"].combine_chunks()) @ here.T
                allowed = number(part, "turn")[:, None] < number(hosts, "rank")[None, :]
                linked = allowed & (cosine >= least_cosine)
                if len(balls):
                    angle = np.arccos(np.clip(cosine[:, balls], -1, 1))
                    linked[:, balls] = allowed[:, balls] & (angle + radius[balls] <= limit - _ROUNDING)
                    a, b = np.nonzero(allowed[:, balls] & ~linked[:, balls] & (angle - radius[balls] <= limit + _ROUNDING))
                    out["unsure"].append((number(part, "id")[a], number(hosts, "rank")[balls[b]], a * 0))
                if linked.any():
                    out["links"].append((number(part, "id"), number(part, "id") * 0, linked @ weight.astype(np.float64)))
                    gained += number(part, "copies").astype(np.float64) @ linked
                    a, b = _joined(linked)
                    out["joined"].append((number(part, "rank")[a], number(hosts, "rank")[b], a * 0))
            out["links"].append((number(hosts, "rank"), number(hosts, "rank") * 0, gained))
        kinds = [(kind, *(np.concatenate(x).astype(np.int64) for x in zip(*parts))) for kind, parts in out.items() if parts]
        made = [pa.table({"kind": pa.array([kind] * len(a), pa.string()), "a": a, "b": b, "n": n}) for kind, a, b, n in kinds]
        made = pa.concat_tables(made) if made else pa.table({"kind": pa.array([], pa.string()), **{c: pa.array([], pa.int64()) for c in "abn"}})
        return made.filter(pa.array((made["n"].to_numpy() > 0) | (made["kind"].to_numpy(zero_copy_only=False) != "links")))
    return meet


def _meetings(space: Workspace, guests: DataFrame, hosts: DataFrame, least_cosine: float) -> DataFrame:
    """Guests compared with the hosts of the same label and cell; crowded cells are dealt over several tiles."""
    cell = ["label", "cell"]
    rows = space.keep(guests.withColumn("radius", F.lit(None).cast("double")).unionByName(hosts.withColumn("turn", F.lit(None).cast("long"))))
    hosting = F.col("radius").isNotNull()
    parts = rows.groupBy(*cell).agg(F.count_if(hosting).alias("hosts"), F.count_if(~hosting).alias("guests")).where("hosts > 0 AND guests > 0").select(
        *cell, F.ceil(F.col("hosts") / MOST_RESIDENTS).cast("int").alias("hosts"), F.ceil(F.col("guests") / MOST_VISITORS).cast("int").alias("guests"))
    every = lambda many: F.sequence(F.lit(0), F.col(many) - 1)
    own = lambda many: F.array(F.pmod(F.xxhash64("rank", "id"), many).cast("int"))
    tiles = rows.join(space.keep(parts), cell).withColumn("host_part", F.explode(F.when(hosting, own("hosts")).otherwise(every("hosts"))))
    tiles = tiles.withColumn("guest_part", F.explode(F.when(hosting, every("guests")).otherwise(own("guests"))))
    tile = [*cell, "host_part", "guest_part"]
    # Dealt anew: Spark would otherwise leave all tiles of a crowded cell in the task that joined the cell.
    return space.keep(tiles.repartition(*tile).groupBy(*tile).applyInArrow(_met(least_cosine), "kind string, a long, b long, n long"))


def _balls(space: Workspace, placed: DataFrame, size: int, least_cosine: float) -> tuple[DataFrame, DataFrame]:
    """Crowded buckets whose vectors lie close around their mean: (id, rank) of the members, and the balls themselves."""
    bucket = ["label", "home", "bucket"]
    crowds = space.keep(placed.groupBy(*bucket).agg(F.count("*").alias("vectors")).where(F.col("vectors") >= BALL_VECTORS).select(*bucket))
    product = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)
    inside = placed.join(crowds, bucket).withColumn("norm", F.sqrt(product("vector", "vector")))
    centres = inside.groupBy(*bucket).agg(F.array(*(F.avg(F.col("vector")[i] / F.col("norm")) for i in range(size))).alias("centre"))
    centres = space.keep(centres.withColumn("rank", F.monotonically_increasing_id() + _BALLS))
    cosine = product("vector", "centre") / (F.col("norm") * F.sqrt(product("centre", "centre")))
    near = inside.join(centres, bucket).withColumn("angle", F.acos(F.least(cosine, F.lit(1.0)))).where(F.col("angle") <= acos(least_cosine) / 2 - _ROUNDING)
    members = space.keep(near.select("id", "rank", "angle", "copies"))
    sizes = members.groupBy("rank").agg((F.max("angle") + _ROUNDING).alias("radius"), F.sum("copies").alias("copies"))
    return members.select("id", "rank"), space.keep(centres.join(sizes, "rank"))


def near_duplicate_embeddings(rows: DataFrame, vector: str = "embedding", label: str = "label", least_cosine: float = LEAST_COSINE,
                              recall: float = TARGET_RECALL) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least_cosine`` or more.

    ``rows`` needs vec_id, the vector and the label.  Returns one row per input
    row: vec_id, n_links (rows linked with it directly), component_id (smallest
    vec_id reachable) and kept (vec_id = component_id).  No link is below the
    limit; pairs right at the limit are found with probability ``recall``.  A
    row links with nothing if its label or vector is null, or if the vector is
    zero, empty or holds a null or a number that isn't finite.  Equal vectors
    are one node.  A row without vec_id takes part and gets the component of
    its group (null if no member has an id); it is kept only when alone.
    Vectors of different lengths never link.
    """
    lengths = [r[0] for r in rows.select(F.size(vector)).distinct().collect()]
    space = Workspace(rows.sparkSession, "embedding-neighbours")
    keys = ["key1", "key2"]
    kind = "double" if "double" in dict(rows.dtypes)[vector] else "float"
    slim = rows.select("vec_id", F.col(label).alias("label"), F.col(vector).cast(f"array<{kind}>").alias("vector"))
    sound = F.col("label").isNotNull() & F.exists("vector", lambda c: c != 0) & F.forall(
        "vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    slim = slim.withColumn("key1", F.when(sound, F.xxhash64("label", "vector"))).withColumn("key2", F.xxhash64(F.lit(1), F.reverse("vector"), "label"))
    entries = slim.where("key1 IS NOT NULL").groupBy(*keys).agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    entries = space.keep(entries.withColumn("id", F.monotonically_increasing_id()))
    groups = None
    for size in sorted(n for n in lengths if n and n > 0):
        found = _grouped(space, entries.where(F.size("vector") == size), size, least_cosine, recall)
        groups = found if groups is None else groups.unionByName(found)
    alone = slim.where("key1 IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if groups is not None:
        linked = joined_evenly(slim.where("key1 IS NOT NULL").select("vec_id", *keys), space.keep(groups), keys, F.col("vec_id"))
        alone = alone.unionByName(linked.select("vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id")))
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull())
    return alone.withColumn("kept", kept)


def _grouped(space: Workspace, entries: DataFrame, size: int, least_cosine: float, recall: float) -> DataFrame:
    """key1, key2, copies, n_links and component_id of distinct vectors of one length."""
    sample = entries.orderBy("key1", "key2").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return entries.select("key1", "key2", "copies", F.lit(0).cast("long").alias("n_links"), F.col("first_id").alias("component_id"))
    codes = min(MOST_CODES, max(2, round(sqrt(entries.count() / VECTORS_PER_CELL))))
    grid = fitted_grid(_unit(sample), codes, least_cosine, recall)
    known = entries.select("id", "label", "copies", "vector")
    columns = StructType([*known.schema.fields, *(StructField(name, kind) for name, kind in PLACES.items())])
    placed = space.keep(known.mapInArrow(_placed(grid), columns))

    members, balls = _balls(space, placed, size, least_cosine)
    ranked = space.keep(placed.drop("bucket").join(members, "id", "left").withColumn("rank", F.coalesce("rank", "id")))
    own = ["id", "rank", "copies", "label", "vector"]
    single = F.col("rank") < _BALLS
    cells = F.explode(F.concat(F.array("home"), F.col("visits")))
    guests = ranked.select(*own, "home", cells.alias("cell")).withColumn("turn", F.when(F.col("cell") == F.col("home"), F.col("rank")).otherwise(-1)).drop("home")
    hosts = ranked.where(single).select(*own, F.col("home").alias("cell"), F.lit(0.0).alias("radius"))
    centred = balls.select(F.col("rank").alias("id"), "rank", "copies", "label", F.col("centre").alias("vector"), F.col("home").alias("cell"), "radius")
    first = _meetings(space, guests, hosts.unionByName(centred.withColumn("vector", F.col("vector").cast(ranked.schema["vector"].dataType))), least_cosine)

    unsure = first.where("kind = 'unsure'").select(F.col("a").alias("id"), F.col("b").alias("cell"))
    guests = ranked.join(unsure, "id").select(*own, "cell", F.lit(-1).cast("long").alias("turn"))
    hosts = ranked.where(~single).join(unsure.select(F.col("cell").alias("rank")).distinct(), "rank").select(
        *own, F.col("rank").alias("cell"), F.lit(0.0).alias("radius"))
    second = _meetings(space, guests, hosts.withColumn("rank", F.col("id")), least_cosine)

    found = first.unionByName(second)
    gains = space.keep(found.where("kind = 'links'").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("gain")))
    crowd = balls.join(gains.withColumnRenamed("id", "rank"), "rank", "left").select(
        "rank", (F.col("copies") + F.coalesce("gain", F.lit(0))).alias("crowd"))
    links = F.coalesce("gain", F.lit(0)) + F.coalesce(F.col("crowd") - F.col("copies"), F.lit(0)) + F.col("copies") - 1
    counted = ranked.select("id", "rank", "copies").join(gains, "id", "left").join(crowd, "rank", "left").select("id", links.alias("n_links"))
    roots = connected_components(space, found.where("kind = 'joined'").select("a", "b").union(members.select("id", "rank").toDF("a", "b")))
    rooted = entries.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").join(counted, "id").select("key1", "key2", "copies", "n_links", "component_id")
