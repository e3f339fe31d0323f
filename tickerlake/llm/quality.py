"""Quality rules for documents: counts of each text, and lines that recur across the documents of a host."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.recurrence import SKETCH_SIZE, copy_groups, recurring, without_lines
from tickerlake.llm.words import SPACE, Texts, lists, mix, texts, windows
from tickerlake.llm.workspace import Workspace

LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: A document is depleted when recurring lines hold more of its words than this.
MOST_RECURRING_PERCENT = 60
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _again(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (row, hash) pairs: whether the pair occurs more than once, and whether it came before."""
    pairs = mix(hashes ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    _, first, where, times = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
    return times[where] > 1, first[where] != np.arange(len(pairs))


def _smallest(chunk: Texts, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest distinct hashes of each text, ascending, and how many it has."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.concatenate((np.ones(min(1, len(rows)), dtype=bool), (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])))
    hashes, rows = hashes[new], rows[new]
    counts = chunk.per_row(rows)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return hashes[place < SKETCH_SIZE], np.minimum(counts, SKETCH_SIZE)


def _measure(chunk: Texts) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """The five counts of each text; then row, hash, words and number of its lines with a word; then its sketch."""
    starts, ends, rows = chunk.words()
    size = np.concatenate(([0], np.cumsum((chunk.data & 0xC0 != 0x80) & ~SPACE[chunk.data])))
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[chunk.data])))
    per_text = lambda sums: sums[chunk.bounds[1:]] - sums[chunk.bounds[:-1]]

    found, first = windows(chunk.hashes(starts, ends), rows, 3)
    twice = first[_again(rows[first], found)[0]]
    repeated = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        repeated[twice + k] = True

    line_start, line_end, line_row = chunk.runs(chunk.data == 10)
    words = np.searchsorted(starts, line_end) - np.searchsorted(starts, line_start)
    line_start, line_end, line_row, words = (x[words > 0] for x in (line_start, line_end, line_row, words))
    earlier = _again(line_row, chunk.hashes(line_start, line_end))[1]
    first_word = np.searchsorted(starts, line_start)
    plain = chunk.hashes(starts[first_word], ends[first_word + words - 1] if len(words) else line_end, lower=True)
    breaks = np.concatenate(([0], np.cumsum(chunk.data == 10)))
    number = breaks[line_start] - breaks[chunk.bounds[line_row]]
    return [chunk.per_row(rows), per_text(size), per_text(symbols), chunk.per_row(line_row[earlier]),
            chunk.per_row(rows[repeated])], line_row, plain, words, number, _smallest(chunk, found.view(np.int64), rows[first])


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, per_row, hashes, words, at, sketches, sizes = [np.zeros((5, 0), dtype=np.int64)], [], [], [], [], [], []
        for chunk in texts(batch.column("text")):
            made, row, plain, n, number, (smallest, size) = _measure(chunk)
            sketches.append(smallest), sizes.append(size)
            counts.append(np.stack(made)), per_row.append(chunk.per_row(row)), hashes.append(plain), words.append(n), at.append(number)
        flat = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, dtype=kind)
        numbers = flat(per_row, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(c.astype(np.int64)) for c in np.concatenate(counts, axis=1)),
             lists(flat(hashes, np.uint64).view(np.int64), numbers, pa.int64()), lists(flat(words, np.int32), numbers, pa.int32()),
             lists(flat(at, np.int32), numbers, pa.int32()), lists(flat(sketches, np.int64), flat(sizes, np.int64), pa.int64())],
            names=["row", *COUNTS, "lines", "line_words", "line_numbers", "sketch"])


def judged(docs: DataFrame, host: str = "source") -> DataFrame:
    """Judge every document: the input row in ``row``, text, five counts, base_failed, kept, and recurring_words.

    Fails at once with fewer than 50 words or when over half its words stand in
    repeated three-word windows.  Lines that recur across independent documents
    of the host (see ``recurring``) are taken out of ``text``; a document that
    loses over 60 % of its words is depleted, and not kept.  The counts are
    those of the whole text.  A null text counts as empty; a null host is a host
    of its own; repeated rows are judged alike and each is returned.
    """
    space = Workspace(docs.sparkSession, "quality")
    place, text = F.coalesce(F.col(host).cast("string"), F.lit("")), F.col("text").cast("string")
    rows = docs.select(F.struct(*docs.columns).alias("row"), text.alias("text"), place.alias("host"), F.xxhash64("doc_id", place, text).alias("id"))
    made = rows.select(F.struct("id", "host").alias("row"), "text").mapInArrow(
        _measured, "row struct<id: long, host: string>, " + ", ".join(f"{c} long" for c in COUNTS)
        + ", lines array<long>, line_words array<int>, line_numbers array<int>, sketch array<long>")
    made = space.keep(made.select("row.*", *COUNTS, "lines", "line_words", "line_numbers", "sketch").dropDuplicates(["id"]))

    groups = copy_groups(space, made.where(F.size("sketch") > 0))
    held = made.select("id", "host", F.array_distinct("lines").alias("lines")).join(groups, "id", "left").select("host", F.coalesce("group", "id").alias("group"), F.explode("lines").alias("line"))
    common = space.keep(recurring(held, ["host", "line"]))
    lines = made.select("id", "host", F.explode(F.arrays_zip("lines", "line_words", "line_numbers")).alias("l")).select(
        "id", "host", F.col("l.lines").alias("line"), F.struct(F.col("l.line_numbers").alias("number"), F.col("l.line_words").alias("words")).alias("at"))
    lost = lines.join(common, ["host", "line"]).groupBy("id").agg(F.collect_set("at").alias("lost"))
    counts = space.keep(made.select("id", *COUNTS).join(lost, "id", "left"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    lost_words = F.coalesce(F.aggregate("lost.words", F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0))
    return rows.join(counts, "id").select(
        "row", without_lines("text", "lost.number").alias("text"), *COUNTS, failed.alias("base_failed"),
        (~failed & (100 * lost_words <= MOST_RECURRING_PERCENT * F.col("n_words"))).alias("kept"), lost_words.alias("recurring_words"))


def quality_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """What ``judged`` finds, by doc_id, with the text that is left."""
    return judged(docs, host).select(F.col("row.doc_id").cast("long").alias("doc_id"), *COUNTS, "base_failed", "kept", "recurring_words", "text")
