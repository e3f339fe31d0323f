"""Document fingerprints from closed syncmers over words.

A window of four words is an anchor if its smallest inner word hash lies at
either edge.  That depends on the window alone, so an edit elsewhere moves no
anchor.  All anchors with their positions tell where two texts match.  The
fingerprint is a digest of them, the smallest 64 hashes in order; texts are
compared by the share of the smallest anchors of both that they have in
common, an estimate of the overlap of all their anchors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS, FINGERPRINT_SIZE = 4, 64


def _word_hashes(text: str) -> Column:
    """Hashes of a text's words between two marks for each edge, so that any text has windows."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    start, end = (F.array(*(F.lit(x).cast("long") for x in marks)) for marks in ((1, 2), (3, 4)))
    return F.concat(start, F.transform(words, lambda w: F.xxhash64(w)), end)


def _anchors(hashes: Column) -> Column:
    """All anchors of a list of word hashes, in order: hash, and number of the window's first word (-2 or -1 in the marks before the text)."""
    def anchor(first: Column, at: Column) -> Column:
        inner, last = [F.get(hashes, at + k) for k in range(1, WINDOW_WORDS - 1)], F.get(hashes, at + WINDOW_WORDS - 1)
        return F.when(last.isNotNull() & (F.least(first, last) <= F.least(*inner)), F.struct(F.xxhash64(first, *inner, last).alias("anchor"), (at - 2).alias("word")))

    return F.array_compact(F.transform(hashes, anchor))


def digest(anchors: Column) -> Column:
    """The fingerprint of a text's anchors: their smallest distinct hashes, ascending."""
    return F.slice(F.array_sort(F.array_distinct(anchors.getField("anchor"))), 1, FINGERPRINT_SIZE)


def with_anchors(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add all anchors of a text column as an array of (anchor, word); null is an empty text."""
    # The hashes are a lambda's argument, so that they are worked out once for a text and not once for each window.
    return rows.withColumn(name, F.transform(F.array(_word_hashes(F.coalesce(F.col(text), F.lit("")))), _anchors)[0])


def anchor_rows(docs: DataFrame) -> DataFrame:
    """doc_id, anchor and word: a row for every anchor of every text, to be joined on ``anchor`` for places where texts match."""
    made = with_anchors(docs.select("doc_id", F.col("text").cast("string").alias("text")), "text", "anchors")
    return made.select("doc_id", F.inline("anchors"))


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column as ascending longs; null is an empty text."""
    return with_anchors(rows, text, "_anchors").withColumn(name, digest(F.col("_anchors"))).drop("_anchors")


def likeness(a: str, b: str, size: int = FINGERPRINT_SIZE) -> Column:
    """Overlap, from 0 to 1, of the sets whose smallest ``size`` hashes are given; 1 if both are empty."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    both = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, 1.0).otherwise(both / F.size(union))


def as_text(fingerprint: str) -> Column:
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
