"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text; one pass of
dynamic programming carries the best score up to each character and its number
of pieces.  Ties go to the path found first from the left, that is to the
longer last piece, as unigram tokenizers do.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

UNKNOWN_PENALTY = 10.0
SPACE_MARK = "▁"


class PieceCounter:
    """Counts the pieces of the best-scoring segmentation of a text."""

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool = True):
        self._found = ahocorasick.Automaton()
        for piece, score in pieces:
            self._found.add_word(piece, (len(piece), score))
        self._found.make_automaton()
        self._unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self._bytes = byte_fallback
        inner = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece, _ in pieces)
        #: No piece continues over the start of a word, so words are counted apart and remembered.
        self._unit = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+") if not inner else re.compile(r"(?s).+")
        self.unit_count = lru_cache(maxsize=200_000)(self._count)

    def _count(self, text: str) -> int:
        best, pieces = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        single, alone, done = [False] * len(text), [False] * (len(text) + 1), 0

        def unknown(to: int) -> None:
            """Characters up to ``to`` that are no piece may stand alone, if better than all pieces that end there."""
            nonlocal done
            for end in range(done + 1, to + 1):
                if not single[end - 1] and best[end - 1] + self._unknown > best[end]:
                    best[end] = best[end - 1] + self._unknown
                    more = len(text[end - 1].encode("utf-8", "replace")) if self._bytes else int(not alone[end - 1])
                    pieces[end], alone[end] = pieces[end - 1] + more, True
            done = max(done, to)

        for last, (length, score) in self._found.iter(text):  # longer pieces come first at each end
            unknown(last)
            single[last] |= length == 1
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1], pieces[last + 1] = best[start] + score, pieces[start] + 1
        unknown(len(text))
        return pieces[len(text)]

    def count(self, text: str) -> int:
        if not text:
            return 0
        units = Counter(self._unit.findall(SPACE_MARK + text.replace(" ", SPACE_MARK)))
        return sum(n * (self.unit_count(u) if len(u) < 64 else self._count(u)) for u, n in units.items())


def vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, without control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], byte_fallback: bool = True) -> DataFrame:
    """doc_id, n_chars (code points) and n_tokens of every text; a null or empty text has none.

    The vocabulary is sent to each task once; it has a fixed size.  Characters
    outside it count as their UTF-8 bytes; without ``byte_fallback``, each run
    of them is one token.  Rows are independent: repeated rows and other columns
    make no difference.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(pieces)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value, byte_fallback)
        for batch in batches:
            texts = (x.as_py() or "" for x in batch.column("text"))
            made = [(len(t), counter.count(t)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([m[i] for m in made], type=pa.int64()) for i in (0, 1))],
                names=["doc_id", "n_chars", "n_tokens"])

    slim = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text")
    return slim.mapInArrow(counted, "doc_id long, n_chars long, n_tokens long")
