"""The stages of the corpus pipeline on small rows, made up for the tests."""

import os
import random

import corpus_pipeline
from tickerlake.sources.lakehouse import session_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklm", k=5)) for _ in range(n))


def stored(spark):
    """Folders with tables under the session's checkpoint folder."""
    root = session_root(spark, "any").rsplit("/", 2)[0].removeprefix("file:")
    return {p for p, _, files in os.walk(root) if any(f.endswith(".parquet") for f in files)}


def test_near_dedup_drops_rows_and_not_ids(spark, scratch):
    x, y = words(1, 80), words(2, 80)
    spark.createDataFrame([(1, x, "en", "s", 1), (5, x, "en", "s", 1), (5, y, "en", "s", 1), (7, y + " end", "en", "s", 1), (8, None, None, None, None),
                           (9, "", "en", "s", 0)], SCHEMA).write.parquet(f"{scratch}/docs")
    left = corpus_pipeline.near_dedup(spark, spark.read.parquet(f"{scratch}/docs"), "").collect()
    assert sorted((r["text"] or "")[:20] for r in left) == sorted(["", "", x[:20], y[:20]])


def test_all_stages_run_and_leave_no_intermediate_tables(spark, scratch):
    menu = words(3, 12)
    rows = [(i, f"{words(10 + i, 90)}\n{menu}\n{words(500 + i, 9)}", "en", "s", None) for i in range(40)]
    rows += [(50 + i, rows[0][1], "en", "s", None) for i in range(9)] + [(90, None, None, None, None), (91, "too short", "en", "s", None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    before = stored(spark)
    packed = corpus_pipeline.run(spark, scratch)
    found = packed.select("doc_id", "text", "batch", "slot").collect()
    assert {r["doc_id"] for r in found if r["doc_id"] < 50} | {0} == set(range(40)) and not any(r["doc_id"] in (90, 91) for r in found)
    assert sum(r["text"].startswith(rows[0][1][:50]) for r in found) == 1 and not any(menu in r["text"] for r in found)
    assert len(stored(spark) - before) == len(corpus_pipeline.STAGES)
