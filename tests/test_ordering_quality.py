import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickerlake.operators import ordering, quality


def test_group_ordinal_matches_single_window(spark):
    rnd = random.Random(7)
    rows = [(g, rnd.randint(0, 60), i) for i, g in enumerate([1] * 300 + [2] * 40 + [3] * 3)]
    df = spark.createDataFrame(rows, "g int, pos int, id int")
    got = ordering.group_ordinal(df, ["g"], "pos", "id", bucket_width=7)
    brute = df.withColumn("o", F.row_number().over(Window.partitionBy("g").orderBy("pos", "id")) - 1)
    a = sorted((r["id"], r["_ordinal"]) for r in got.collect())
    b = sorted((r["id"], r["o"]) for r in brute.collect())
    assert a == b


def test_pair_by_position(spark):
    left = spark.createDataFrame([(1, 0, "c0"), (1, 1, "c1")], "list_id long, position int, value string")
    right = spark.createDataFrame([(1, 1, "t1"), (1, 0, "t0")], "list_id long, position int, value string")
    got = sorted(map(tuple, ordering.pair_by_position(left, right, ["list_id"], "position").collect()))
    assert got == [(1, 0, "c0", "t0"), (1, 1, "c1", "t1")]
    extra = right.unionByName(spark.createDataFrame([(1, 2, "t2")], right.schema))
    with pytest.raises(Exception):
        ordering.pair_by_position(left, extra, ["list_id"], "position").collect()
    twice = left.unionByName(spark.createDataFrame([(1, 1, "c1b")], left.schema))
    with pytest.raises(Exception):
        ordering.pair_by_position(twice, right, ["list_id"], "position").collect()


def test_chunk_number_rejects_nonpositive():
    with pytest.raises(ValueError):
        ordering.chunk_number(F.lit(1), 0)


def test_checks_and_report(spark):
    df = spark.createDataFrame([("a", True, "x"), ("a", None, "y"), (None, False, ""), (None, True, "Z")],
                               "t string, b boolean, s string")
    assert quality.check_not_null(df, "t").count() == 2
    assert {tuple(r) for r in quality.check_unique(df, "t").collect()} == {("a", 2)}
    assert quality.check_unique(df.where("t is null"), "t").count() == 0
    assert {tuple(r) for r in quality.check_accepted_values(df, "s", ["x", "y"]).collect()} == {("", 1), ("Z", 1)}
    assert quality.check_accepted_values(df, "b", ["true", "false"]).count() == 0
    rules = spark.createDataFrame([
        (1, "t1", "t", "not_null", None), (2, "t1", "t", "unique", None),
        (3, "t1", "s", "accepted_values", ["x", "y"]), (4, "t1", "b", "accepted_values", ["true"]),
        (5, "t1", "s", "not_null", None),
    ], "rule_id bigint, table_name string, column_name string, check_name string, accepted_values array<string>")
    report = {r["rule_id"]: (r["failures"], r["passed"]) for r in quality.quality_report({"t1": df}, rules).collect()}
    assert report == {1: (2, False), 2: (1, False), 3: (2, False), 4: (1, False), 5: (0, True)}
    with pytest.raises(quality.QualityGateError):
        quality.require_passed(quality.quality_report({"t1": df}, rules))


def test_chunk_rows_examples(spark):
    df = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E")], "pos int, v string")
    chunks = {}
    for r in ordering.chunk_rows(df.where("pos <= 4"), 2, "pos", "v").collect():
        chunks.setdefault(r["chunk_no"], []).append((r["pos"], r["v"]))
    assert ["".join(v for _, v in sorted(c)) for _, c in sorted(chunks.items())] == ["AB", "CD"]
    chunks = {}
    for r in ordering.chunk_rows(df.where("pos <= 3"), 2, "pos", "v").collect():
        chunks.setdefault(r["chunk_no"], []).append(r["v"])
    assert sorted("".join(sorted(c)) for c in chunks.values()) == ["AB", "C"]
    with pytest.raises(ValueError):
        ordering.chunk_rows(df, 0, "pos", "v")
