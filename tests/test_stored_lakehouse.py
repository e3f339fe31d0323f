"""Jobs that run on a lakehouse which already holds data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tickerlake.functions.times import utc_text
from tickerlake.operators import ordering, silver
from tickerlake.plans import lakehouse_jobs
from tickerlake.sources.lakehouse import Lakehouse

NOW = "2026-05-02T02:00:00Z"


def test_two_windows_add_up(spark, tables_dir, scratch):
    apart, once = Lakehouse(f"{scratch}/apart"), Lakehouse(f"{scratch}/once")
    lakehouse_jobs.silver_market_upsert(spark, tables_dir, "2026-04-06", "2026-04-08", lake=apart)
    got = lakehouse_jobs.silver_market_upsert(spark, tables_dir, "2026-04-09", "2026-04-12", lake=apart)
    want = lakehouse_jobs.silver_market_upsert(spark, tables_dir, "2026-04-06", "2026-04-12", lake=once)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_registering_again_keeps_row_counts(spark, tables_dir, scratch):
    lake = Lakehouse(f"{scratch}/lake")
    first = sorted(map(tuple, lakehouse_jobs.register_silver_tables(spark, tables_dir, lake).collect()))
    assert sorted(map(tuple, lakehouse_jobs.register_silver_tables(spark, tables_dir, lake).collect())) == first


def test_unpaired_position_fails_whatever_is_read(spark):
    left = spark.createDataFrame([(1, 0, "a"), (1, 1, "b")], "list_id int, position int, value string")
    right = left.where("position = 0")
    with pytest.raises(ValueError):
        ordering.pair_by_position(left, right, ["list_id"], "position").select("right_value").count()


def test_utc_text_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(utc_text(F.lit("2026-03-08T02:30:00Z"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2026-03-08T02:30:00+00:00"
