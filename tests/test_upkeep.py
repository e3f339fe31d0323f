"""Jobs that continue on stored tables: day-by-day catch-up, streaming from Bronze, compaction of what needs it."""

import datetime as dt
from random import Random

import pytest

from tests.rows import  silver_rows
from tests.test_storage import digest
from tickerlake.operators import silver
from tickerlake.sources import silver_store

D, NOW = dt.date, "2026-05-02T00:00:00Z"


def prices(spark, lake):
    return sorted(map(repr, silver_store.read_public(spark, lake.silver("silver_prices"), silver.MARKET).collect()))


def test_only_badly_sized_partitions_are_rewritten(spark, scratch):
    row = lambda i, day: dict(symbol=f"S{i}", price_date=D(2026, 4, day), close_price=float(i), trade_volume=i, source_system="market_api",
                              extracted_at="t", processing_timestamp="p", batch_seq=1)
    path = f"{scratch}/prices"
    for day, files in ((1, [10]), (2, [3, 3, 3]), (3, [25]), (4, [9, 2]), (5, [6, 5])):
        for number, size in enumerate(files):
            part = silver_rows(spark, [row(100 * number + i, day) for i in range(size)]).coalesce(1)
            part.write.mode("append").partitionBy("price_date").parquet(path)
    rows, files = sorted(map(repr, silver_store.read(spark, path).collect())), digest(path)
    done = {r["price_date"].day: tuple(r)[1:] for r in silver_store.compact(spark, path, silver.MARKET, 10).collect()}
    assert done == {1: (10, 1, 1, False), 2: (9, 3, 1, True), 3: (25, 1, 3, True), 4: (11, 2, 2, False), 5: (11, 2, 2, False)}
    kept = lambda found: {k: v for k, v in found.items() if any(f"2026-04-0{d}" in k for d in (1, 4, 5))}
    assert kept(digest(path)) == kept(files) and sorted(map(repr, silver_store.read(spark, path).collect())) == rows
    assert not any(r["rewritten"] for r in silver_store.compact(spark, path, silver.MARKET, 10).collect())
