import glob
import hashlib
import os

from pyspark.sql import functions as F

from tests.rows import D, m, market_rows, silver_rows
from tickerlake import schemas
from tickerlake.operators import maintenance, silver
from tickerlake.sources import catalog, silver_store
from tickerlake.sources.lakehouse import Lakehouse

E = "2026-05-02T02:00:00Z"


def digest(folder):
    out = {}
    for p in sorted(glob.glob(f"{folder}/**/*.parquet", recursive=True)):
        with open(p, "rb") as fh:
            out[os.path.relpath(p, folder)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def _initial(spark):
    def p(sym, day, price, batch):
        return dict(symbol=sym, price_date=day, close_price=price, trade_volume=1, source_system="market_api",
                    extracted_at="2026-04-01T20:00:00+00:00", processing_timestamp="old", batch_seq=batch)
    return silver_rows(spark, [p("A", D(2026, 4, 1), 1.0, 20260401), p("B", D(2026, 4, 1), 2.0, 20260401),
                               p("A", D(2026, 4, 2), 3.0, 20260402)])


def test_upsert_on_disk_touches_only_its_partitions_and_is_idempotent(spark, scratch):
    path = f"{scratch}/silver"
    silver_store.initialize(spark, _initial(spark), path, silver.MARKET)
    untouched = {k: v for k, v in digest(path).items() if k.startswith("price_date=2026-04-01")}
    feed = market_rows(spark, [m(1, 20260410, "a", price=9.0, day=D(2026, 4, 2), venue="V"),
                               m(2, 20260410, "c", price=5.0, day=D(2026, 4, 3))])
    batch, _ = silver.market_batch(feed, E)
    assert silver_store.upsert(spark, batch, path, silver.MARKET, f"{scratch}/st1") == silver_store.Upserted([D(2026, 4, 2), D(2026, 4, 3)], 1, 1)
    first = sorted(map(tuple, silver_store.read_public(spark, path, silver.MARKET).collect()), key=repr)
    assert {k: v for k, v in digest(path).items() if k.startswith("price_date=2026-04-01")} == untouched
    silver_store.upsert(spark, batch, path, silver.MARKET, f"{scratch}/st2")
    second = sorted(map(tuple, silver_store.read_public(spark, path, silver.MARKET).collect()), key=repr)
    assert first == second
    got = {(r[0], r[1].day): (r[2], r[8]) for r in first}
    assert got == {("A", 1): (1.0, None), ("B", 1): (2.0, None), ("A", 2): (9.0, "V"), ("C", 3): (5.0, None)}


def test_compaction_file_sizes(spark, scratch):
    rows = [dict(symbol=f"S{i}", price_date=D(2026, 4, 1 + i % 3), close_price=float(i), trade_volume=i,
                 source_system="market_api", extracted_at="t", processing_timestamp="p", batch_seq=1) for i in range(230)]
    df = silver_rows(spark, rows)
    out = f"{scratch}/compact"
    maintenance.write_compacted(maintenance.compaction_plan(df, "price_date", 20, spread=5), out, "price_date", 20)
    back = spark.read.schema(schemas.SILVER_PRICES).parquet(out).select(*df.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    for part in glob.glob(f"{out}/price_date=*"):
        sizes = [spark.read.parquet(p).count() for p in glob.glob(f"{part}/*.parquet")]
        assert max(sizes) <= 20
        assert sum(1 for s in sizes if s < 10) <= 1


def test_register_table_is_idempotent(spark, scratch):
    path = f"{scratch}/t"
    _initial(spark).write.partitionBy("price_date").parquet(path)
    for _ in range(2):
        name = catalog.register_table(spark, "tl_test.prices", path, partitioned=True)
    assert spark.table(name).count() == 3
    assert spark.table(name).select("price_date").distinct().count() == 2


def test_register_silver_tables_counts_match_sources(spark, tables_dir, scratch):
    from tickerlake.plans import lakehouse_jobs
    from tickerlake.plans.inputs import table

    lake = Lakehouse(f"{scratch}/lake")
    out = {r["table_name"].split(".")[-1]: (r["row_count"], r["partitions"])
           for r in lakehouse_jobs.register_silver_tables(spark, tables_dir, lake=lake).collect()}
    feed = table(spark, tables_dir, "market_feed")
    prices = table(spark, tables_dir, "silver_prices")
    assert out["market_data"] == (feed.count(), feed.select("ingestion_date").distinct().count())
    assert out["silver_prices"] == (prices.count(), prices.select("price_date").distinct().count())


def test_initialize_refuses_to_overwrite_its_own_source(spark, scratch):
    import pytest

    path = f"{scratch}/silver"
    silver_store.initialize(spark, _initial(spark), path, silver.MARKET)
    with pytest.raises(ValueError):
        silver_store.initialize(spark, silver_store.read(spark, path), path, silver.MARKET)
    assert silver_store.read(spark, path).count() == 3


def test_merge_input_reads_only_touched_partitions(spark, scratch):
    path = f"{scratch}/silver"
    silver_store.initialize(spark, _initial(spark), path, silver.MARKET)
    target = silver_store.read_partitions(spark, path, silver.MARKET, [D(2026, 4, 2), D(2026, 4, 9)])
    assert target is not None
    assert {f.split("price_date=")[1].split("/")[0] for f in target.inputFiles()} == {"2026-04-02"}
    assert silver_store.read_partitions(spark, path, silver.MARKET, [D(2026, 5, 1)]) is None
