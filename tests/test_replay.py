import datetime as dt

import pytest
from pyspark.errors import PythonException
from pyspark.sql.utils import CapturedException

from tests.rows import D, m, market_rows
from tickerlake.operators import replay

REQ = "request_id bigint, pipeline_name string, dataset string, window_start date, window_end date, batch_size_days int, requested_at timestamp_ntz"
OUT = "outcome_id bigint, request_id bigint, partition_key string, status string, attempt int, reported_at timestamp_ntz, rows_written bigint"
T0 = dt.datetime(2026, 4, 21)


def req(spark, rows):
    return spark.createDataFrame([(i, "market_silver", "market_data", a, b, n, T0) for i, a, b, n in rows], REQ)


def test_backfill_batches(spark):
    out = replay.backfill_batches(req(spark, [(1, D(2026, 4, 1), D(2026, 4, 5), 2), (2, D(2024, 2, 28), D(2024, 3, 1), None),
                                              (3, D(2026, 1, 1), D(2026, 1, 1), 3)]))
    got = sorted((r["request_id"], r["batch_id"], r["start_date"], r["end_date"], tuple(r["partition_keys"])) for r in out.collect())
    assert got == [
        (1, 1, D(2026, 4, 1), D(2026, 4, 2), ("ingestion_date=2026-04-01", "ingestion_date=2026-04-02")),
        (1, 2, D(2026, 4, 3), D(2026, 4, 4), ("ingestion_date=2026-04-03", "ingestion_date=2026-04-04")),
        (1, 3, D(2026, 4, 5), D(2026, 4, 5), ("ingestion_date=2026-04-05",)),
        (2, 1, D(2024, 2, 28), D(2024, 3, 1),
         ("ingestion_date=2024-02-28", "ingestion_date=2024-02-29", "ingestion_date=2024-03-01")),
        (3, 1, D(2026, 1, 1), D(2026, 1, 1), ("ingestion_date=2026-01-01",)),
    ]


@pytest.mark.parametrize("rows", [[(1, D(2026, 4, 1), D(2026, 4, 5), 0)], [(1, D(2026, 4, 5), D(2026, 4, 1), 3)]])
def test_backfill_batches_invalid(spark, rows):
    with pytest.raises(Exception):
        replay.backfill_batches(req(spark, rows)).collect()


def test_manifest_and_reconcile(spark):
    requests = req(spark, [(1, D(2026, 4, 18), D(2026, 4, 20), 3), (2, D(2026, 4, 1), D(2026, 4, 1), 3)])
    outcomes = spark.createDataFrame([
        (1, 1, "ingestion_date=2026-04-18", "succeeded", 1, T0, 10),
        (2, 1, "ingestion_date=2026-04-19", "failed", 1, T0, None),
        (3, 1, "ingestion_date=2026-04-19", "succeeded", 2, T0, 7),
        (4, 1, "ingestion_date=2026-04-19", "failed", 2, T0, None),
        (5, 1, "ingestion_date=2026-04-25", "succeeded", 1, T0, 3),
        (6, 1, "ingestion_date=2026-04-18", "succeeded", 1, T0, 10),
    ], OUT)
    man = {r["request_id"]: r for r in replay.replay_manifest(requests, outcomes).collect()}
    assert man[1]["successful_partitions"] == ["ingestion_date=2026-04-18", "ingestion_date=2026-04-25"]
    assert man[1]["failed_partitions"] == ["ingestion_date=2026-04-19"]
    assert man[1]["rerun_required"] is True
    assert man[2]["successful_partitions"] == [] and man[2]["rerun_required"] is False
    rec = {(r["request_id"], r["partition_key"][-5:]): (r["state"], r["rows_written"])
           for r in replay.replay_reconcile(requests, outcomes).collect()}
    assert rec == {
        (1, "04-18"): ("ok", 10), (1, "04-19"): ("failed", None), (1, "04-20"): ("missing", None),
        (1, "04-25"): ("unexpected", 3), (2, "04-01"): ("missing", None),
    }


def test_late_plan_and_impacted_dates(spark):
    rows = [
        m(1, 1, "a", day=D(2026, 4, 1), ingest=D(2026, 4, 10)),
        m(2, 1, " A ", day=D(2026, 4, 6), ingest=D(2026, 4, 10)),
        m(3, 1, "b", day=D(2026, 4, 10), ingest=D(2026, 4, 10)),
        m(4, 1, "", day=D(2026, 4, 7), ingest=D(2026, 4, 11)),
        m(5, 1, "c", day=None, ingest=D(2026, 4, 11)),
    ]
    market = market_rows(spark, rows)
    plan = sorted((r["batch_id"], r["start_date"], r["end_date"], tuple(r["partition_dates"]))
                  for r in replay.late_replay_plan(market, 3).collect())
    assert plan == [(1, D(2026, 4, 1), D(2026, 4, 3), (D(2026, 4, 1),)), (2, D(2026, 4, 4), D(2026, 4, 6), (D(2026, 4, 6),)),
                    (3, D(2026, 4, 7), D(2026, 4, 7), (D(2026, 4, 7),))]
    imp = {r["ingestion_date"].day: (r["late_rows"], r["late_symbols"]) for r in replay.impacted_business_dates(market).collect()}
    assert imp == {10: (2, 1), 11: (1, 0)}
