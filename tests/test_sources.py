import datetime as dt

import pytest

from tests.rows import D
from tickerlake.operators import model_checks, quality
from tickerlake.sources import catalog


def test_materialize_view_and_table(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    catalog.materialize(spark, df, "tl_view_test", catalog.VIEW)
    assert spark.table("tl_view_test").count() == 1
    out = catalog.materialize(spark, df, "tl_mat.t1", catalog.TABLE, f"{scratch}/t1")
    assert out.count() == 1
    out = catalog.materialize(spark, df.union(df), "tl_mat.t1", catalog.TABLE, f"{scratch}/t1b")
    assert out.count() == 2
    with pytest.raises(ValueError):
        catalog.materialize(spark, df, "x", "snapshot")


def test_model_rules_run_on_marts(spark):
    rules = model_checks.model_rules(spark)
    master = spark.createDataFrame(
        [("A", 1.0, 1, dt.datetime(2026, 4, 20), None, "market_only"),
         ("A", None, 1, dt.datetime(2026, 4, 20), None, "other")],
        "ticker string, close_price double, trade_volume bigint, market_extracted_at timestamp_ntz, "
        "latest_filing_at timestamp_ntz, coverage_status string")
    report = quality.quality_report({"security_master": master}, rules.where("table_name = 'security_master'"))
    failed = {(r["column_name"], r["check_name"]): r["failures"] for r in report.collect() if not r["passed"]}
    assert failed == {("ticker", "unique"): 1, ("close_price", "not_null"): 1, ("coverage_status", "accepted_values"): 1}


def test_request_documents(spark):
    from tickerlake.operators import requests

    lists = spark.createDataFrame([
        (1, 7, D(2026, 4, 6), "ticker", 0, " brk.b"), (2, 7, D(2026, 4, 6), "ticker", 1, "aapl"),
        (3, 7, D(2026, 4, 6), "ticker", 2, None), (4, 7, D(2026, 4, 6), "cik", 0, "320193"),
    ], "entry_id bigint, list_id bigint, list_date date, side string, position int, value string")
    docs = sorted(tuple(r) for r in requests.render_documents(requests.request_chunks(lists, 2)).collect())
    assert docs == [
        (7, 0, '{"target":"bronze/market_data/ingestion_date=2026-04-06","records":["BRK-B","AAPL"]}'),
        (7, 1, '{"target":"bronze/market_data/ingestion_date=2026-04-06","records":[null]}'),
    ]


def test_register_table_rejects_a_second_location(spark, scratch):
    df = spark.createDataFrame([(1,)], "k int")
    df.write.parquet(f"{scratch}/a")
    df.write.parquet(f"{scratch}/b")
    catalog.register_table(spark, "tl_loc.t", f"{scratch}/a")
    catalog.register_table(spark, "tl_loc.t", f"{scratch}/a")
    with pytest.raises(ValueError):
        catalog.register_table(spark, "tl_loc.t", f"{scratch}/b")


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _SessionWithoutContext:
    """Stands in for a session that exposes configuration but no local SparkContext."""

    def __init__(self, values):
        self.conf = _Conf(values)

    @property
    def sparkContext(self):
        raise RuntimeError("no local context")


def test_session_root_uses_the_configured_checkpoint_folder():
    from tickerlake.sources.lakehouse import session_root

    root = session_root(_SessionWithoutContext({"spark.checkpoint.dir": "hdfs://shared/ckpt/"}))
    assert root.startswith("hdfs://shared/ckpt/tickerlake/")


def test_session_root_needs_a_shared_folder_on_a_cluster():
    from tickerlake.sources.lakehouse import session_root

    with pytest.raises(RuntimeError):
        session_root(_SessionWithoutContext({"spark.master": "yarn"}))
    local = _SessionWithoutContext({"spark.master": "local[2]"})
    first = session_root(local)
    assert first != session_root(local)
    assert local.conf.get("spark.checkpoint.dir")
