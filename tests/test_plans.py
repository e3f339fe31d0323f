"""Plan properties: no Python in the hot path, hot keys reduced before shuffles, results independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import silver
from tickerlake.plans import lakehouse_jobs, marts, reports
from tickerlake.plans.inputs import table

E = "2026-05-02T02:00:00Z"


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [
    marts.security_snapshot, marts.daily_coverage_summary, reports.price_corrections,
    reports.rerun_duplicate_rows, reports.quarantine_sample, reports.bronze_request_manifest,
    lakehouse_jobs.silver_price_changes,
])
def test_no_python_evaluation(spark, tables_dir, capsys, job):
    text = plan_text(job(spark, tables_dir), capsys)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_dedup_limits_rows_before_the_shuffle(spark, tables_dir, capsys):
    batch, _ = silver.market_batch(table(spark, tables_dir, "market_feed"), E)
    text = plan_text(batch, capsys)
    assert "WindowGroupLimit" in text and ", Partial" in text


def test_window_scan_pushes_the_date_filter(spark, tables_dir, capsys):
    text = plan_text(lakehouse_jobs.bronze_window_scan(spark, tables_dir), capsys)
    assert "PushedFilters: [IsNotNull(ingestion_date), GreaterThanOrEqual(ingestion_date" in text


def test_batch_is_independent_of_partitioning(spark, tables_dir):
    feed = table(spark, tables_dir, "market_feed")
    a, _ = silver.market_batch(feed, E)
    b, _ = silver.market_batch(feed.repartition(17, F.rand(3)), E)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
