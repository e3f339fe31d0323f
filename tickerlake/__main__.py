"""Command-line runner for the pipeline jobs.

    spark-submit --py-files tickerlake.zip -m tickerlake daily_run /data/tables \\
        --execution-time 2026-05-02T02:00:00Z --output /data/out/daily_summary

The job's result is written as Parquet to ``--output`` when given, otherwise
its row count is printed.  Storage roots come from ``spark.checkpoint.dir``
unless ``--lake`` names one.
"""

import argparse

from pyspark.sql import SparkSession

from tickerlake.plans import lakehouse_jobs, marts, recovery, reports, settings
from tickerlake.sources.lakehouse import Lakehouse


def _window_job(fn):
    return lambda spark, a, lake: fn(spark, a.tables_dir, a.start, a.end, a.execution_time, lake=lake)


JOBS = {
    "daily_run": lambda spark, a, lake: recovery.daily_run(spark, a.tables_dir, a.execution_time, lake=lake),
    "gold_rebuild": lambda spark, a, lake: marts.gold_rebuild(spark, a.tables_dir, a.execution_time, lake=lake),
    "silver_market_upsert": _window_job(lakehouse_jobs.silver_market_upsert),
    "silver_filings_upsert": _window_job(lakehouse_jobs.silver_filings_upsert),
    "replay_market_window": _window_job(recovery.replay_market_window),
    "replay_filings_window": _window_job(recovery.replay_filings_window),
    "backfill_run": lambda spark, a, lake: recovery.backfill_run(spark, a.tables_dir, a.request_id, a.execution_time,
                                                                 lake=lake),
    "silver_full_refresh": lambda spark, a, lake: lakehouse_jobs.silver_full_refresh(
        spark, a.tables_dir, a.execution_time, lake=lake),
    "compact_silver_prices": lambda spark, a, lake: lakehouse_jobs.compact_silver_prices(
        spark, a.tables_dir, a.rows_per_file, lake=lake),
    "quality_report": lambda spark, a, lake: reports.quality_checks(spark, a.tables_dir, lake=lake),
}


def parse(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="tickerlake", description=__doc__.split("\n")[0])
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("tables_dir", help="folder holding the input tables, one Parquet table per name")
    p.add_argument("--execution-time", default=settings.EXECUTION_TIME, help="run time, ISO-8601 with offset")
    p.add_argument("--start", default=None, help="first ingestion day of the window (inclusive)")
    p.add_argument("--end", default=None, help="last ingestion day of the window (inclusive)")
    p.add_argument("--request-id", type=int, default=None, help="replay request to backfill")
    p.add_argument("--rows-per-file", type=int, default=settings.ROWS_PER_FILE)
    p.add_argument("--lake", default=None, help="lakehouse root; default: a new folder under spark.checkpoint.dir")
    p.add_argument("--output", default=None, help="write the job's result here as Parquet")
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse(argv)
    spark = SparkSession.builder.appName(f"tickerlake-{args.job}").getOrCreate()
    lake = Lakehouse(args.lake) if args.lake else Lakehouse.for_session(spark)
    result = JOBS[args.job](spark, args, lake)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
        print(f"{args.job}: wrote {args.output} (lakehouse {lake.root})")
    else:
        print(f"{args.job}: {result.count()} rows (lakehouse {lake.root})")


if __name__ == "__main__":
    main()
