"""Bounded replay: batch planning, per-partition outcomes, manifests and reconciliation.

Late corrections are handled by replaying a bounded window of ingestion days
rather than by streaming state.  Windows are cut into consecutive day batches;
each replay reports one outcome per partition, and the manifest and the
reconciliation summarise those reports for operators.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import conform_ticker, partition_label

DEFAULT_BATCH_DAYS = 3
SUCCEEDED = "succeeded"
FAILED = "failed"


def _batch_size(size: Column) -> Column:
    return F.when(size <= 0, F.raise_error(F.lit("batch size must be positive")).cast("int")).otherwise(size)


def day_batches(windows: DataFrame, start: str, end: str, size: Column) -> DataFrame:
    """Cut each row's inclusive [start, end] into batches of ``size`` calendar days.

    Adds ``batch_id`` (from 1), ``start_date`` and ``end_date``; the last batch
    may be shorter.  A non-positive size or an end before the start fails the
    job.  The batches are generated per row with ``sequence``; no shuffle.
    """
    n = _batch_size(size)
    s, e = F.col(start), F.col(end)
    checked_end = F.when(e < s, F.raise_error(F.lit("window end is before its start")).cast("date")).otherwise(e)
    days = F.datediff(checked_end, s) + 1
    count = F.ceil(days / n).cast("int")
    with_ids = windows.withColumn("_n", n).withColumn("batch_id", F.explode(F.sequence(F.lit(1), count)))
    b_start = F.date_add(s, (F.col("batch_id") - 1) * F.col("_n"))
    b_end = F.least(F.date_add(b_start, F.col("_n") - 1), e)
    return with_ids.withColumn("start_date", b_start).withColumn("end_date", b_end).drop("_n")


def backfill_batches(requests: DataFrame, default_days: int = DEFAULT_BATCH_DAYS) -> DataFrame:
    """Per replay request, consecutive day batches with their partition labels."""
    size = F.coalesce(F.col("batch_size_days"), F.lit(default_days))
    batches = day_batches(requests, "window_start", "window_end", size)
    labels = F.transform(F.sequence(F.col("start_date"), F.col("end_date")), lambda d: partition_label(d))
    return batches.select(
        "request_id", F.col("batch_id").cast("int"), "start_date", "end_date", labels.alias("partition_keys")
    )


def late_rows(market: DataFrame) -> DataFrame:
    """Rows whose business date is before the day they landed (null dates are not late)."""
    return market.where(F.col("price_date") < F.col("ingestion_date"))


def impacted_business_dates(market: DataFrame) -> DataFrame:
    """Per ingestion day with late rows: earliest and latest business date, rows and symbols."""
    sym = conform_ticker("symbol")
    return late_rows(market).groupBy("ingestion_date").agg(
        F.min("price_date").alias("earliest_price_date"),
        F.max("price_date").alias("latest_price_date"),
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct(F.when(sym != "", sym)).alias("late_symbols"),
    )


def late_replay_plan(market: DataFrame, batch_days: int = DEFAULT_BATCH_DAYS) -> DataFrame:
    """Replay batches spanning every price date touched by late rows.

    The affected dates are reduced to distinct days first (bounded by the
    calendar, not by the data), so the single planning row is small whatever
    the feed size.
    """
    if batch_days <= 0:
        raise ValueError("batch_days must be positive")
    dates = late_rows(market).select("price_date").distinct()
    span = dates.agg(
        F.min("price_date").alias("window_start"),
        F.max("price_date").alias("window_end"),
        F.sort_array(F.collect_list("price_date")).alias("_dates"),
    ).where(F.col("window_start").isNotNull())
    batches = day_batches(span, "window_start", "window_end", F.lit(batch_days))
    inside = F.filter(F.col("_dates"), lambda d: (d >= F.col("start_date")) & (d <= F.col("end_date")))
    return batches.select(F.col("batch_id").cast("int"), "start_date", "end_date", inside.alias("partition_dates"))


def partition_status(outcomes: DataFrame) -> DataFrame:
    """Deciding report per (request_id, partition_key): the highest attempt, 'failed' on a tie.

    ``max`` over a struct of (attempt, failed flag, rows) picks it in one
    aggregation with partial combining.
    """
    decided = outcomes.groupBy("request_id", "partition_key").agg(
        F.max(F.struct(
            F.col("attempt"),
            (F.col("status") == FAILED).alias("failed"),
            F.col("rows_written"),
        )).alias("_d")
    )
    return decided.select(
        "request_id", "partition_key",
        F.when(F.col("_d.failed"), F.lit(FAILED)).otherwise(F.lit(SUCCEEDED)).alias("status"),
        F.when(~F.col("_d.failed"), F.col("_d.rows_written")).alias("rows_written"),
    )


def replay_manifest(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One operator-facing row per request: sorted succeeded/failed partitions and the rerun flag.

    The flag is true exactly when a partition failed; unreported days do not
    count (the reconciliation reports them).
    """
    status = partition_status(outcomes)
    lists = status.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("status") == SUCCEEDED, F.col("partition_key")))).alias("ok"),
        F.sort_array(F.collect_list(F.when(F.col("status") == FAILED, F.col("partition_key")))).alias("bad"),
    )
    empty = F.array().cast("array<string>")
    j = requests.join(lists, "request_id", "left")
    failed = F.coalesce(F.col("bad"), empty)
    return j.select(
        "request_id", "pipeline_name",
        F.col("requested_at").alias("generated_at"),
        F.col("window_start").alias("requested_window_start"),
        F.col("window_end").alias("requested_window_end"),
        F.coalesce(F.col("ok"), empty).alias("successful_partitions"),
        failed.alias("failed_partitions"),
        (F.size(failed) > 0).alias("rerun_required"),
    )


def expected_partitions(requests: DataFrame) -> DataFrame:
    """(request_id, partition_key) for every day of each request's window."""
    days = F.explode(F.sequence(F.col("window_start"), F.col("window_end")))
    return requests.select("request_id", days.alias("_day")).select(
        "request_id", partition_label("_day").alias("partition_key")
    )


def replay_reconcile(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Label each expected or reported partition ok, failed, missing or unexpected."""
    expected = expected_partitions(requests).withColumn("_expected", F.lit(True))
    reported = partition_status(outcomes)
    j = expected.join(reported, ["request_id", "partition_key"], "full_outer")
    state = (
        F.when(F.col("_expected").isNull(), F.lit("unexpected"))
        .when(F.col("status").isNull(), F.lit("missing"))
        .when(F.col("status") == FAILED, F.lit("failed"))
        .otherwise(F.lit("ok"))
    )
    return j.select("request_id", "partition_key", state.alias("state"), "rows_written")


def run_manifest(pipeline_name: str, execution_time: Column, window_start: Column, window_end: Column,
                 outcomes: DataFrame) -> DataFrame:
    """Manifest of one replay run from its own per-partition outcomes.

    ``outcomes`` has (partition_key, status); the result is a single row.
    """
    return outcomes.agg(
        F.sort_array(F.collect_list(F.when(F.col("status") == SUCCEEDED, F.col("partition_key")))).alias("ok"),
        F.sort_array(F.collect_list(F.when(F.col("status") == FAILED, F.col("partition_key")))).alias("bad"),
    ).select(
        F.lit(pipeline_name).alias("pipeline_name"),
        execution_time.alias("generated_at"),
        window_start.alias("requested_window_start"),
        window_end.alias("requested_window_end"),
        F.col("ok").alias("successful_partitions"),
        F.col("bad").alias("failed_partitions"),
        (F.size("bad") > 0).alias("rerun_required"),
    )
