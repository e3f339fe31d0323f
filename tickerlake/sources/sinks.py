"""Quarantine sink: rejected rows kept with their reason, never silently dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import utc_date


def write_quarantine(rejected: DataFrame, path: str, execution_time: str, load_label: str) -> None:
    """Store rejected rows under ``execution_date=YYYY-MM-DD/load=<label>``.

    The (execution date, load) partition is replaced as a whole, so a retried
    load or micro-batch leaves each rejected row in quarantine exactly once,
    while other loads' partitions are untouched.
    """
    (
        rejected.withColumn("execution_date", utc_date(F.lit(execution_time)))
        .withColumn("load", F.lit(load_label))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy("execution_date", "load")
        .json(path)
    )
