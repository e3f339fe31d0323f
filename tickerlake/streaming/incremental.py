"""Incremental Bronze-to-Silver loading with Structured Streaming.

The stream watches a folder of landed raw extract files and, on each
micro-batch, quarantines incomplete rows and upserts the rest into the Silver
table with the same rules as the batch upsert.  Progress lives in a
checkpoint, so a restart on the same checkpoint rereads nothing and a
retried micro-batch rewrites exactly what it wrote before:

* the upsert is idempotent (same rows, same run time, same survivors), and
  ties inside one run are broken by arrival order stored in Silver, so any
  grouping of files into micro-batches gives the table a single upsert over
  all of them would give;
* a rejected row enters the quarantine table once, however often its
  micro-batch is run.

There is deliberately no watermark: a late correction must still replace the
Silver row however old its business date is.  ``trigger(availableNow=True)``
processes everything landed so far in bounded micro-batches and stops, which
replaces a daily batch trigger; a continuous trigger works the same way.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickerlake.operators import silver
from tickerlake.sources import bronze, quarantine_store, silver_store
from tickerlake.sources.lakehouse import Lakehouse

DEFAULT_FILES_PER_TRIGGER = 64


def micro_batch_writer(lake: Lakehouse, table: str, spec: silver.DatasetSpec, shape, execution_time: str):
    """The ``foreachBatch`` function: quarantine and upsert one micro-batch.

    Both writes are keyed, so a retried micro-batch leaves the same table and
    the same quarantine rows.
    """
    target = lake.silver(table)

    def upsert_micro_batch(df: DataFrame, batch_id: int) -> None:
        batch, rejected = shape(df, execution_time)
        quarantine_store.hold(df.sparkSession, lake, spec.name, rejected, execution_time)
        silver_store.upsert(df.sparkSession, batch, target, spec, f"{lake.root}/staging/stream-{table}-{batch_id}")

    return upsert_micro_batch


def _run(spark: SparkSession, source_path: str, schema: T.StructType, spec: silver.DatasetSpec, shape,
         lake: Lakehouse, table: str, checkpoint: str, execution_time: str, files_per_trigger: int, source_format: str = "parquet") -> DataFrame:
    target = lake.silver(table)
    upsert_micro_batch = micro_batch_writer(lake, table, spec, shape, execution_time)
    query = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .format(source_format)
        .load(source_path)
        .writeStream.foreachBatch(upsert_micro_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return silver_store.read_public(spark, target, spec)


def incremental_silver_market(spark: SparkSession, source_path: str, lake: Lakehouse, checkpoint: str,
                              execution_time: str, schema: T.StructType,
                              files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Stream landed raw market files into the Silver price table; returns the table afterwards."""
    return _run(spark, source_path, schema, silver.MARKET, silver.market_batch, lake, "silver_prices",
                checkpoint, execution_time, files_per_trigger)


def incremental_silver_filings(spark: SparkSession, source_path: str, lake: Lakehouse, checkpoint: str,
                               execution_time: str, schema: T.StructType,
                               files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Stream landed raw filing files into the Silver filings table; returns the table afterwards."""
    return _run(spark, source_path, schema, silver.FILINGS, silver.filings_batch, lake, "silver_filings",
                checkpoint, execution_time, files_per_trigger)


def stream_bronze_market(spark: SparkSession, lake: Lakehouse, checkpoint: str, execution_time: str,
                         files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Stream newly landed Bronze market records (gzip JSON) into the Silver price table; returns the table afterwards."""
    return _run(spark, lake.bronze("market_data"), bronze.BRONZE_MARKET, silver.MARKET, silver.market_batch, lake, "silver_prices",
                checkpoint, execution_time, files_per_trigger, "json")
