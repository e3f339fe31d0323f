"""Typed reads of the stored input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas


def table_path(tables_dir, name: str) -> str:
    """Location of a stored table: ``<tables_dir>/<name>.parquet`` (string or path-like folder)."""
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (never inferred).

    Parquet scans only the selected columns and pushes filters into row-group
    statistics; a hive-partitioned folder additionally prunes whole folders.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))
