"""Catalog registration of stored tables."""

import re

from pyspark.sql import SparkSession
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _quote(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        for prefix in ("file://", "file:"):
            if p.startswith(prefix):
                p = p[len(prefix):]
        return p.rstrip("/")
    return norm(a) == norm(b)


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a registered table, from its catalog description."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def register_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                   partitioned: bool = False, schema: T.StructType | None = None, partition_column: str | None = None) -> str:
    """Expose stored data as a catalog table; registering again changes nothing.

    The table is created only if absent, over the existing files.  With a
    ``schema`` (and the ``partition_column`` of a partitioned table) no data
    file is read; otherwise both are discovered from the files.  A name already registered at
    another location is an error rather than a silent no-op.  For a partitioned table the
    partitions present on storage are then discovered, so a newly registered
    table does not read as empty.
    """
    if not _NAME.match(name):
        raise ValueError(f"not a table name: {name!r}")
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if spark.catalog.tableExists(name):
        current = table_location(spark, name)
        if current is not None and _same_path(current, location):
            if partitioned:
                spark.catalog.recoverPartitions(name)
            return name
        raise ValueError(f"{name} is already registered at {current}, not {location}")
    columns = f" ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema.fields)})" if schema else ""
    split = f" PARTITIONED BY (`{partition_column}`)" if schema and partition_column else ""
    spark.sql(f"CREATE TABLE {name}{columns} USING {fmt}{split} LOCATION {_quote(location)}")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return name


VIEW = "view"
TABLE = "table"


def materialize(spark: SparkSession, df, name: str, kind: str, location: str | None = None):
    """Publish a model: staging models as views, intermediate and mart models as rebuilt tables.

    A view is recomputed on every use and costs nothing to publish; a table is
    written in full (data and schema replaced) at ``location`` and registered
    under ``name``.  Returns the published DataFrame.
    """
    if kind == VIEW:
        df.createOrReplaceTempView(name.replace(".", "_"))
        return df
    if kind != TABLE:
        raise ValueError(f"kind must be {VIEW!r} or {TABLE!r}")
    if location is None:
        raise ValueError("a table needs a location")
    df.write.mode("overwrite").parquet(location)
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    register_table(spark, name, location)
    return spark.table(name)
