"""The declared schema of a stored table, kept beside its folder.

A table grows columns over time, so no single data file knows them all.  The
declaration does: readers need not open any file to learn the columns, and a
writer can compare its batch with the whole table and not only with the files
that it touches.  Declarations are only ever appended; the newest counts.
"""

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.sources.lakehouse import path_exists


def _folder(path: str) -> str:
    return f"{path.rstrip('/')}__schema"


def declared(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema last declared for the table at ``path``, or None."""
    if not path_exists(spark, _folder(path)):
        return None
    newest = spark.read.schema("version long, columns string").json(_folder(path)).agg(F.max(F.struct("version", "columns")).alias("x")).first()["x"]
    return T.StructType.fromJson(json.loads(newest["columns"])) if newest else None


def declare(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Make ``schema`` the table's declared schema."""
    version = spark.read.schema("version long").json(_folder(path)).agg(F.max("version")).first()[0] if path_exists(spark, _folder(path)) else 0
    row = spark.range(1).select(F.lit((version or 0) + 1).cast("long").alias("version"), F.lit(schema.json()).alias("columns"))
    row.coalesce(1).write.mode("append").json(_folder(path))
