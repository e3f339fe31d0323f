"""Tables that are replaced together or not at all.

A run writes its candidates into folders of their own version.  Adding one
small record to the list of published versions then moves every table at once;
until that record exists, readers keep the last published version, however
many candidates a failed or stopped run left behind.  The named catalog views
look the version up whenever they are read.  Superseded versions stay on
storage, to be removed by its retention rules.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.sources.lakehouse import path_exists

_RECORD = "sequence long, version string, execution_time string, tables array<string>"


class PublishedTables:
    """A group of tables under one root folder that share a published version."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark, self.root, self.database = spark, root.rstrip("/"), database

    @property
    def _list(self) -> str:
        return f"{self.root}/published_versions"

    def new_version(self) -> str:
        return f"run-{uuid.uuid4().hex}"

    def stage(self, df: DataFrame, name: str, version: str) -> DataFrame:
        """Write a candidate beside the published table and return it as stored."""
        path = f"{self.root}/{name}/version={version}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def _newest(self):
        if not path_exists(self.spark, self._list):
            return None
        records = self.spark.read.schema(_RECORD).json(self._list)
        return records.agg(F.max_by(F.struct("sequence", "version", "tables"), "sequence").alias("x")).first()["x"]

    def publish(self, names: list[str], version: str, execution_time: str) -> None:
        """Make the candidates of ``version`` the published tables, all in one step."""
        newest = self._newest()
        record = [((newest["sequence"] if newest else 0) + 1, version, execution_time, names)]
        self.spark.createDataFrame(record, _RECORD).coalesce(1).write.mode("append").json(self._list)
        if self.database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
            for name in names:
                self._name(name, version)

    def _name(self, name: str, version: str) -> None:
        columns = ", ".join(f"`{c}`" for c in self.spark.read.parquet(f"{self.root}/{name}/version={version}").columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT {columns} FROM parquet.`{self.root}/{name}` "
                       f"WHERE version = (SELECT max_by(version, sequence) FROM json.`{self._list}`)")

    def read(self, name: str) -> DataFrame | None:
        """The published table, or None if none ever was."""
        newest = self._newest()
        if newest is None or name not in newest["tables"]:
            return None
        return self.spark.read.parquet(f"{self.root}/{name}/version={newest['version']}")
