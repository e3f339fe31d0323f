"""Storage layout of one lakehouse and its writers.

Layout under a root folder::

    bronze/<dataset>/ingestion_date=YYYY-MM-DD/      gzip JSON, append-only
    silver/<table>/<partition>=YYYY-MM-DD/           Parquet, upserted by partition
    gold/<table>/                                     Parquet, fully rebuilt
    quarantine/<dataset>/execution_date=.../load=.../ JSON, replaced per load
    staging/<unique>/                                 write-once scratch copies
    manifests/<name>/                                 JSON run summaries

The root must be on storage every executor can reach.  :func:`session_root`
derives it from the session's ``spark.checkpoint.dir`` (the shared folder a
cluster names for lineage cuts) and only invents a local folder when the
session runs in local mode and none is configured.
"""

import hashlib
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None  # sessions without a local SparkContext (Spark Connect) only have the setting


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return master.startswith("local")


def session_root(spark: SparkSession, name: str = "tickerlake") -> str:
    """A fresh lakehouse root for one run, under the session's shared checkpoint folder."""
    base = _checkpoint_dir(spark)
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        base = tempfile.mkdtemp(prefix="tickerlake-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Lakehouse:
    """Paths of one lakehouse root."""

    root: str

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Lakehouse":
        return cls(session_root(spark))

    def bronze(self, dataset: str) -> str:
        return f"{self.root}/bronze/{dataset}"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def quarantine(self, dataset: str) -> str:
        return f"{self.root}/quarantine/{dataset}"

    def manifest(self, name: str) -> str:
        return f"{self.root}/manifests/{name}"

    def staging(self, label: str) -> str:
        return f"{self.root}/staging/{label}-{uuid.uuid4().hex[:12]}"


def catalog_suffix(lake: Lakehouse) -> str:
    """Ending of database names that is unique to one lakehouse root (a hash of its full path)."""
    return hashlib.sha1(lake.root.rstrip("/").encode()).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path``, on whatever storage it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Full rebuild of a Parquet table: replaces data and schema."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
