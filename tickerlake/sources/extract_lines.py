"""Extracts as they arrive: folders of JSON text, one record per line, partitioned by ingestion day.

A line is either typed in full or not at all.  One broken payload must not fail
the load, lose its neighbours or slip through half read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MALFORMED = "malformed"
_BROKEN = "_broken_record"


def read_extract_lines(spark: SparkSession, path: str, schema: T.StructType, partition_column: str = "ingestion_date") -> DataFrame:
    """Every line as a row of ``schema``, with quarantine_reason and payload.

    A line is malformed if it isn't one complete JSON object, or if a value
    doesn't fit its column's type.  It then keeps its whole text in
    ``payload`` and the day of its folder; all other columns are null.  Missing,
    null and blank fields are no fault of the line.
    """
    lines = spark.read.schema(T.StructType([T.StructField("value", T.StringType()), schema[partition_column]])).text(path)
    parsed = F.from_json("value", T.StructType([*schema.fields, T.StructField(_BROKEN, T.StringType())]),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN})
    rows = lines.select("value", partition_column, parsed.alias("record"))
    # only lines with white space around their braces need the costlier pattern
    bare = F.startswith("value", F.lit("{")) & F.endswith("value", F.lit("}"))
    whole = bare | F.regexp_like("value", F.lit(r"(?s)^\s*\{.*\}\s*$"))
    sound = F.coalesce(whole & F.col("record").isNotNull() & F.col(f"record.{_BROKEN}").isNull(), F.lit(False))
    columns = [F.when(sound, F.col(f"record.{f.name}")).alias(f.name) if f.name != partition_column else F.col(partition_column) for f in schema.fields]
    return rows.select(*columns, F.when(~sound, MALFORMED).alias("quarantine_reason"), F.when(~sound, F.col("value")).alias("payload"))
