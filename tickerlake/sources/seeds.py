"""Reference data delivered as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "enforceSchema": False}


def _typed(name: str, kind: T.DataType) -> F.Column:
    """The text of a field as its declared type; an empty field is null, any other text that isn't of the type fails."""
    text = F.nullif(F.col(f"`{name}`"), F.lit(""))
    if isinstance(kind, T.StringType):
        return text.alias(name)
    if isinstance(kind, T.BooleanType):
        known = F.when(text.isin("true", "false"), text == "true")
        wrong = F.raise_error(F.concat(F.lit(f"{name} is neither true nor false: "), text)).cast("boolean")
        return F.when(text.isNull(), None).when(text.isin("true", "false"), known).otherwise(wrong).alias(name)
    return text.cast(kind).alias(name)


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file with a header line as a typed table.

    Columns are matched by name, in whatever order the file has them.  Values
    arrive exactly, white space, quotes and line breaks included.  A missing
    column fails at once; a record with too few or too many fields fails when
    the rows are read.
    """
    header = spark.read.options(**_OPTIONS).csv(path).columns
    missing = sorted(set(schema.fieldNames()) - set(header))
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    texts = T.StructType([T.StructField(c, T.StringType()) for c in header])
    rows = spark.read.options(**_OPTIONS, mode="FAILFAST").schema(texts).csv(path)
    return rows.select(*(_typed(f.name, f.dataType) for f in schema.fields))
