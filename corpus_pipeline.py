"""Turn a table of raw documents into packed training batches, in five stages.

Each stage reads all that the one before kept; ``run`` writes every result as
Parquet under the session's shared checkpoint folder and reads it again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import line_templates, mixing, near_duplicates, packing, quality
from tickerlake.llm.workspace import Workspace, released_after


def _with_text(docs: DataFrame, row: DataFrame) -> DataFrame:
    """The columns of ``docs`` from the struct ``row``, with the new text and its length."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return row.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject, and lines that recur on a host."""
    return _with_text(docs, quality.judged(docs).where("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, and documents of which no word is left."""
    left = line_templates.drop_recurring_lines(docs)
    return _with_text(docs, left.where((F.col("n_dropped") == 0) | F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates.

    Rows are told apart by their place in the stored table, not by doc_id, which may repeat.
    """
    placed = docs.withColumn("_place", F.monotonically_increasing_id())
    groups = near_duplicates.near_duplicates(placed.select(F.col("_place").alias("doc_id"), "text"))
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_place"))
    return placed.join(dropped, "_place", "left_anti").select(*docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight asks; a document may come up to three times."""
    return mixing.mixed_rows(mixing.mix_sources(docs)).select(*docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents into batches of similar length."""
    packed = packing.pack(docs)
    places = ["length", "padded_length", "batch", "slot"]
    return packed.select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c not in places), *places)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mixing", source_mixing),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    space = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        with released_after():
            docs = space.keep(stage(spark, docs, sf_dir))
    return docs
