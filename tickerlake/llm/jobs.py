"""One job for each corpus operator over the stored ``documents`` table; each returns its full result."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import embedding_neighbours, licenses, line_templates, mixing, near_duplicates, packing, personal_data, quality, sharding, token_counts


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose word shingles are 75 % alike or more."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir))


def _joined(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate personal data and secrets in every document."""
    found = personal_data.find_personal_data(_documents(spark, tables_dir))
    count = lambda kind: F.coalesce(F.size(F.filter("base", lambda s: s["kind"] == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")
    text = lambda column: F.coalesce(_joined(column), F.lit(""))
    return found.select("row.doc_id", *map(count, personal_data.KINDS), F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))


def document_token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Count the tokens of every document; the vocabulary file defaults to the one in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_documents(spark, tables_dir), token_counts.vocabulary(model_file))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its own text and by lines that recur on its host."""
    return quality.quality_verdicts(_documents(spark, tables_dir))


def recurring_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across the corpus."""
    return line_templates.drop_recurring_lines(_documents(spark, tables_dir)).select("row.doc_id", "text", "n_lines", "n_dropped")


def hilbert_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 16 shards of equal row counts along a Hilbert curve over their metadata."""
    placed = sharding.hilbert_order(_documents(spark, tables_dir))
    return placed.select("row.doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of documents of similar length, with the least padding that twelve buckets allow."""
    return packing.pack(_documents(spark, tables_dir)).select("row.doc_id", "length", "padded_length", "batch", "slot")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document, with place and coverage."""
    return licenses.scan_licenses(_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of sources takes from every document."""
    plan = mixing.mix_sources(_documents(spark, tables_dir))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).cast("long").alias("taken"), "shards")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings of the same label whose cosine is 0.93 or more."""
    return embedding_neighbours.near_duplicate_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
