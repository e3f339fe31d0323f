"""Extract request manifests: watch-list tickers cut into ordered chunks with their Bronze target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import conform_ticker
from tickerlake.operators import ordering

BRONZE_MARKET_TARGET = "bronze/market_data/ingestion_date="


def request_chunks(lists: DataFrame, chunk_size: int) -> DataFrame:
    """(list_id, chunk_no, target, tickers) for the ticker side of every watch list.

    Entries are ordered by position (then entry id); chunk c holds ordinals
    c*k .. c*k+k-1 and the last chunk may be short.  Tickers are conformed;
    repeats and nulls are kept.  The ordinal comes from bucketed numbering, so
    a very long list is numbered by many tasks, and each array holds at most
    ``chunk_size`` items.
    """
    if chunk_size <= 0:
        raise ValueError("chunk size must be positive")
    tickers = lists.where(F.col("side") == "ticker")
    numbered = ordering.group_ordinal(tickers, ["list_id"], "position", "entry_id")
    chunked = numbered.withColumn("chunk_no", ordering.chunk_number(F.col("_ordinal"), chunk_size))
    grouped = chunked.groupBy("list_id", "chunk_no").agg(
        F.min("list_date").alias("list_date"),
        F.sort_array(F.collect_list(F.struct("_ordinal", conform_ticker("value").alias("t")))).alias("_items"),
    )
    return grouped.select(
        "list_id", "chunk_no",
        F.concat(F.lit(BRONZE_MARKET_TARGET), F.date_format("list_date", "yyyy-MM-dd")).alias("target"),
        F.transform("_items", lambda x: x["t"]).alias("tickers"),
    )


def render_documents(chunks: DataFrame) -> DataFrame:
    """One JSON request document per chunk: ``{"target": ..., "records": [...]}``."""
    return chunks.select(
        "list_id", "chunk_no",
        F.to_json(F.struct(F.col("target"), F.col("tickers").alias("records"))).alias("document"),
    )
