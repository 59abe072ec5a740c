"""Stages of the corpus pipeline: functions of (spark, documents, folder).

The folder holds the tables labels and benchmark, which two stages read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import bpe, decontaminate, line_dedup, quality, simhash
from storepulse.llm.columns import broadcast_if_small, free_name


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the text labelled good finds too perplexing."""
    return quality.keep_good(documents, _table(spark, folder, "labels").filter("quality = 1"))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat earlier ones; every document stays, if need be with less text."""
    shorter = line_dedup.without_repeated_lines(documents)
    return shorter.withColumns({name: F.length("text").cast("long")
                                for name in documents.columns if name == "n_chars"})


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Fingerprints of three-word shingles link at three or fewer differing bits.
    Documents without an id can't be grouped and stay.  Rows that share an id
    but not their group stay too: an id can't tell which of them is the copy.
    """
    groups = simhash.near_duplicates(documents, shingle_words=3, radius=3)
    repeats = (groups.groupBy("doc_id").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
               .filter("low = high and low <> doc_id").select("doc_id"))
    return documents.join(broadcast_if_small(repeats), "doc_id", "left_anti").select(documents.columns)


def drop_benchmark_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of a benchmark item."""
    return decontaminate.decontaminate(documents, _table(spark, folder, "benchmark"))


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add every document's token ids, packed as little-endian unsigned 32-bit integers."""
    ids = free_name(documents, "token_ids")
    return documents.withColumn(ids, bpe.encoder(spark, bpe.load_codec())(F.col("text")))
