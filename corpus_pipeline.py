"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes (spark, documents, folder) and returns a DataFrame.  It is
written as Parquet under the session's checkpoint folder and read again as the
next stage's documents, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.llm import stages
from storepulse.session import materialize

STAGES = [
    ("quality classifier", stages.keep_good_documents),
    ("line dedup", stages.drop_repeated_lines),
    ("SimHash near-dedup", stages.drop_near_duplicates),
    ("benchmark decontamination", stages.drop_benchmark_documents),
    ("byte-level BPE encoding and decoding", stages.encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    documents = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        documents = materialize(stage(spark, documents, folder), "corpus-stage")
    return documents
