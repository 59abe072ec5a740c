"""The corpus jobs: each reads its whole table from a folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import (bpe, decontaminate, line_dedup, quality, quality_rules, secrets, shingle_join,
                            simhash, wordpiece)
from storepulse.session import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of their decoding.

    The digests let two runs, or two tokenizer builds, be compared without
    keeping the ids.
    """
    round_trip = bpe.round_trip(spark, bpe.load_codec())
    decoded = _table(spark, folder, "documents").select("doc_id", round_trip("text").alias("trip"))
    decoded = decoded.select("doc_id", "trip.*")
    return decoded.select(
        "doc_id", bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id.

    Fingerprints of three-word shingles link at three or fewer differing bits.
    """
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten-word windows of benchmark items."""
    found = decontaminate.find_benchmark_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"),
                        lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under a model of the documents labelled good, and the verdict."""
    trusted = _table(spark, folder, "labels").filter("quality = 1")
    return quality.classify(_table(spark, folder, "documents"), trusted)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's id and its text without lines that repeat earlier ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(documents)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document.

    ``spans`` lists all as kind:start:end.  ``base_sha256`` is a digest of the
    same list for assigned values, access keys and hexadecimal strings alone.
    """
    found = secrets.scan_versions(_table(spark, folder, "documents"), fresh_dir(spark, "secret-ledger"))
    base = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"], span["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def document_rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether simple rules keep it.

    Very short and very repetitive documents fail at once; the rest meets the
    cascade of quality rules.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *quality_rules.MEASURES, failed.alias("base_failed"),
                         (~failed & F.col("rejected_by").isNull()).alias("kept"))


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of greedy longest-match pieces of every document, for budgeting tokens."""
    pieces = bpe.read_ranks(bpe.default_rank_file())
    count = wordpiece.piece_counter(spark, pieces, bpe.SPLIT_PATTERN)
    return _table(spark, folder, "documents").select("doc_id", count("text").alias("n_pieces"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document whose four-word shingles agree by at least 85 percent."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"))
