"""Ingest of till landing files: text lines to typed, validated sales rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.time import parse_sale_time
from storepulse.schemas import PURCHASE_COLUMNS

ID_SHAPE = r"^[0-9]+$"
PRICE_SHAPE = r"^-?[0-9]+(\.[0-9]{1,4})?$"
QUANTITY_SHAPE = r"^-?[0-9]+$"


def _trimmed(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def is_header() -> Column:
    """True for a header line: every one of the nine cells holds its column name."""
    cond = F.lit(True)
    for c in PURCHASE_COLUMNS:
        cond = cond & F.coalesce(F.col(c) == F.lit(c), F.lit(False))
    return cond


def typed_till_lines(lines: DataFrame) -> DataFrame:
    """Data lines (headers dropped) with typed cells and a rejection reason.

    After trimming white space: id must be ASCII digits fitting a bigint;
    unit_price an optional '-', digits and at most 4 decimals; quantity an
    optional '-' and digits fitting an int; timestamp a valid
    ``yyyy-MM-dd HH:mm:ss`` time.  ``reason`` names the first failed check
    and is NULL for a valid line.
    """
    data = lines.where(~is_header())
    t = {c: _trimmed(c) for c in ("id", "unit_price", "quantity", "timestamp")}
    typed = data.select(
        "file_name", "line_no",
        F.when(t["id"].rlike(ID_SHAPE), t["id"].try_cast("bigint")).alias("id"),
        "transaction_id", "customer", "region", "category",
        F.when(t["unit_price"].rlike(PRICE_SHAPE), t["unit_price"].try_cast("double"))
        .alias("unit_price"),
        F.when(t["quantity"].rlike(QUANTITY_SHAPE), t["quantity"].try_cast("int"))
        .alias("quantity"),
        t["timestamp"].alias("timestamp"),
        "payment_method",
        parse_sale_time(t["timestamp"]).alias("_time"),
        F.col("id").alias("raw_id"), F.col("unit_price").alias("raw_unit_price"),
        F.col("quantity").alias("raw_quantity"), F.col("timestamp").alias("raw_timestamp"))
    reason = (F.when(F.col("id").isNull(), "bad_id")
              .when(F.col("unit_price").isNull(), "bad_price")
              .when(F.col("quantity").isNull(), "bad_quantity")
              .when(F.col("_time").isNull(), "bad_timestamp"))
    return typed.withColumn("reason", reason).drop("_time")


def quarantined_lines(typed: DataFrame) -> DataFrame:
    """Rejected lines with their location, reason and raw cells."""
    return typed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "raw_id", "transaction_id", "customer", "region",
        "category", "raw_unit_price", "raw_quantity", "raw_timestamp", "payment_method")


def accepted_sales(typed: DataFrame) -> DataFrame:
    """Valid lines, one per id: the first delivery's.

    A file named ``...-resend.csv`` repeats lines of an earlier one under the
    same ids, so its lines come last; then the smallest (file_name, line_no) wins.
    """
    rest = [c for c in PURCHASE_COLUMNS if c != "id"]
    resent = F.coalesce(F.col("file_name").endswith("-resend.csv"), F.lit(False))
    first = F.min(F.struct(resent.alias("resent"), "file_name", "line_no", *rest)).alias("first")
    kept = typed.where(F.col("reason").isNull()).groupBy("id").agg(first)
    return kept.select("id", *[F.col(f"first.{c}").alias(c) for c in rest],
                       F.col("first.file_name").alias("file_name"),
                       F.col("first.line_no").alias("line_no"))


def quarantine_summary(typed: DataFrame) -> DataFrame:
    """Rejected lines per landing day, taken from the file name, and reason."""
    day = F.regexp_extract("file_name", r"^landing/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return (typed.where(F.col("reason").isNotNull())
            .groupBy(day.try_cast("date").alias("landing_day"), "reason")
            .agg(F.count("*").alias("rejected_lines")))


def ingest_till_drops(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Typed sales rows from till lines; rejected lines go to quarantine.

    When ``quarantine_path`` is given the rejected lines are written there as
    Parquet (appending, so earlier quarantined batches are kept).
    """
    typed = typed_till_lines(lines)
    if quarantine_path:
        quarantined_lines(typed).write.mode("append").parquet(quarantine_path)
    return accepted_sales(typed)
