"""Batch readers for the raw sales tables, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from storepulse.schemas import (PURCHASE_FEED_SCHEMA, PURCHASES_SCHEMA,
                                TILL_DROPS_SCHEMA)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """The sales feed with its nine-column schema (no inference)."""
    return spark.read.schema(PURCHASES_SCHEMA).parquet(path)


def read_till_drops(spark: SparkSession, path: str) -> DataFrame:
    """Raw till landing lines, every cell as text."""
    return spark.read.schema(TILL_DROPS_SCHEMA).parquet(path)


def read_purchase_feed(spark: SparkSession, path: str) -> DataFrame:
    """Sale messages as a bounded table (the streaming reader is separate)."""
    return spark.read.schema(PURCHASE_FEED_SCHEMA).parquet(path)


def ingest_transactions(source: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Conform any DataFrame to the nine-column sales schema.

    ``mapping`` renames source columns to schema names; every schema column is
    then cast to its type, so a source with text cells or wider ints works.
    Times become text without the fraction of a second.
    """
    mapping = mapping or {}
    cols = []
    for field in PURCHASES_SCHEMA.fields:
        src = next((k for k, v in mapping.items() if v == field.name), field.name)
        value = F.col(src)
        if field.name == "timestamp" and isinstance(source.schema[src].dataType,
                                                    (TimestampType, TimestampNTZType)):
            value = F.date_format(value, "yyyy-MM-dd HH:mm:ss")
        cols.append(value.cast(field.dataType).alias(field.name))
    return source.select(*cols)
