"""Enrichment: revenue and parsed sale time on every sale row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.money import line_revenue
from storepulse.functions.time import SALE_TIME_FORMAT, parse_sale_time


def with_revenue(df: DataFrame) -> DataFrame:
    """Add ``revenue`` = unit_price x quantity, exact, rounded to cents."""
    return df.withColumn("revenue", line_revenue("unit_price", "quantity"))


def with_event_time(df: DataFrame, fmt: str = SALE_TIME_FORMAT,
                    strict: bool = False) -> DataFrame:
    """Add ``event_time`` parsed from the ``timestamp`` text.

    Text that is not a valid ``yyyy-MM-dd HH:mm:ss`` time gives NULL, or an
    error with ``strict=True``.  Non-string input (already a timestamp) is
    used as it is.
    """
    ts = df.schema["timestamp"].dataType.simpleString()
    if ts != "string":
        return df.withColumn("event_time", F.col("timestamp").cast("timestamp"))
    if fmt != SALE_TIME_FORMAT:
        parsed = F.to_timestamp("timestamp", fmt) if strict else \
            F.try_to_timestamp(F.col("timestamp"), F.lit(fmt))
        return df.withColumn("event_time", parsed)
    return df.withColumn("event_time", parse_sale_time("timestamp", strict=strict))


def enrich_transactions(purchases: DataFrame) -> DataFrame:
    """Every sale row, unchanged, plus ``revenue`` and ``event_time``.

    These are the enriched rows every analysis starts from; repeated rows are
    kept, so counts reflect the feed as delivered.
    """
    return purchases.withColumns({
        "revenue": line_revenue("unit_price", "quantity"),
        "event_time": parse_sale_time("timestamp"),
    })
