"""Explicit schemas of the raw sales tables and of derived tables."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType,
                               TimestampType)

# The nine columns of a sale line as the sales feed delivers it.
PURCHASES_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("transaction_id", StringType()),
    StructField("customer", StringType()),
    StructField("region", StringType()),
    StructField("category", StringType()),
    StructField("unit_price", DoubleType()),
    StructField("quantity", IntegerType()),
    StructField("timestamp", StringType()),
    StructField("payment_method", StringType()),
])

PURCHASE_COLUMNS = [f.name for f in PURCHASES_SCHEMA.fields]

ENRICHED_SCHEMA = StructType(PURCHASES_SCHEMA.fields + [
    StructField("revenue", DoubleType()),
    StructField("event_time", TimestampType()),
])

FEATURE_SCHEMA = StructType(ENRICHED_SCHEMA.fields + [
    StructField(name, IntegerType())
    for name in ("hour", "day", "dayofweek", "month",
                 "is_weekend", "is_high_value", "high_quantity")
])

# Till landing files: every cell arrives as text.
TILL_DROPS_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
] + [StructField(name, StringType()) for name in PURCHASE_COLUMNS])

# Sale messages from the stream, in arrival order.
PURCHASE_FEED_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("arrived_at", TimestampNTZType()),
    StructField("transaction_id", StringType()),
    StructField("customer", StringType()),
    StructField("region", StringType()),
    StructField("category", StringType()),
    StructField("unit_price", DoubleType()),
    StructField("quantity", IntegerType()),
    StructField("event_time", TimestampNTZType()),
    StructField("payment_method", StringType()),
])
