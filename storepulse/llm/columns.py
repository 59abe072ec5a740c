"""Column functions over Arrow batches, for work that Python libraries do."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text or list elements that a function gets at once, unless one text alone is longer.
MOST_BYTES = 4 << 20

#: Bytes of a batch between Spark and its Python workers.  Both hold several
#: copies of a batch, and Spark's own limit is sixteen times as high.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def runs(column: pa.Array, most_bytes: int = MOST_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts or lists into runs of limited size, so that long ones don't add up.

    Structs are measured by their first field.
    """
    sized = column.field(0) if pa.types.is_struct(column.type) else column
    nested = pa.types.is_list(sized.type)
    lengths = pc.list_value_length(sized) if nested else pc.binary_length(sized)
    start, size = 0, 0
    for at, length in enumerate(pc.fill_null(lengths, 0).to_pylist()):
        if size and size + length > most_bytes:
            yield column[start:at]
            start, size = at, 0
        size += length
    if start < len(column):
        yield column[start:]


def column_function(work: Callable[[list], list], arrow_type: pa.DataType, spark_type: str,
                    most_bytes: int = MOST_BYTES):
    """A Spark column function that applies ``work`` to lists of values.

    ``work`` returns one value for each it gets, in the same order, and gets
    ``most_bytes`` at once unless one value alone is longer.  The
    session's batches are limited to BATCH_BYTES unless it sets its own limit.
    """
    spark = SparkSession.active()
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [pa.array(work(part.to_pylist()), arrow_type) for part in runs(column, most_bytes)]
            yield pa.concat_arrays(parts) if parts else pa.array([], arrow_type)
            parts.clear()
            pa.default_memory_pool().release_unused()  # workers live on after their task

    apply.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, spark_type)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table doesn't have yet, whatever the case of its letters."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_digest() -> Column:
    """A short value that stands for a row's text; a null text has its own."""
    return F.coalesce(F.sha2("text", 256), F.lit(""))


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark a narrow table for broadcasting if it has few rows, else leave the join to Spark."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
