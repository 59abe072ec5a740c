"""Sale-time parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Exactly four-digit year, two-digit fields, one space: other shapes are rejected
# before the calendar check so no lenient parse can accept them.
SALE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_time(text: Column | str = "timestamp", strict: bool = False) -> Column:
    """Parse sale-time text written exactly as ``yyyy-MM-dd HH:mm:ss``.

    The date and time must exist on the calendar (no 02-30, no hour 24).  The
    value is read as wall-clock time in the session time zone.  Any other text
    gives NULL; with ``strict=True`` it raises instead.
    """
    text = _col(text)
    if strict:
        return F.to_timestamp(text, SALE_TIME_FORMAT)
    return F.when(text.rlike(SALE_TIME_SHAPE),
                  F.try_to_timestamp(text, F.lit(SALE_TIME_FORMAT)))


def month_label(ts: Column | str = "event_time") -> Column:
    """Calendar month of a time as ``yyyy-MM`` (NULL for a NULL time)."""
    return F.date_format(_col(ts), "yyyy-MM")


def is_weekend(ts: Column | str = "event_time") -> Column:
    """True on Saturday and Sunday, NULL for a NULL time."""
    return F.dayofweek(_col(ts)).isin(1, 7)
