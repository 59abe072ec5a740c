"""Edge cases: empty input, ties, tiny groups, zero divisors, NULLs, odd text."""

import itertools
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from storepulse.operators import (enrich,
                                  summaries)
from storepulse.schemas import PURCHASES_SCHEMA


def rows_df(spark, rows):
    return enrich.enrich_transactions(spark.createDataFrame(rows, PURCHASES_SCHEMA))


def sale(i, customer="C", region="R", category="K", price=10.0, qty=1,
         ts="2025-01-01 10:00:00", pay="cash"):
    return (i, f"T{i:03d}", customer, region, category, price, qty, ts, pay)


def test_malformed_times_are_null_or_raise_when_strict(spark):
    # Deliberately malformed sale times, made up for the test.
    bad = ["2025-02-30 10:00:00", "2025-01-05 24:00:00", "2025-01-05T10:00:00",
           "2025-01-05 10:00:00.250", "2025-01-05", "05/01/2025 16:25", "", "unknown",
           " 2025-01-05 10:00:00", None]
    tx = rows_df(spark, [sale(i, ts=t) for i, t in enumerate(bad)] + [sale(99)])
    got = {r.id: r.event_time for r in tx.collect()}
    assert all(got[i] is None for i in range(len(bad)))
    assert got[99] is not None
    strict = enrich.with_event_time(spark.createDataFrame([sale(1, ts="2025-13-01 00:00:00")],
                                                          PURCHASES_SCHEMA), strict=True)
    with pytest.raises(PySparkException):
        strict.collect()


def test_missing_cohort_counts_as_zero_and_missing_pivot_cell_is_null(spark):
    tx = rows_df(spark, [sale(1, pay="credit_card", region="X", category="a"),
                         sale(2, pay="credit_card", region="Y", category="b")])
    gap = summaries.payment_gap(tx).first()
    assert (gap.avg_b, gap.difference, gap.higher) == (0.0, 10.0, "credit_card")
    wide = summaries.wide_pivot(summaries.region_category_pivot(tx))
    cells = {r.region: (r.a, r.b) for r in wide.collect()}
    assert cells == {"X": (10.0, None), "Y": (None, 10.0)}
