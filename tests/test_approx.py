"""Approximate queries stay within their stated error against exact answers."""

import os
import random

from pyspark.sql import functions as F

from storepulse import jobs


def test_unique_customers_within_ten_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    est = {r.region: r.approx_unique_customers
           for r in jobs.approx_unique_customers_by_region(spark, folder).collect()}
    exact = {r.region: r.unique_customers for r in jobs.score_region_health(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for region, n in exact.items():
        assert abs(est[region] - n) <= 0.1 * n, (region, est[region], n)


def test_revenue_quantiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    revenues = sorted(r.revenue for r in jobs.enriched(spark, folder)
                      .where(F.col("revenue").isNotNull()).select("revenue").collect())
    n = len(revenues)
    for r in jobs.approx_revenue_quantiles(spark, folder).collect():
        assert r.revenue_cut in revenues
        lo = revenues.index(r.revenue_cut) + 1
        hi = n - revenues[::-1].index(r.revenue_cut)
        target = r.probability * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, r


def _positions(rows, key):
    ordered = sorted(rows, key=key)
    return {row["customer"]: i + 1 for i, row in enumerate(ordered)}
