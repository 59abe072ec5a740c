"""Exact money helpers against Python's decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal

from storepulse.functions.money import (exact_line_revenue, line_revenue,
                                        money_mean, per_unit, share_pct)


def _half_up(x: Decimal, places: str = "0.01") -> float:
    return float(x.quantize(Decimal(places), rounding=ROUND_HALF_UP))


def test_line_revenue_equals_decimal_product(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(4000):
        digits = rnd.choice([2, 2, 3, 4])
        price = round(rnd.uniform(-50, 3000), digits)
        rows.append((price, rnd.choice([-3, 0, 1, 2, 3, 7, 50, 499])))
    # Half-cent products, where a double product alone could round either way.
    rows += [(1.005, 1), (-1.005, 1), (6.5025, 2), (0.125, 1), (2.675, 1), (1.115, 3),
             (10.0005, 10), (None, 3), (2.5, None), (0.0, 5), (1e12, 3)]
    df = spark.createDataFrame(rows, "p double, q int").select(
        "p", "q", line_revenue("p", "q").alias("fast"), exact_line_revenue("p", "q").alias("exact"))
    for r in df.collect():
        if r.p is None or r.q is None:
            assert r.fast is None and r.exact is None
            continue
        want = _half_up(Decimal(repr(r.p)) * r.q)
        assert r.exact == want, r
        assert r.fast == want, r


def test_mean_and_ratio_round_half_away_from_zero(spark):
    rows = [(1, 2), (-1, 2), (3, 2), (5, 10), (-5, 10), (7, 3), (0, 4), (10, 0), (None, 3),
            (123456789, 1000), (-15, 2)]
    df = spark.createDataFrame(rows, "c long, n long").select(
        "c", "n", money_mean("c", "n").alias("m"), share_pct("c", "n").alias("pct"))
    for r in df.collect():
        if r.c is None or r.n == 0:
            assert r.m is None and r.pct is None
            continue
        assert r.m == _half_up(Decimal(r.c) / r.n / 100), r
        assert r.pct == _half_up(Decimal(100) * r.c / r.n), r


def test_per_unit(spark):
    rows = [(10.0, 3), (-10.0, 3), (0.05, 2), (-0.05, 2), (1.0, 0), (None, 2), (5.0, None),
            (12.34, -4)]
    df = spark.createDataFrame(rows, "r double, q int").select(
        "r", "q", per_unit("r", "q").alias("u"))
    for r in df.collect():
        if r.r is None or r.q is None or r.q == 0:
            assert r.u is None
        else:
            assert r.u == _half_up(Decimal(repr(r.r)) / r.q), r
