"""A few made-up sales with worked-out results of the analyses."""

import pytest

from storepulse.operators import enrich, summaries
from storepulse.schemas import PURCHASES_SCHEMA

# Made up for the tests: equal revenues, a repeated row, a sale of nothing, missing values
# and an unreadable time.  Revenues in order: 20, 20, 8, 30, 30, 0, 12, none, 100.
SALES = [
    (1, "S1", "Mia", "Harbor", "Toys", 10.0, 2, "2025-03-03 09:00:00", "cash"),
    (2, "S2", "Noor", "Harbor", "Books", 5.0, 4, "2025-03-08 10:00:00", "credit_card"),
    (3, "S3", "Mia", "Hill", "Books", 8.0, 1, "2025-03-09 11:00:00", "debit_card"),
    (4, "S4", "Omar", "Hill", "Toys", 30.0, 1, "2025-04-01 12:00:00", "credit_card"),
    (4, "S4", "Omar", "Hill", "Toys", 30.0, 1, "2025-04-01 12:00:00", "credit_card"),
    (5, "S5", "Noor", "Harbor", "Toys", 12.5, 0, "2025-04-02 13:00:00", "cash"),
    (6, "S6", None, "Hill", None, 6.0, 2, "2025-04-05 14:00:00", "cash"),
    (7, "S7", "Omar", None, "Books", None, 1, "2025-04-07 15:00:00", "debit_card"),
    (8, "S8", "Mia", "Harbor", "Toys", 100.0, 1, "unknown", "credit_card"),
]


@pytest.fixture(scope="module")
def tx(spark):
    return enrich.enrich_transactions(spark.createDataFrame(SALES, PURCHASES_SCHEMA))


def _by(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_revenue_by_category_and_region(tx):
    assert _by(summaries.revenue_by_category(tx), "category", "total_revenue") == {
        "Toys": 180.0, "Books": 28.0, None: 12.0}
    assert _by(summaries.revenue_by_region(tx), "region", "total_revenue") == {
        "Harbor": 140.0, "Hill": 80.0, None: None}


def test_monthly_trend(tx):
    got = {r.month: (r.total_revenue, r.transaction_count) for r in summaries.monthly_trend(tx).collect()}
    assert (got["2025-03"], got["2025-04"]) == ((48.0, 3), (72.0, 5))


def test_payment_averages_and_gap(tx):
    assert _by(summaries.payment_summary(tx), "payment_method", "avg_revenue") == {
        "credit_card": 45.0, "debit_card": 8.0, "cash": 10.67}
    gap = summaries.payment_gap(tx).first()
    assert (gap.difference, gap.higher) == (34.33, "credit_card")


def test_weekend_gap_keeps_its_sign(tx):
    gap = summaries.weekend_gap(tx).first()  # 40 / 3 against 180 / 5
    assert (gap.weekday_avg, gap.weekend_avg, gap.difference, gap.higher) == (36.0, 13.33, -22.67, "Weekday")


def test_pivot(tx):
    got = {r.region: (r.revenue_by_category, r.no_category_revenue)
           for r in summaries.region_category_pivot(tx).collect()}
    assert got == {"Harbor": ({"Toys": 120.0, "Books": 20.0}, None),
                   "Hill": ({"Toys": 60.0, "Books": 8.0}, 12.0), None: ({"Books": None}, None)}


def test_a_huge_price_keeps_every_row(spark):
    row = (9, "S9", "Mia", "Harbor", "Toys", 1e15, 1, "2025-03-03 09:00:00", "cash")
    tx = enrich.enrich_transactions(spark.createDataFrame(SALES + [row], PURCHASES_SCHEMA))
    assert tx.count() == 10
    assert _by(summaries.revenue_by_region(tx), "region", "total_revenue")["Harbor"] == 1e15 + 140


def test_categories_that_differ_in_case_keep_their_columns(spark):
    rows = [(n, f"S{n}", "Mia", "Hill", category, float(n), 1, "2025-03-03 09:00:00", "cash")
            for n, category in enumerate(["Apparel", "apparel", "region"], start=1)]
    tx = enrich.enrich_transactions(spark.createDataFrame(rows, PURCHASES_SCHEMA))
    wide = summaries.wide_pivot(summaries.region_category_pivot(tx)).first().asDict()
    assert wide == {"region": "Hill", "Apparel": 1.0, "apparel (2)": 2.0, "region (2)": 3.0,
                    "no_category_revenue": None}
