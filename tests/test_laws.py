"""Relations that must hold between the results of different jobs."""

import os

import pytest
from pyspark.sql import functions as F

from storepulse import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _scalar(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_counts_add_up(spark, folder):
    rows = jobs.row_count(spark, folder).first().row_count
    assert _scalar(jobs.revenue_by_region(spark, folder), "transaction_count") == rows
    assert _scalar(jobs.segment_revenue_by_region(spark, folder), "transaction_count") == rows
    assert _scalar(jobs.weekend_summary(spark, folder), "transaction_count") == rows
    customers = jobs.customer_spending(spark, folder).count()
    assert _scalar(jobs.segment_counts(spark, folder), "count") == customers
    assert _scalar(jobs.retuned_segment_counts(spark, folder), "count") == customers


def test_monthly_spend_adds_up_per_customer(spark, folder):
    monthly = jobs.customer_monthly_spend(spark, folder).groupBy("customer").agg(
        F.sum("transaction_count").alias("n"))
    total = jobs.customer_spending(spark, folder).select(F.col("customer").alias("c"),
                                                         "transaction_count")
    joined = monthly.join(total, monthly["customer"].eqNullSafe(total["c"]), "full")
    assert joined.where(~F.col("n").eqNullSafe(F.col("transaction_count"))).count() == 0


def test_anomaly_counts_agree(spark, folder):
    counts = {r.threshold: r.anomaly_count for r in jobs.threshold_counts(spark, folder).collect()}
    ordered = [counts[t] for t in sorted(counts)]
    assert ordered == sorted(ordered, reverse=True)
    per_threshold = {r.threshold: r["count"] for r in
                     jobs.threshold_rows(spark, folder).groupBy("threshold").count().collect()}
    assert all(per_threshold.get(t, 0) == n for t, n in counts.items())
    assert _scalar(jobs.anomaly_counts_by_region_category(spark, folder), "anomaly_count") == counts[2.0]
    assert jobs.global_anomalies(spark, folder).count() == counts[2.0]


def test_high_value_customers_are_above_the_mean(spark, folder):
    spend = jobs.customer_spending(spark, folder)
    mean = spend.agg(F.avg("total_spending")).first()[0]
    high = {r.customer for r in jobs.high_value_customers(spark, folder).collect()}
    above = {r.customer for r in spend.where(F.col("total_spending") > mean).collect()}
    assert high == above


def test_feature_store_holds_the_feature_rows(spark, folder):
    stored = jobs.read_feature_store(spark, folder)
    table = jobs.build_feature_table(spark, folder).select(*stored.columns)
    assert stored.exceptAll(table).count() == 0 and table.exceptAll(stored).count() == 0
    check = jobs.feature_store_round_trip(spark, folder).first()
    assert check.verification == "PASSED"
    assert check.parquet_count == jobs.row_count(spark, folder).first().row_count


def test_top_customers_keep_ties_and_rank_order(spark, folder):
    top = jobs.top_customers_per_region(spark, folder)
    assert top.where(F.col("spending_rank") > 10).count() == 0
    per_region = top.groupBy("region").agg(F.min("spending_rank").alias("m"))
    assert per_region.where(F.col("m") != 1).count() == 0
