"""The full analysis run: every analysis over the sales table, in sequence.

The enriched rows are written once and read by every analysis.  They are written
as the search for each customer's previous purchase leaves them: the sales of a
customer lie together, so totals per customer are formed before anything is
shuffled.  The report has one row per analysis with its status, row count and a
fingerprint, which changes whenever any value of the result changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import (anomalies, approx, customers, enrich, features, quality, rfm,
                                  scoring, standardize, summaries, timeseries, windows)
from storepulse.session import fresh_dir, materialize
from storepulse.sources import feature_store
from storepulse.sources.tables import read_purchases, table_path


def analyses(purchases: DataFrame) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The analyses in run order, each a thunk producing its result."""
    spark = purchases.sparkSession
    # Means and deviations depend on the order of the rows in their last digits, so they are taken in the feed's order.
    feed = enrich.enrich_transactions(purchases)
    with_previous = materialize(windows.previous_purchase(feed), "enriched")
    tx = with_previous.drop("prev_revenue")
    store = fresh_dir(spark, "feature_store")
    feat = features.build_feature_table(tx)
    spending = materialize(summaries.customer_spending(tx), "customer-spending")
    shared: dict[str, DataFrame] = {}

    def segments() -> DataFrame:
        if "seg" not in shared:
            shared["seg"] = rfm.segment_customers(tx)
        return shared["seg"]

    def retuned() -> DataFrame:
        return rfm.rfm_retuned(segments())

    def round_trip() -> DataFrame:
        feature_store.write_partitioned(feat, store)
        return feature_store.verify_round_trip(feat, feature_store.read_partitioned(spark, store))

    def spelled_alike() -> DataFrame:
        return standardize.standardize(tx.select("customer", "category", "event_time"),
                                       {"customer": " ", "category": " "})

    def avg_unit() -> DataFrame:
        return summaries.avg_unit_revenue(tx)

    return [
        ("row_count", lambda: quality.row_count(purchases)),
        ("purchase_quality_profile", lambda: quality.quality_profile(purchases)),
        ("invalid_purchase_rows", lambda: quality.invalid_purchase_rows(purchases)),
        ("dedupe_purchases", lambda: quality.dedupe_purchases(purchases)),
        ("enrich_transactions", lambda: tx),
        ("summary_statistics", lambda: summaries.summary_statistics(feed)),
        ("revenue_by_category", lambda: summaries.revenue_by_category(tx)),
        ("revenue_by_region", lambda: summaries.revenue_by_region(tx)),
        ("region_category_pivot", lambda: summaries.region_category_pivot(tx).withColumn(
            "revenue_by_category", F.array_sort(F.map_entries("revenue_by_category")))),
        ("drill_down", lambda: features.drill_down(tx)),
        ("monthly_trend", lambda: summaries.monthly_trend(tx)),
        ("payment_summary", lambda: summaries.payment_summary(tx)),
        ("window_analytics", lambda: windows.window_analytics(with_previous)),
        ("top_n_per_group", lambda: windows.top_n_per_group(tx)),
        ("build_feature_table", lambda: feat),
        ("segment_customers", segments),
        ("detect_anomalies", lambda: anomalies.detect_anomalies(feed)),
        ("revenue_moments", lambda: anomalies.revenue_moments(feed)),
        ("global_anomalies", lambda: anomalies.global_anomalies(feed)),
        ("revenue_per_unit", lambda: features.revenue_per_unit(tx)),
        ("avg_unit_revenue", avg_unit),
        ("category_price_rank", lambda: windows.category_price_rank(avg_unit())),
        ("top_category_per_region", lambda: windows.top_category_per_region(
            windows.category_price_rank(avg_unit()))),
        ("payment_cohorts", lambda: summaries.payment_cohorts(tx)),
        ("payment_gap", lambda: summaries.payment_gap(tx)),
        ("day_type", lambda: features.day_type(tx)),
        ("weekend_summary", lambda: summaries.weekend_summary(tx)),
        ("weekend_gap", lambda: summaries.weekend_gap(tx)),
        ("purchase_change", lambda: windows.purchase_change(with_previous)),
        ("customer_spending", lambda: spending),
        ("customer_value_class", lambda: summaries.customer_value_class(spending)),
        ("high_value_customers", lambda: summaries.high_value_customers(
            summaries.customer_value_class(spending))),
        ("threshold_counts", lambda: anomalies.threshold_counts(feed)),
        ("threshold_rows", lambda: anomalies.threshold_rows(feed)),
        ("marketing_actions", lambda: rfm.marketing_actions(segments())),
        ("high_quantity_counts", lambda: summaries.high_quantity_counts(feat)),
        ("high_quantity_crosstab", lambda: summaries.high_quantity_crosstab(feat)),
        ("segment_counts", lambda: rfm.segment_counts(segments())),
        ("rfm_retuned", retuned),
        ("retuned_segment_counts", lambda: rfm.segment_counts(retuned(), "retuned_segment")),
        ("segment_changes", lambda: rfm.segment_changes(retuned())),
        ("threshold_comparison", lambda: anomalies.threshold_comparison(feed)),
        ("score_region_health", lambda: scoring.score_region_health(tx)),
        ("anomaly_counts_by_region_category",
         lambda: anomalies.anomaly_counts_by_region_category(feed)),
        ("segment_revenue_by_region", lambda: rfm.segment_revenue_by_region(tx, segments())),
        ("monthly_revenue_by_region", lambda: timeseries.monthly_revenue_by_region(tx)),
        ("customer_monthly_spend", lambda: timeseries.customer_monthly_spend(tx)),
        ("weekday_hour_revenue", lambda: timeseries.weekday_hour_revenue(feat)),
        ("top_customers_per_region", lambda: windows.top_customers_per_region(tx)),
        ("region_monthly_running_revenue", lambda: timeseries.region_monthly_running_revenue(tx)),
        ("rolling_7day_revenue_by_region", lambda: timeseries.rolling_7day_revenue_by_region(tx)),
        ("payment_mix_by_region", lambda: timeseries.payment_mix_by_region(tx)),
        ("category_share_by_region", lambda: timeseries.category_share_by_region(tx)),
        ("region_health_by_month", lambda: scoring.region_health_by_month(tx)),
        ("segments_by_month_end", lambda: rfm.segments_by_month_end(tx)),
        ("approx_unique_customers_by_region", lambda: approx.approx_unique_customers_by_region(tx)),
        ("approx_revenue_quantiles", lambda: approx.approx_revenue_quantiles(feed)),
        ("approx_rfm_scores", lambda: approx.approx_rfm_scores(
            materialize(rfm.rfm_values(tx), "rfm-values"))),
        ("standardize_sales_text", lambda: standardize.standardize(tx.select(purchases.columns))),
        ("customer_retention", lambda: customers.customer_retention(spelled_alike())),
        ("category_cross_sell", lambda: customers.category_cross_sell(spelled_alike())),
        ("feature_store_round_trip", round_trip),
        ("read_feature_store", lambda: feature_store.read_partitioned(spark, store)),
    ]


def fingerprint(result: DataFrame) -> tuple[int, str]:
    """Row count and content hash of a result.

    Every column is hashed on its own and the hashes are added up, so neither
    the order of rows nor the pairing of values between repeated rows matters.
    """
    plain = result.toDF(*[f"c{at}" for at in range(len(result.columns))])
    sums = [F.sum(F.xxhash64(F.lit(at), F.col(name)).cast("decimal(38,0)"))
            for at, name in enumerate(plain.columns)]
    rows, *hashes = plain.agg(F.count("*"), *sums).first()
    return rows, f"{sum(int(value or 0) for value in hashes) % 2**64:016x}"


def full_run(purchases: DataFrame) -> DataFrame:
    """Run the analyses one after another and report each in a row.

    A step that fails is reported with its error; the others still run.
    """
    report = []
    for step, (name, build) in enumerate(analyses(purchases), start=1):
        try:
            report.append((step, name, "done", *fingerprint(build()), None))
        except Exception as error:
            report.append((step, name, "failed", None, None, str(error).split("\n")[0]))
    return purchases.sparkSession.createDataFrame(
        report, "step int, analysis string, status string, rows long, fingerprint string, error string")


def lab_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """The full run over ``<folder>/purchases.parquet``."""
    return full_run(read_purchases(spark, table_path(folder, "purchases")))
