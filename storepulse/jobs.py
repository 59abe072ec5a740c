"""Named jobs: each reads the tables in a folder and returns its result.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that must also leave a
table behind (a deduplicated table, a quarantine, the feature store, stream
sinks) write it under a fresh folder from :func:`storepulse.session.fresh_dir`
and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import (anomalies, approx, customers, enrich, features, quality, rfm,
                                  returning, scoring, standardize, summaries, timeseries, windows)
from storepulse.session import fresh_dir, materialize
from storepulse.sources import feature_store, till_drops
from storepulse.streaming import feed
from storepulse.sources.tables import (ingest_transactions, read_purchase_feed,
                                       read_purchases, read_till_drops, table_path)


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_purchases(spark, table_path(folder, "purchases"))


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_transactions(purchases(spark, folder))


def feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    return features.build_feature_table(enriched(spark, folder))


# Raw-feed quality -----------------------------------------------------------

def row_count(spark, folder):
    """Rows of the sales feed, repeats included."""
    return quality.row_count(purchases(spark, folder))


def purchase_quality_profile(spark, folder):
    """Per column: rows, NULLs and exact distinct values."""
    return quality.quality_profile(purchases(spark, folder))


def dedupe_purchases(spark, folder):
    """Write the one-row-per-transaction sales table and return it."""
    out = fresh_dir(spark, "deduplicated_purchases")
    quality.dedupe_purchases(purchases(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def invalid_purchase_rows(spark, folder):
    """Write unusable sale rows with their first reason to a quarantine table."""
    out = fresh_dir(spark, "purchase_quarantine")
    quality.invalid_purchase_rows(purchases(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def enrich_transactions(spark, folder):
    """Sale rows with revenue and parsed sale time."""
    return enriched(spark, folder)


def ingest_till_drops(spark, folder):
    """Typed, validated, de-duplicated sales from till landing lines."""
    lines = read_till_drops(spark, table_path(folder, "till_drops"))
    return till_drops.ingest_till_drops(lines, fresh_dir(spark, "till_quarantine"))


# Row-level features ---------------------------------------------------------

def build_feature_table(spark, folder):
    return feature_rows(spark, folder)


def revenue_per_unit(spark, folder):
    out = features.revenue_per_unit(enriched(spark, folder))
    return out.select("id", "transaction_id", "region", "category", "revenue", "quantity",
                      "revenue_per_unit")


def day_type(spark, folder):
    return features.day_type(enriched(spark, folder)).select(
        "id", "transaction_id", "event_time", "revenue", "day_type")


def drill_down(spark, folder):
    return features.drill_down(enriched(spark, folder), "Metro Central")


# Grouped summaries -----------------------------------------------------------

def summary_statistics(spark, folder):
    return summaries.summary_statistics(enriched(spark, folder))


def revenue_by_category(spark, folder):
    return summaries.revenue_by_category(enriched(spark, folder))


def revenue_by_region(spark, folder):
    return summaries.revenue_by_region(enriched(spark, folder))


def monthly_trend(spark, folder):
    return summaries.monthly_trend(enriched(spark, folder))


def payment_summary(spark, folder):
    return summaries.payment_summary(enriched(spark, folder))


def payment_cohorts(spark, folder):
    return summaries.payment_cohorts(enriched(spark, folder), ("credit_card", "cash"))


def payment_gap(spark, folder):
    return summaries.payment_gap(enriched(spark, folder), "credit_card", "cash")


def weekend_summary(spark, folder):
    return summaries.weekend_summary(enriched(spark, folder))


def weekend_gap(spark, folder):
    return summaries.weekend_gap(enriched(spark, folder))


def avg_unit_revenue(spark, folder):
    return summaries.avg_unit_revenue(enriched(spark, folder))


def customer_spending(spark, folder):
    return summaries.customer_spending(enriched(spark, folder))


def customer_value_class(spark, folder):
    """Customers classed against the mean customer total.

    The per-customer table is written once so the cut-off and the rows read
    it instead of aggregating the sales twice.
    """
    spending = materialize(summaries.customer_spending(enriched(spark, folder)), "customer-spending")
    return summaries.customer_value_class(spending)


def high_value_customers(spark, folder):
    return summaries.high_value_customers(customer_value_class(spark, folder))


def high_quantity_counts(spark, folder):
    return summaries.high_quantity_counts(feature_rows(spark, folder))


def high_quantity_crosstab(spark, folder):
    return summaries.high_quantity_crosstab(feature_rows(spark, folder))


def monthly_revenue_by_region(spark, folder):
    return timeseries.monthly_revenue_by_region(enriched(spark, folder))


def customer_monthly_spend(spark, folder):
    return timeseries.customer_monthly_spend(enriched(spark, folder))


def weekday_hour_revenue(spark, folder):
    return timeseries.weekday_hour_revenue(feature_rows(spark, folder))


def region_monthly_running_revenue(spark, folder):
    return timeseries.region_monthly_running_revenue(enriched(spark, folder))


def rolling_7day_revenue_by_region(spark, folder):
    return timeseries.rolling_7day_revenue_by_region(enriched(spark, folder))


def payment_mix_by_region(spark, folder):
    return timeseries.payment_mix_by_region(enriched(spark, folder))


def category_share_by_region(spark, folder):
    return timeseries.category_share_by_region(enriched(spark, folder))


# Windows and rankings ----------------------------------------------------------

def window_analytics(spark, folder):
    return windows.window_analytics(enriched(spark, folder))


def top_n_per_group(spark, folder):
    out = windows.top_n_per_group(enriched(spark, folder), n=2, by="region")
    return out.select("region", "id", "transaction_id", "customer", "revenue", "revenue_rank")


def purchase_change(spark, folder):
    return windows.purchase_change(enriched(spark, folder))


def category_price_rank(spark, folder):
    return windows.category_price_rank(summaries.avg_unit_revenue(enriched(spark, folder)))


def top_category_per_region(spark, folder):
    return windows.top_category_per_region(category_price_rank(spark, folder))


def top_customers_per_region(spark, folder):
    return windows.top_customers_per_region(enriched(spark, folder), n=10)


# RFM -------------------------------------------------------------------------------

def segment_customers(spark, folder):
    return rfm.segment_customers(enriched(spark, folder))


def marketing_actions(spark, folder):
    return rfm.marketing_actions(segment_customers(spark, folder))


def segment_counts(spark, folder):
    return rfm.segment_counts(segment_customers(spark, folder))


def rfm_retuned(spark, folder):
    return rfm.rfm_retuned(segment_customers(spark, folder))


def retuned_segment_counts(spark, folder):
    return rfm.segment_counts(rfm_retuned(spark, folder), "retuned_segment")


def segment_changes(spark, folder):
    return rfm.segment_changes(rfm_retuned(spark, folder))


def segment_revenue_by_region(spark, folder):
    tx = enriched(spark, folder)
    return rfm.segment_revenue_by_region(tx, rfm.segment_customers(tx))


def segments_by_month_end(spark, folder):
    return rfm.segments_by_month_end(enriched(spark, folder))


# Anomalies -------------------------------------------------------------------------

def revenue_moments(spark, folder):
    return anomalies.revenue_moments(enriched(spark, folder))


def detect_anomalies(spark, folder):
    return anomalies.detect_anomalies(enriched(spark, folder))


def global_anomalies(spark, folder):
    return anomalies.global_anomalies(enriched(spark, folder))


def threshold_counts(spark, folder):
    return anomalies.threshold_counts(enriched(spark, folder))


def threshold_rows(spark, folder):
    return anomalies.threshold_rows(enriched(spark, folder))


def threshold_comparison(spark, folder):
    return anomalies.threshold_comparison(enriched(spark, folder), old=2.0, new=1.5)


def anomaly_counts_by_region_category(spark, folder):
    return anomalies.anomaly_counts_by_region_category(enriched(spark, folder))


# Region health -----------------------------------------------------------------

def score_region_health(spark, folder):
    return scoring.score_region_health(enriched(spark, folder))


def region_health_by_month(spark, folder):
    return scoring.region_health_by_month(enriched(spark, folder))


# Approximate ---------------------------------------------------------------------

def approx_unique_customers_by_region(spark, folder):
    return approx.approx_unique_customers_by_region(enriched(spark, folder))


def approx_revenue_quantiles(spark, folder):
    return approx.approx_revenue_quantiles(enriched(spark, folder))


def approx_rfm_scores(spark, folder):
    """RFM scores; the customer values are written once because three tile plans read them."""
    values = materialize(rfm.rfm_values(enriched(spark, folder)), "rfm-values")
    return approx.approx_rfm_scores(values)


# Feature store ----------------------------------------------------------------------

def _write_store(spark, folder) -> tuple[DataFrame, str]:
    table = feature_rows(spark, folder)
    # The store replaces its dataset on every write; the folder is new to this
    # run, so the replacement never touches data the run did not make.
    path = fresh_dir(spark, "feature_store")
    feature_store.write_partitioned(table, path, ("region",), mode="overwrite")
    return table, path


def feature_store_round_trip(spark, folder):
    """Write the feature store, read it back and compare the row counts."""
    table, path = _write_store(spark, folder)
    restored = feature_store.read_partitioned(spark, path)
    return feature_store.verify_round_trip(table, restored)


def read_feature_store(spark, folder):
    """Write the feature store, then list its stored rows read with the schema."""
    _, path = _write_store(spark, folder)
    return feature_store.read_partitioned(spark, path).select(
        "transaction_id", "customer", "category", "revenue", "event_time", "region")


def till_quarantine_summary(spark, folder):
    """Rejected till lines per landing day and reason."""
    lines = read_till_drops(spark, table_path(folder, "till_drops"))
    return till_drops.quarantine_summary(till_drops.typed_till_lines(lines))


def region_category_pivot(spark, folder):
    """Revenue of every region for all categories; also written as a wide table."""
    pivot = materialize(summaries.region_category_pivot(enriched(spark, folder)), "pivot")
    summaries.wide_pivot(pivot).write.parquet(fresh_dir(spark, "region_category_wide"))
    return pivot


def ingest_feed_transactions(spark, folder):
    """The sale messages in the layout of the sales feed, one row per message."""
    source = read_purchase_feed(spark, table_path(folder, "purchase_feed"))
    return ingest_transactions(source, {"event_id": "id", "event_time": "timestamp"})


def standardize_sales_text(spark, folder):
    """The sales feed with one spelling for every customer, region, category and payment method."""
    return standardize.standardize(purchases(spark, folder))


def customer_retention(spark, folder):
    """How many of the customers won in each month come back in later months."""
    rows = standardize.standardize(purchases(spark, folder).select("customer", "timestamp"), {"customer": " "})
    return customers.customer_retention(enrich.with_event_time(rows))


def category_cross_sell(spark, folder):
    """How many customers buy from two categories, and how much likelier than others."""
    rows = purchases(spark, folder).select("customer", "category")
    return customers.category_cross_sell(standardize.standardize(rows, {"customer": " ", "category": " "}))


def customer_basket_drift(spark, folder):
    """How every customer's mix of categories changes from one quarter to the next."""
    rows = purchases(spark, folder).select("id", "transaction_id", "customer", "category", "timestamp")
    spellings = {column: standardize.spellings(rows, column) for column in ("customer", "category")}
    return customers.customer_basket_drift(enrich.with_event_time(quality.dedupe_purchases(rows)), spellings)


def predict_returning_customers(spark, folder):
    """Every customer's chance to buy again within 90 days; the check on the latest 90 is written as a table."""
    rows = standardize.standardize(purchases(spark, folder).select("customer", "timestamp"), {"customer": " "})
    tx = materialize(enrich.with_event_time(rows).select("customer", "event_time"), "customer-purchases")
    scored = materialize(returning.returning_customers(tx), "returning-customers")
    returning.prediction_quality(scored).write.parquet(fresh_dir(spark, "returning_quality"))
    return scored.select("customer", "returned", "return_score")


def sales_ledger(spark, folder):
    """One table of all sales, from the feed, the messages and the till files, each transaction once."""
    feed_rows = quality.dedupe_purchases(purchases(spark, folder))
    messages = read_purchase_feed(spark, table_path(folder, "purchase_feed"))
    message_rows = ingest_transactions(feed.current_messages(messages),
                                       {"event_id": "id", "event_time": "timestamp"})
    till_rows = till_drops.ingest_till_drops(read_till_drops(spark, table_path(folder, "till_drops")),
                                             fresh_dir(spark, "ledger_quarantine"))
    out = fresh_dir(spark, "sales_ledger")
    quality.merge_sources({"purchases": feed_rows, "purchase_feed": message_rows,
                           "till_drops": till_rows}).write.parquet(out)
    return spark.read.parquet(out)


# Message stream ---------------------------------------------------------------------

def _land(spark, folder, store) -> DataFrame:
    """Land the messages that ``store`` hasn't got yet; return all it has."""
    query = feed.land_feed(feed.read_feed_stream(spark, table_path(folder, "purchase_feed")),
                           store, f"{store}/_checkpoint")
    query.awaitTermination()
    return feed.read_landed(spark, store)


# Each stream job takes the folder of its store.  Called again with the same
# folder, it goes on where it stopped; without one it starts a new store.

def stream_feed_to_store(spark, folder, store=None):
    """Land the message stream and upsert it into the sales table."""
    store = store or fresh_dir(spark, "sales_stream")
    _land(spark, folder, store)
    return feed.compact(spark, store)


def stream_hourly_region_revenue(spark, folder, store=None):
    """Hourly revenue per region from first-arriving, on-time messages.

    Late messages are written to a table beside the store's messages.
    """
    store = store or fresh_dir(spark, "hourly_stream")
    messages = _land(spark, folder, store)
    feed.late_messages(messages).write.parquet(fresh_dir(spark, "late_messages"))
    return feed.hourly_region_revenue(messages)


def stream_late_messages(spark, folder, store=None):
    """Messages that the hourly revenue leaves out as late, with their delay."""
    return feed.late_messages(_land(spark, folder, store or fresh_dir(spark, "late_stream")))


def stream_customer_totals(spark, folder, store=None):
    """Customer totals over each transaction's current message."""
    store = store or fresh_dir(spark, "customer_totals_stream")
    _land(spark, folder, store)
    return feed.totals_by_customer(feed.compact(spark, store))


def stream_anomaly_alerts(spark, folder, store=None):
    """Alerts for arriving messages against historical revenue statistics."""
    store = store or fresh_dir(spark, "alert_stream")
    moments = anomalies.revenue_moments(enriched(spark, folder)).first()
    alerts = feed.anomaly_alerts(_land(spark, folder, store), moments["mean_revenue"],
                                 moments["stddev_revenue"])
    return feed.append_alerts(alerts, store)


def lab_full_run(spark, folder):
    """Every analysis in sequence, one report row (rows, fingerprint) each."""
    from storepulse import lab
    return lab.lab_full_run(spark, folder)
