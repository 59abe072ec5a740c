"""Standard spellings, customer retention, cross-sell and the merged ledger on made-up sales."""

import os

from storepulse import jobs
from storepulse.schemas import PURCHASES_SCHEMA


def sale(n, customer="Mia", category="Toys", time="2025-01-05 09:00:00", transaction="T1"):
    return (n, transaction, customer, "Hill", category, 1.0, 1, time, "cash")


def test_jobs_keep_their_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ledger = jobs.sales_ledger(spark, folder)
    known = jobs.purchases(spark, folder).select("transaction_id").union(
        spark.read.parquet(folder + "/purchase_feed.parquet").select("transaction_id")).distinct()
    assert ledger.where("source <> 'till_drops'").count() == known.count()
    assert ledger.groupBy("transaction_id").count().where("count > 1 and transaction_id is not null").count() == 0
    text = jobs.standardize_sales_text(spark, folder)
    assert text.count() == jobs.purchases(spark, folder).count() and text.schema.names == PURCHASES_SCHEMA.names
    sizes = jobs.customer_retention(spark, folder).where("months_since = 0")
    assert sizes.where("active_customers <> cohort_size").count() == 0
    cells = jobs.category_cross_sell(spark, folder)
    assert cells.where("share <= 0 or share > 1").count() == 0
    rejected = jobs.till_quarantine_summary(spark, folder)
    assert rejected.count() > 0 and rejected.where("landing_day is null").count() == 0
    messages = jobs.ingest_feed_transactions(spark, folder)
    assert messages.schema.names == PURCHASES_SCHEMA.names
    assert messages.where("timestamp is not null").count() == jobs.enrich.with_event_time(messages).where(
        "event_time is not null").count()
