"""The message stream survives stops, restarts and a failed batch."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.schemas import PURCHASE_FEED_SCHEMA, PURCHASES_SCHEMA


@pytest.fixture(scope="module")
def split_feed(spark, data_dir, tmp_path_factory):
    """The sf0.001 message table cut into arrival-ordered files, as a landing folder."""
    src = os.path.join(data_dir, "sf0.001")
    folder = tmp_path_factory.mktemp("feed")
    msgs = spark.read.parquet(os.path.join(src, "purchase_feed.parquet"))
    parts = msgs.withColumn("part", F.ntile(4).over(Window.orderBy("arrived_at", "event_id")))
    paths = []
    for k in range(1, 5):
        piece = str(folder / f"piece{k}")
        parts.where(F.col("part") == k).drop("part").coalesce(1).write.parquet(piece)
        paths.append(piece)
    return src, paths


def _stage(paths, landing, upto):
    """Move the first ``upto`` pieces into the landing folder as single files."""
    for k, piece in enumerate(paths[:upto], start=1):
        target = os.path.join(landing, f"purchase_feed-{k:03d}.parquet")
        if not os.path.exists(target):
            part = next(f for f in os.listdir(piece) if f.endswith(".parquet"))
            os.link(os.path.join(piece, part), target)


def _messages(spark, rows):
    """Made-up messages from (event_id, arrived_at, transaction_id, unit_price, event_time)."""
    return spark.createDataFrame(rows, "event_id long, arrived string, transaction_id string, "
                                       "unit_price double, sold string").select(
        "event_id", F.col("arrived").cast("timestamp_ntz").alias("arrived_at"), "transaction_id",
        F.lit("Ada").alias("customer"), F.lit("North").alias("region"), F.lit("Toys").alias("category"),
        "unit_price", F.lit(1).alias("quantity"), F.col("sold").cast("timestamp_ntz").alias("event_time"),
        F.lit("cash").alias("payment_method")).select(PURCHASE_FEED_SCHEMA.names)


def _folder(spark, tmp_path, *batches):
    """A table folder whose purchase_feed is a folder of part files, and historical sales."""
    folder = tmp_path / "tables"
    for rows in batches:
        _messages(spark, rows).coalesce(1).write.mode("append").parquet(str(folder / "purchase_feed.parquet"))
    sales = [(n, f"T{n}", "Ada", "North", "Toys", float(10 + n % 3), 1, "2026-01-01 10:00:00", "cash")
             for n in range(30)]
    spark.createDataFrame(sales, PURCHASES_SCHEMA).write.mode("overwrite").parquet(
        str(folder / "purchases.parquet"))
    return str(folder)


ON_TIME = (1, "2026-01-02 10:00:00", "A", 10.0, "2026-01-02 09:30:00")
EARLIER = (2, "2026-01-02 09:45:00", "A", 11.0, "2026-01-02 09:30:00")
LATE = (3, "2026-01-04 10:00:01", "B", 12.0, "2026-01-03 10:00:00")
STREAM_JOBS = [jobs.stream_feed_to_store, jobs.stream_hourly_region_revenue, jobs.stream_late_messages,
               jobs.stream_customer_totals, jobs.stream_anomaly_alerts]


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_an_empty_feed_gives_an_empty_table(spark, tmp_path, job):
    assert job(spark, _folder(spark, tmp_path, [])).collect() == []


def test_only_late_messages(spark, tmp_path):
    folder = _folder(spark, tmp_path, [LATE])
    assert jobs.stream_hourly_region_revenue(spark, folder).collect() == []
    late = jobs.stream_late_messages(spark, folder).collect()
    assert [(r.transaction_id, r.delay_seconds, r.revenue) for r in late] == [("B", 86401, 12.0)]
    assert jobs.stream_anomaly_alerts(spark, folder).collect() == []


def test_alerts_are_appended_once(spark, tmp_path):
    store = str(tmp_path / "store")
    folder = _folder(spark, tmp_path, [ON_TIME, (4, "2026-01-02 10:00:00", "C", 500.0, None)])
    for _ in range(2):
        alerts = jobs.stream_anomaly_alerts(spark, folder, store)
        assert [(r.transaction_id, r.revenue) for r in alerts.collect()] == [("C", 500.0)]
    assert spark.read.parquet(store + "/alerts").count() == 1


def test_an_unfinished_snapshot_is_ignored(spark, tmp_path):
    store = str(tmp_path / "store")
    folder = _folder(spark, tmp_path, [ON_TIME])
    jobs.stream_feed_to_store(spark, folder, store)
    _folder(spark, tmp_path, [EARLIER, LATE])
    # What a killed compaction leaves: a folder that no commit names.
    os.makedirs(store + "/sales/upto-1-killed")
    table = jobs.stream_feed_to_store(spark, folder, store)
    assert sorted((r.transaction_id, r.event_id) for r in table.collect()) == [("A", 1), ("B", 3)]
