"""Till landing lines: headers dropped, bad lines quarantined, re-sent files once."""

from pyspark.sql import functions as F

from storepulse.schemas import TILL_DROPS_SCHEMA
from storepulse.sources import till_drops

HEADER = ["id", "transaction_id", "customer", "region", "category", "unit_price", "quantity",
          "timestamp", "payment_method"]


def line(file, no, cells):
    return (file, no, *cells)


def test_ingest_validates_and_deduplicates(spark, tmp_path):
    # Landing lines made up for the test, including a re-sent copy of one file.
    good = ["100", "T000000000100", "Ann", "North", "Books", " 12.50 ", "3", "2025-01-02 10:00:00", "cash"]
    rows = [
        line("landing/2025-01-02/till-001-1.csv", 1, HEADER),
        line("landing/2025-01-02/till-001-1.csv", 2, good),
        line("landing/2025-01-02/till-001-1.csv", 3, ["101", "T1", "Bo", "N", "B", "12,50", "1",
                                                      "2025-01-02 10:00:00", "cash"]),
        line("landing/2025-01-02/till-001-1.csv", 4, ["102", "T2", "Cy", "N", "B", "$3.00", "1",
                                                      "2025-01-02 10:00:00", "cash"]),
        line("landing/2025-01-02/till-001-1.csv", 5, ["103", "T3", "Di", "N", "B", "3.5", "two",
                                                      "2025-01-02 10:00:00", "cash"]),
        line("landing/2025-01-02/till-001-1.csv", 6, ["104", "T4", "Ed", "N", "B", "3.5", "2",
                                                      "2025-01-02T10:00:00", None]),
        line("landing/2025-01-02/till-001-1.csv", 7, ["10x", "T5", "Fi", "N", "B", "3.5", "2",
                                                      "2025-01-02 10:00:00", "cash"]),
        line("landing/2025-01-02/till-001-1.csv", 8, ["105", "T6", None, None, None, "-4.25", "-1",
                                                      "2025-01-02 11:00:00", None]),
        line("landing/2025-01-02/till-001-1.csv", 9, ["106", "T7", "Gus", "N", "B", "1.23456", "1",
                                                      "2025-01-02 11:00:00", "cash"]),
        line("landing/2025-01-02/till-001-1.csv", 10, ["107", "T8", "Hal", "N", "B", "2.0", "3.0",
                                                       "2025-01-02 11:00:00", "cash"]),
        line("landing/2025-01-02/till-001-1-resend.csv", 1, HEADER),
        line("landing/2025-01-02/till-001-1-resend.csv", 2, good),
    ]
    lines = spark.createDataFrame(rows, TILL_DROPS_SCHEMA)
    quarantine = str(tmp_path / "quarantine")
    out = till_drops.ingest_till_drops(lines, quarantine)
    got = {r.id: r for r in out.collect()}
    assert set(got) == {100, 105}
    first = got[100]
    # Of the two copies the first delivery's is kept, though the re-sent file sorts before it.
    assert (first.unit_price, first.quantity, first.timestamp, first.file_name, first.line_no) == \
        (12.5, 3, "2025-01-02 10:00:00", "landing/2025-01-02/till-001-1.csv", 2)
    assert (got[105].unit_price, got[105].quantity, got[105].customer) == (-4.25, -1, None)
    reasons = {r.line_no: r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons == {3: "bad_price", 4: "bad_price", 5: "bad_quantity", 6: "bad_timestamp",
                       7: "bad_id", 9: "bad_price", 10: "bad_quantity"}
    assert out.schema["id"].dataType.simpleString() == "bigint"
    assert out.groupBy("id").count().where(F.col("count") > 1).count() == 0
