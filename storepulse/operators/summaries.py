"""Grouped revenue summaries, pivots, cohort comparisons and customer spending.

Every summary is a hash aggregate keyed on exact text (case, spacing and
Unicode form count, NULL is a group of its own).  Money is summed as exact
decimals and rounded half away from zero once at the end; means are exact
quotients of that sum and the non-NULL count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.money import (cents, from_cents, money_mean,
                                        money_sum, share_pct)
from storepulse.functions.time import month_label
from storepulse.operators.features import day_type as add_day_type
from storepulse.operators.features import revenue_per_unit

SHARED_MEASURES = ("total_revenue", "avg_revenue", "transaction_count", "units_sold")


def _partials(revenue: str = "revenue") -> list[Column]:
    return [money_sum(revenue).alias("_sum"),
            F.count(revenue).alias("_n"),
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("quantity").alias("units_sold")]


def _finish(measures: Sequence[str]) -> list[Column]:
    out = {
        "total_revenue": from_cents("_sum").alias("total_revenue"),
        "avg_revenue": money_mean("_sum", "_n").alias("avg_revenue"),
        "transaction_count": F.col("transaction_count"),
        "units_sold": F.col("units_sold"),
    }
    return [out[m] for m in measures]


def grouped_summary(tx: DataFrame, by: Sequence[str],
                    measures: Sequence[str] = SHARED_MEASURES) -> DataFrame:
    """The shared measures per group of the ``by`` columns.

    total_revenue: exact sum of revenue, rounded to cents (NULL without
    revenue); avg_revenue: exact mean of non-NULL revenue, rounded likewise;
    transaction_count: rows, repeats included; units_sold: sum of non-NULL
    quantities.  Partial aggregates combine map-side before the shuffle, so a
    hot key costs one partial row per input partition.
    """
    return tx.groupBy(*by).agg(*_partials()).select(*by, *_finish(measures))


def revenue_by_category(tx: DataFrame) -> DataFrame:
    """Shared measures per product category."""
    return grouped_summary(tx, ["category"])


def revenue_by_region(tx: DataFrame) -> DataFrame:
    """Shared measures per store region."""
    return grouped_summary(tx, ["region"])


def monthly_trend(tx: DataFrame) -> DataFrame:
    """Total revenue and sale count per ``yyyy-MM`` month of the sale time.

    Rows without a time form the NULL month; months without sales are absent.
    """
    return grouped_summary(tx.withColumn("month", month_label("event_time")), ["month"],
                           ["total_revenue", "transaction_count"])


def payment_summary(tx: DataFrame) -> DataFrame:
    """Average and total revenue and sale count per exact payment method."""
    return grouped_summary(tx, ["payment_method"],
                           ["avg_revenue", "total_revenue", "transaction_count"])


def payment_cohorts(tx: DataFrame, methods: Sequence[str] = ("credit_card", "cash")) -> DataFrame:
    """payment_summary restricted to the listed methods (exact match).

    The IN filter is applied before the aggregate and reaches the scan.
    """
    return payment_summary(tx.where(F.col("payment_method").isin(list(methods))))


def region_category_pivot(tx: DataFrame) -> DataFrame:
    """A row per region with a map from every exact category to its revenue total.

    Sales without a category are summed in ``no_category_revenue``.  A map
    keeps apart categories that differ in case only, which column names can't.
    """
    cells = tx.groupBy("region", "category").agg(from_cents(money_sum("revenue")).alias("_total"))
    entry = F.when(F.col("category").isNotNull(), F.struct("category", "_total"))
    return cells.groupBy("region").agg(
        F.map_from_entries(F.collect_list(entry)).alias("revenue_by_category"),
        F.max(F.when(F.col("category").isNull(), F.col("_total"))).alias("no_category_revenue"))


def wide_pivot(pivot: DataFrame) -> DataFrame:
    """The pivot with one column per category; a missing entry is NULL.

    Column names that differ in case only, or equal another column's, get a
    number, in the order of the categories.
    """
    found = pivot.select(F.explode(F.map_keys("revenue_by_category")).alias("name")).distinct()
    names, taken = {}, {"region", "no_category_revenue"}
    for category in sorted(row["name"] for row in found.collect()):
        name, number = category, 1
        while name.lower() in taken:
            number += 1
            name = f"{category} ({number})"
        taken.add(name.lower())
        names[category] = name
    return pivot.select("region", *[
        F.try_element_at("revenue_by_category", F.lit(category)).alias(name)
        for category, name in names.items()], "no_category_revenue")


def avg_unit_revenue(tx: DataFrame) -> DataFrame:
    """Unweighted mean of per-row revenue_per_unit for each (region, category).

    The per-row ratios are already rounded to cents; their mean is exact and
    rounded again.  NULL when the pair has no ratio.
    """
    rows = revenue_per_unit(tx).select(
        "region", "category", cents("revenue_per_unit").alias("rpu"))
    return (rows.groupBy("region", "category")
            .agg(F.sum("rpu").alias("_s"), F.count("rpu").alias("_n"))
            .select("region", "category", money_mean("_s", "_n").alias("avg_revenue_per_unit")))


def _cohort_gap(tx: DataFrame, key: Column, a: str, b: str) -> DataFrame:
    rev = cents("revenue")
    sums = tx.agg(
        F.sum(F.when(key == a, rev)).alias("_sa"), F.count(F.when(key == a, F.col("revenue"))).alias("_na"),
        F.sum(F.when(key == b, rev)).alias("_sb"), F.count(F.when(key == b, F.col("revenue"))).alias("_nb"))
    avg_a = F.coalesce(money_mean("_sa", "_na"), F.lit(0.0))
    avg_b = F.coalesce(money_mean("_sb", "_nb"), F.lit(0.0))
    return sums.select(avg_a.alias("avg_a"), avg_b.alias("avg_b"))


def payment_gap(tx: DataFrame, a: str = "credit_card", b: str = "cash") -> DataFrame:
    """Compare two payment methods' average revenue (a missing one counts 0).

    difference = avg_a - avg_b of the rounded averages; higher names the
    larger, or 'tie'.
    """
    gap = _cohort_gap(tx.where(F.col("payment_method").isin(a, b)), F.col("payment_method"), a, b)
    diff = from_cents(cents("avg_a") - cents("avg_b"))
    return gap.select(
        F.lit(a).alias("method_a"), "avg_a", F.lit(b).alias("method_b"), "avg_b",
        diff.alias("difference"),
        F.when(F.col("avg_a") > F.col("avg_b"), F.lit(a))
        .when(F.col("avg_a") < F.col("avg_b"), F.lit(b)).otherwise(F.lit("tie")).alias("higher"))


def weekend_summary(tx: DataFrame) -> DataFrame:
    """Shared measures for 'Weekday' and 'Weekend' sales."""
    return grouped_summary(add_day_type(tx), ["day_type"])


def weekend_gap(tx: DataFrame) -> DataFrame:
    """Signed weekend minus weekday average revenue and which is higher."""
    typed = add_day_type(tx)
    gap = _cohort_gap(typed, F.col("day_type"), "Weekend", "Weekday")
    diff = from_cents(cents("avg_a") - cents("avg_b"))
    return gap.select(
        F.col("avg_b").alias("weekday_avg"), F.col("avg_a").alias("weekend_avg"),
        diff.alias("difference"),
        F.when(F.col("avg_a") > F.col("avg_b"), F.lit("Weekend"))
        .when(F.col("avg_a") < F.col("avg_b"), F.lit("Weekday")).otherwise(F.lit("tie")).alias("higher"))


def customer_spending(tx: DataFrame) -> DataFrame:
    """Per exact customer text: total spending, sale count and average sale."""
    return (tx.groupBy("customer").agg(*_partials())
            .select("customer", from_cents("_sum").alias("total_spending"),
                    "transaction_count", money_mean("_sum", "_n").alias("avg_transaction")))


def customer_value_class(spending: DataFrame) -> DataFrame:
    """'High Value' when total_spending exceeds the mean customer total.

    The cut-off is the mean of the customers' rounded totals (NULLs skipped,
    every customer once).  The comparison total > sum / n is done as
    total x n > sum on exact decimals, so no rounding of the mean can flip it.
    The input is read twice (for the cut-off and for the rows), so pass a
    materialised table when it is an expensive aggregate.
    """
    stats = spending.agg(money_sum("total_spending").alias("s"),
                         F.count("total_spending").alias("n"))
    cut_sum = stats.select("s").scalar()
    cut_n = stats.select("n").scalar()
    above = cents("total_spending").cast("decimal(38,0)") * cut_n.cast("decimal(38,0)") \
        > cut_sum.cast("decimal(38,0)")
    return spending.withColumn(
        "customer_type", F.when(F.coalesce(above, F.lit(False)), "High Value").otherwise("Regular"))


def high_value_customers(classified: DataFrame) -> DataFrame:
    """The 'High Value' customers with their spending columns."""
    return (classified.where(F.col("customer_type") == "High Value")
            .select("customer", "total_spending", "transaction_count", "avg_transaction"))


def high_quantity_counts(features: DataFrame) -> DataFrame:
    """Rows per observed (payment_method, high_quantity) pair."""
    return features.groupBy("payment_method", "high_quantity").agg(
        F.count(F.lit(1)).alias("count"))


def high_quantity_crosstab(features: DataFrame) -> DataFrame:
    """Per payment method: normal and high-quantity counts and the high share.

    A two-way conditional count in one aggregate (a pivot on the fixed values
    0 and 1), so missing sides are 0 rather than NULL.
    """
    counts = features.groupBy("payment_method").agg(
        F.count_if(F.col("high_quantity") == 0).alias("normal_quantity"),
        F.count_if(F.col("high_quantity") == 1).alias("high_quantity"))
    return counts.withColumn("high_quantity_pct", share_pct(
        F.col("high_quantity"), F.col("normal_quantity") + F.col("high_quantity")))


def summary_statistics(tx: DataFrame,
                       cols: Sequence[str] = ("unit_price", "quantity", "revenue")) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column, one row each.

    A numeric form of ``describe``: one aggregate pass over all columns, then
    the single result row is unpivoted.  NULLs are skipped; with no values the
    count is 0 and the statistics NULL.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}")]
    stats = tx.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                              F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                              F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                     for i, c in enumerate(cols)])
    return stats.select(F.explode(rows).alias("r")).select("r.*")
