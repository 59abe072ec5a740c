"""Physical plans: pushdown, pruning, group limits and no Python in the hot path."""

import os

import pytest

from storepulse import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_drill_down_filter_reaches_the_scan(spark, folder):
    plan = plan_of(jobs.drill_down(spark, folder))
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,Metro Central)]" in plan


def test_cohort_filter_reaches_the_scan(spark, folder):
    plan = plan_of(jobs.payment_cohorts(spark, folder))
    assert "In(payment_method, [cash,credit_card])" in plan


def test_summary_reads_only_needed_columns(spark, folder):
    plan = plan_of(jobs.revenue_by_category(spark, folder))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "customer" not in schema and "timestamp" not in schema and "category" in schema


def test_top_n_uses_group_limit(spark, folder):
    assert "WindowGroupLimit" in plan_of(jobs.top_n_per_group(spark, folder))


@pytest.mark.parametrize("name", ["window_analytics", "segment_customers", "detect_anomalies",
                                  "purchase_change", "segments_by_month_end", "enrich_transactions"])
def test_no_python_udfs_and_no_single_partition_window(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    for line in plan.split("\n"):
        if "Window [" not in line or "windowspecdefinition(" not in line:
            continue
        spec = line.split("windowspecdefinition(", 1)[1].split("specifiedwindowframe", 1)[0]
        keys = [k.strip() for k in spec.split(",") if k.strip()]
        partitioned = any(" ASC" not in k and " DESC" not in k for k in keys)
        # A window without partition keys may only run over the per-bucket
        # table (one row per bucket), never over sale or customer rows.
        assert partitioned or "_b_v" in line or "_last" in line, line


def test_month_end_segments_leave_the_customer_rows_where_they_are(spark, folder):
    plan = plan_of(jobs.segments_by_month_end(spark, folder))
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
