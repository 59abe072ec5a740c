"""Returning customers and basket drift on made-up sales."""

import os
from datetime import datetime

from storepulse import jobs


def test_drift_joins_no_single_sales_with_spellings(spark, data_dir):
    """All sales of a customer would meet in one task; once counted, they are few rows."""
    drift = jobs.customer_basket_drift(spark, os.path.join(data_dir, "sf0.001"))
    plan = drift._jdf.queryExecution().executedPlan().toString()
    dealt_by_transaction = plan.split("REPARTITION_BY_COL")[1].split("Scan")[0]
    assert "Join" not in dealt_by_transaction
