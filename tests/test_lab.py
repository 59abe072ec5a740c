"""The full run reports each analysis's row count and content fingerprint."""

import os

from storepulse import jobs, lab


def test_full_run_reports_every_analysis(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    report = {r.analysis: r for r in jobs.lab_full_run(spark, folder).collect()}
    assert {r.status for r in report.values()} == {"done"}
    assert sorted(r.step for r in report.values()) == list(range(1, len(report) + 1))
    for name in ("row_count", "revenue_by_region", "segment_customers", "window_analytics"):
        direct = getattr(jobs, name)(spark, folder)
        assert (report[name].rows, report[name].fingerprint) == lab.fingerprint(direct), name


def test_a_failed_step_leaves_the_others(spark, monkeypatch):
    def analyses(purchases):
        return [("broken", lambda: purchases.select("nothing")), ("rows", lambda: purchases)]

    monkeypatch.setattr(lab, "analyses", analyses)
    report = lab.full_run(spark.range(3)).collect()
    assert [(r.analysis, r.status, r.rows) for r in report] == [("broken", "failed", None), ("rows", "done", 3)]
