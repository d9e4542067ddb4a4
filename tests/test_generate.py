"""Seed generators and the seed-refresh-report walk-through."""

from __future__ import annotations

import datetime as dt

from tillroll.plans import runs

NOW = dt.datetime(2026, 4, 14, 9, 0)


def test_seed_run_reproduces_published_counts(spark, workspace):
    got = {r.step: r.row_count for r in runs.seed_and_report_run(spark, workspace).collect()}
    assert got == {"report_raw": 1308, "report_prefiltered": 1308, "summary_rows": 1408, "report_summary": 1316}
