"""Refreshing and reporting on one lasting table from the command line."""

from __future__ import annotations

import edge
import pytest

from tillroll import __main__ as command_line
from tillroll.plans import reports
from tillroll.plans.summary import RefreshBoundsError, SummaryTable


@pytest.fixture()
def folder(spark, tmp_path, monkeypatch):
    for name in ("branches", "sales_reps", "customers", "sales_orders", "order_items"):
        getattr(edge, name)(spark).write.parquet(str(tmp_path / "data" / f"{name}.parquet"))
    monkeypatch.setattr(command_line, "_session", lambda data: spark)
    return str(tmp_path / "data")


def test_refresh_then_report_from_the_same_table(spark, workspace, folder, capsys):
    name = workspace.table("daily_sales_summary")
    where = ["--data", folder, "--table", name]
    command_line.main(["refresh", "2024-08-01", "2024-08-30", *where])
    table = SummaryTable(spark, name)
    in_range = reports.summary_aggregate(edge.sales_orders(spark), edge.order_items(spark), "2024-08-01", "2024-08-30")
    assert table.read().count() == in_range.count() > 0
    capsys.readouterr()
    command_line.main(["report", "--as-of", "2024-09-01", *where])
    shown = capsys.readouterr().out
    assert shown.count("2024-08-30") > 0 and "2024-02-29" not in shown and "Sam Roe" in shown
    ids = {tuple(r)[1:4]: r.summary_id for r in table.read().collect()}
    command_line.main(["refresh-changed", *where])
    after = {tuple(r)[1:4]: r.summary_id for r in table.read().collect()}
    assert ids.items() <= after.items()
    command_line.main(["refresh-trailing", "3", *where])
    assert {tuple(r)[1:4]: r.summary_id for r in table.read().collect()} == after


def test_bad_bounds_fail_before_a_session_starts(monkeypatch):
    monkeypatch.setattr(command_line, "_session", lambda data: pytest.fail("data was read"))
    for arguments, error in ((["refresh", "2024-02-02", "2024-02-01"], RefreshBoundsError), (["refresh-trailing", "0"], ValueError)):
        with pytest.raises(error):
            command_line.main([*arguments, "--data", "/none", "--table", "none"])
