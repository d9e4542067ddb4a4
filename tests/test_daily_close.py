"""A nightly close that stopped, run again, gives what a clean one gives."""

from __future__ import annotations

import datetime as dt

import edge
import pytest
from pyspark.sql import functions as F
from test_monthly import later

from tillroll import jobs
from tillroll.plans import loads, runs, summary
from tillroll.sources.workspace import Workspace

AS_OF = dt.datetime(2024, 9, 5)


class Stopped(Exception):
    """Stands for a run that was killed."""


def close(spark, ws, orders, items, night: str) -> list[tuple]:
    names = ("orders", "order_items", "orders_quarantine", "items_quarantine", "summary", "refresh_queue")
    tables = runs.CloseTables(*map(ws.table, names))
    dims = edge.customers(spark), edge.sales_reps(spark), edge.branches(spark)
    report = runs.daily_close(spark, tables, orders, items, *dims, night, AS_OF).drop("refreshed_at")
    return sorted(map(tuple, report.collect()), key=repr)


@pytest.fixture(scope="module")
def nights(spark, tmp_path_factory):
    """Two nights; in the second, orders move to another day and month, and lines come late."""
    orders, items = edge.sales_orders(spark), edge.order_items(spark)
    moved = later(orders, 1, 1, order_date="2024-08-29 08:00:00").union(later(orders, 12, 1, order_date="2024-07-02 08:00:00"))
    batches = [(orders, items.where("order_item_id <> 3")), (moved, items.where("order_item_id = 3"))]
    ws = Workspace.create(spark, root=str(tmp_path_factory.mktemp("clean")))
    return batches, [close(spark, ws, *batch, f"night {n}") for n, batch in enumerate(batches)]


@pytest.mark.parametrize("module, step", [(loads, "load_order_items_quarantine"), (summary, "refresh_days")])
def test_a_stopped_close_run_again_equals_a_clean_one(spark, workspace, nights, monkeypatch, module, step):
    batches, expected = nights
    assert close(spark, workspace, *batches[0], "night 0") == expected[0]

    def stop(*args, **kwargs):
        raise Stopped

    monkeypatch.setattr(module, step, stop)
    with pytest.raises(Stopped):
        close(spark, workspace, *batches[1], "night 1")
    monkeypatch.undo()
    assert close(spark, workspace, *batches[1], "night 1") == expected[1] != expected[0]
    assert not spark.catalog.tableExists(workspace.table("refresh_queue").replace("`", ""))


def test_lines_from_a_file_without_load_times_get_one(spark, tmp_path):
    tables = {"sales_orders": edge.sales_orders(spark).where("order_id <> 5"), "order_items": edge.order_items(spark).drop("created_at")}
    for name in ("branches", "sales_reps", "customers"):
        tables[name] = getattr(edge, name)(spark)
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    items = tables["order_items"].join(tables["sales_orders"], "order_id", "left_semi")
    items.write.mode("overwrite").parquet(str(tmp_path / "order_items.parquet"))
    found = []
    original = loads.catalog.append
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(loads.catalog, "append", lambda s, n, rows: (found.append(rows.where(F.col("created_at").isNull()).count()), original(s, n, rows)))
        assert jobs.load_order_items(spark, str(tmp_path)).isEmpty()
    assert found == [0]
