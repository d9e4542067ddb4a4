"""A write that stops at any step is finished or undone by the next one; nothing is lost or mixed."""

from __future__ import annotations

import edge
import pytest
from pyspark.sql import SparkSession

from tillroll.plans import monthly
from tillroll.sources import catalog, publication


class Stopped(Exception):
    """Stands for a run that was killed."""


@pytest.fixture()
def stop_before(monkeypatch):
    """Lets the run stop before the n-th catalog statement or overwrite of a publication."""

    def arm(n: int) -> None:
        left = [n]

        def counting(function):
            def call(*args, **kwargs):
                statement = str(args[1]) if len(args) > 1 else ""
                if not statement.startswith("SHOW"):
                    left[0] -= 1
                    if left[0] == 0:
                        raise Stopped
                return function(*args, **kwargs)

            return call

        monkeypatch.setattr(SparkSession, "sql", counting(SparkSession.sql))
        monkeypatch.setattr(publication, "overwrite_staged_partitions", counting(catalog.overwrite_staged_partitions))

    yield arm


def run_until_done(monkeypatch, stop_before, run, check) -> int:
    """Stop `run` before its first step, its second and so on, checking the state after each; returns the steps."""
    for step in range(1, 60):
        stop_before(step)
        try:
            run()
        except Stopped:
            monkeypatch.undo()
            check(step)
        else:
            monkeypatch.undo()
            return step
    raise AssertionError("the run never ends")


def test_joint_replacement_is_all_old_or_all_new(spark, workspace, monkeypatch, stop_before):
    names = [workspace.table(n) for n in ("a", "b", "c")]
    version = lambda v: {n: spark.createDataFrame([(v, n)], "version int, name string") for n in names}
    publication.replace_tables(spark, version(0))
    seen, current = set(), [0]

    def check(step: int) -> None:
        publication.finish_publication(spark, names[0])
        found = {spark.table(n).first().version for n in names}
        assert len(found) == 1 and found <= {current[0], step}
        seen.add("new" if found == {step} else "old")
        current[0] = found.pop()

    steps = iter(range(1, 60))
    run_until_done(monkeypatch, stop_before, lambda: publication.replace_tables(spark, version(next(steps))), check)
    assert seen == {"old", "new"}


def test_orders_that_change_month_lose_no_lines_when_the_update_stops(spark, workspace, monkeypatch, stop_before):
    from test_monthly import later, rows

    first, items = edge.sales_orders(spark), edge.order_items(spark)
    moved = later(first, 1, 1, order_date="2024-07-02 08:00:00").union(later(first, 12, 1, order_date="2023-12-31 08:00:00"))
    tables = workspace.table("orders"), workspace.table("items")
    monthly.update_monthly_tables(spark, *tables, first, items)
    old = [rows(spark.table(t)) for t in tables]
    expected = workspace.table("clean_orders"), workspace.table("clean_items")
    monthly.update_monthly_tables(spark, *expected, first.union(moved), items)
    new = [rows(spark.table(t)) for t in expected]
    other = later(first, 5, 2, status="Completed").limit(0)

    def check(step: int) -> None:
        # Another batch comes next, not the one that stopped.
        monthly.update_monthly_tables(spark, *tables, other, items.limit(0))
        assert [rows(spark.table(t)) for t in tables] in (old, new)

    publish_steps = run_until_done(
        monkeypatch, stop_before, lambda: monthly.update_monthly_tables(spark, *tables, moved, items.limit(0)), check
    )
    assert publish_steps > 8 and [rows(spark.table(t)) for t in tables] == new


def test_tables_of_another_database_are_refused(spark, workspace):
    change = publication.Publication(spark, workspace.table("a"))
    with pytest.raises(ValueError, match="another database"):
        change.replace_table("other.b", spark.range(1))
