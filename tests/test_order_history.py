"""The order history against hand-made versions, made up for the test, in any split and order of delivery."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators.versions import current_orders
from tillroll.plans import order_history
from tillroll.schemas import SALES_ORDERS

DAYS = [dt.datetime(2024, 5, n) for n in range(1, 9)]


def version(order_id: int, day: int, status: str | None) -> tuple:
    return (order_id, 1, None, 1, DAYS[0], status, Decimal("5.00"), DAYS[day])


FEED = [
    version(1, 0, "Pending"), version(1, 2, "Completed"), version(1, 2, "Completed"), version(1, 5, "Completed"),
    version(2, 1, "Pending"), version(2, 3, "Completed"), version(2, 3, None), version(2_000_000, 4, None),
]
EXPECTED = {(1, 0): 2, (1, 2): 5, (1, 5): None, (2, 1): 3, (2_000_000, 4): None}


@pytest.mark.parametrize("batches", [[FEED], [FEED[5:], FEED[:6], FEED[2:4]], [[FEED[6]], FEED[:6], FEED[7:]]])
def test_history_does_not_depend_on_delivery(spark, workspace, batches):
    name = workspace.table("history")
    for batch in batches:
        order_history.update_order_history(spark, name, spark.createDataFrame(batch, SALES_ORDERS))
    history = order_history.read_order_history(spark, name)
    rows = history.collect()
    assert {(r.order_id, DAYS.index(r.created_at)): r.valid_to and DAYS.index(r.valid_to) for r in rows} == EXPECTED
    assert {tuple(r)[:-1] for r in rows} <= set(FEED) and len(rows) == len(EXPECTED)
    current = current_orders(spark.createDataFrame(FEED, SALES_ORDERS)).collect()
    assert sorted(history.where("valid_to IS NULL").drop("valid_to").collect()) == sorted(current)
    then = order_history.orders_as_of(history, DAYS[2]).collect()
    assert sorted((r.order_id, r.status) for r in then) == [(1, "Completed"), (2, "Pending")]
