"""A small hand-made sales dataset with one row per edge case of the reports.

Branches, reps, orders and lines are invented for the tests. Every header
total is 999.00, which no report may show.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import BRANCHES, CUSTOMERS, ORDER_ITEMS, SALES_ORDERS, SALES_REPS

AS_OF = "2024-08-31 10:30:00"
LOADED = dt.datetime(2024, 9, 3, 0, 0)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# order_id: (branch, rep, order_date, status, [(quantity, unit_price), ...])
ORDERS = {
    1: (1, 1, "2024-08-30 09:00:00", "Completed", [(2, "10.00"), (1, "5.50")]),
    2: (1, 1, "2024-08-30 23:59:59.999999", "Pending", [(4, "2.25")]),
    3: (1, 2, "2024-08-30 12:00:00", "Completed", [(1, "100.00")]),
    4: (1, 3, "2024-08-29 00:00:00", "Completed", [(3, "7.00")]),
    5: (1, 1, "2024-08-30 10:00:00", "Cancelled", [(9, "9.00")]),
    6: (1, 1, "2024-08-30 11:00:00", "Completed", []),
    7: (2, 3, "2024-02-29 10:29:59", "Completed", [(1, "1.00")]),
    8: (2, 3, "2024-02-29 10:30:00", "Completed", [(1, "2.00")]),
    9: (2, 3, "2024-02-28 23:00:00", "Completed", [(1, "4.00")]),
    10: (2, 3, "2024-09-02 00:00:00", "Pending", [(2, "8.00")]),
    11: (2, 3, "2024-08-30 15:00:00", "Refunded", [(1, "50.00")]),
    12: (2, 3, "2024-08-05 08:00:00", "Completed", [(1, "6.00")]),
}


def branches(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, "North", None, LOADED), (2, "South", None, LOADED)], BRANCHES)


def sales_reps(spark: SparkSession) -> DataFrame:
    rows = [(1, "Sam Roe", None, 1, LOADED), (2, "Sam Roe", None, 1, LOADED), (3, "Kit Poe", None, 2, LOADED)]
    return spark.createDataFrame(rows, SALES_REPS)


def customers(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, "Only Customer", None, LOADED)], CUSTOMERS)


def sales_orders(spark: SparkSession, status_changes: dict[int, str] | None = None) -> DataFrame:
    status_changes = status_changes or {}
    rows = [
        (oid, 1, rep, branch, ts(when), status_changes.get(oid, status), Decimal("999.00"), LOADED)
        for oid, (branch, rep, when, status, _) in ORDERS.items()
    ]
    return spark.createDataFrame(rows, SALES_ORDERS)


def order_items(spark: SparkSession, extra: list[tuple] | None = None) -> DataFrame:
    rows = []
    item_id = 0
    for oid, (_, _, _, _, lines) in ORDERS.items():
        for quantity, price in lines:
            item_id += 1
            rows.append((item_id, oid, f"Product {item_id}", quantity, Decimal(price), LOADED))
    rows.extend(extra or [])
    return spark.createDataFrame(rows, ORDER_ITEMS)
