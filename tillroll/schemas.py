"""Declared schemas and constraints of the sales tables.

Every table is read with its declared schema, never an inferred one. Ids are
64-bit, money is decimal(18,2), times are zone-less timestamps and the summary's
stored measures are narrowed to int, int and decimal(18,2).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
LINE_TOTAL = T.DecimalType(29, 2)
WIDE_MONEY = T.DecimalType(38, 2)


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


BRANCHES = _fields(
    ("branch_id", T.LongType()),
    ("branch_name", T.StringType()),
    ("city", T.StringType()),
    ("created_at", T.TimestampNTZType()),
)

SALES_REPS = _fields(
    ("sales_rep_id", T.LongType()),
    ("rep_name", T.StringType()),
    ("email", T.StringType()),
    ("branch_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
)

CUSTOMERS = _fields(
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("email", T.StringType()),
    ("created_at", T.TimestampNTZType()),
)

SALES_ORDERS = _fields(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("sales_rep_id", T.LongType()),
    ("branch_id", T.LongType()),
    ("order_date", T.TimestampNTZType()),
    ("status", T.StringType()),
    ("total_amount", MONEY),
    ("created_at", T.TimestampNTZType()),
)

ORDER_ITEMS = _fields(
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_name", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("created_at", T.TimestampNTZType()),
)

# Order lines as stored by a validated load: the line total is kept with the row.
STORED_ORDER_ITEMS = _fields(
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_name", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("line_total", LINE_TOTAL),
    ("created_at", T.TimestampNTZType()),
)

DAILY_SALES_SUMMARY = _fields(
    ("summary_id", T.LongType()),
    ("report_date", T.DateType()),
    ("branch_id", T.LongType()),
    ("sales_rep_id", T.LongType()),
    ("total_orders", T.IntegerType()),
    ("total_items", T.IntegerType()),
    ("gross_sales", MONEY),
    ("refreshed_at", T.TimestampNTZType()),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "branches": BRANCHES,
    "sales_reps": SALES_REPS,
    "customers": CUSTOMERS,
    "sales_orders": SALES_ORDERS,
    "order_items": ORDER_ITEMS,
    "daily_sales_summary": DAILY_SALES_SUMMARY,
}

# The six tables in load order: parents before children.
TABLES = ("branches", "sales_reps", "customers", "sales_orders", "order_items", "daily_sales_summary")

# Each table's first column is its key.
KEY_COLUMNS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in TABLE_SCHEMAS.items()}

# Columns that may hold nulls; every other column is required.
OPTIONAL_COLUMNS: dict[str, frozenset[str]] = {
    "customers": frozenset({"email"}),
    "branches": frozenset({"city"}),
    "sales_reps": frozenset({"email"}),
}

# Declared text lengths, in Unicode code points: (table, column, length).
TEXT_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("customers", "customer_name", 100),
    ("customers", "email", 255),
    ("branches", "branch_name", 100),
    ("branches", "city", 100),
    ("sales_reps", "rep_name", 100),
    ("sales_reps", "email", 255),
    ("sales_orders", "status", 30),
    ("order_items", "product_name", 200),
)

# References between the tables: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("sales_reps", "branch_id", "branches", "branch_id"),
    ("sales_orders", "branch_id", "branches", "branch_id"),
    ("daily_sales_summary", "branch_id", "branches", "branch_id"),
    ("sales_orders", "sales_rep_id", "sales_reps", "sales_rep_id"),
    ("daily_sales_summary", "sales_rep_id", "sales_reps", "sales_rep_id"),
    ("sales_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "sales_orders", "order_id"),
)

SUMMARY_KEY = ("report_date", "branch_id", "sales_rep_id")
SUMMARY_MEASURES = ("total_orders", "total_items", "gross_sales")


def required_columns(table: str) -> list[str]:
    """Columns of `table` that must never hold a null."""
    optional = OPTIONAL_COLUMNS.get(table, frozenset())
    return [c for c in TABLE_SCHEMAS[table].fieldNames() if c not in optional]
