"""Data-quality checks over the six sales tables.

Each check returns its violations; an empty result means the constraint holds.
The tables are taken as delivered: repeated rows count every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import checks
from tillroll.schemas import FOREIGN_KEYS, KEY_COLUMNS, SUMMARY_KEY, TABLES, TEXT_LIMITS, required_columns
from tillroll.sources.tables import SalesTables


def check_not_null(tables: SalesTables) -> DataFrame:
    """(table_name, column_name, null_rows) for required columns holding nulls."""
    frames = [
        checks.null_counts(tables.table(t), required_columns(t)).select(
            F.lit(t).alias("table_name"), "column_name", "null_rows"
        )
        for t in TABLES
    ]
    return checks.union_all(frames)


def check_primary_key(tables: SalesTables) -> DataFrame:
    """(table_name, key_value, row_count) for repeated or null key values."""
    frames = [
        checks.repeated_keys(tables.table(t), KEY_COLUMNS[t]).select(
            F.lit(t).alias("table_name"), "key_value", "row_count"
        )
        for t in TABLES
    ]
    return checks.union_all(frames)


def check_unique_summary_key(tables: SalesTables) -> DataFrame:
    """Summary keys (day, branch, rep) held by more than one row."""
    return checks.repeated_combinations(tables.daily_sales_summary, SUMMARY_KEY).select(
        "report_date", "branch_id", "sales_rep_id", "row_count"
    )


def check_foreign_keys(tables: SalesTables) -> DataFrame:
    """(child_table, child_column, missing_value, child_rows) for the seven references."""
    frames = [
        checks.orphan_counts(tables.table(child), column, tables.table(parent), parent_key).select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), "missing_value", "child_rows"
        )
        for child, column, parent, parent_key in FOREIGN_KEYS
    ]
    return checks.union_all(frames)


def check_type_bounds(tables: SalesTables) -> DataFrame:
    """(table_name, column_name, key_value, max_length, row_count) for over-long text."""
    frames = [
        checks.length_violations(tables.table(table), column, limit, KEY_COLUMNS[table]).select(
            F.lit(table).alias("table_name"), "column_name", "key_value", "max_length", "row_count"
        )
        for table, column, limit in TEXT_LIMITS
    ]
    return checks.union_all(frames)
