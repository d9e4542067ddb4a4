"""Reading the sales tables.

A folder of tables holds one Parquet file or directory per table, named
``<table>.parquet``. Tables are always read with their declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` in the folder `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class SalesTables:
    """The six sales tables of one folder, read lazily with their declared schemas."""

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def branches(self) -> DataFrame:
        return self.table("branches")

    @property
    def sales_reps(self) -> DataFrame:
        return self.table("sales_reps")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def sales_orders(self) -> DataFrame:
        return self.table("sales_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def daily_sales_summary(self) -> DataFrame:
        return self.table("daily_sales_summary")
