"""The days that a load has touched and no refresh has brought up to date yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sources import catalog


class RefreshQueue:
    """Days whose stored summary is out of date, kept in a table until they have been refreshed.

    Days are queued before a load changes any order. A run that stops after that leaves
    them for the next one, which can no longer see from the orders where they had been.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def add(self, days: DataFrame) -> None:
        catalog.create_table(self.spark, self.name, T.StructType([T.StructField("day", T.DateType())]))
        catalog.append(self.spark, self.name, days.toDF("day").where("day IS NOT NULL").distinct().coalesce(1))

    def days(self) -> set[dt.date]:
        """The waiting days, at most one per calendar day."""
        return {r.day for r in self.spark.table(self.name).distinct().collect()}

    def clear(self) -> None:
        self.spark.sql(f"DROP TABLE {self.name}")
