"""Publishing new contents of one or several tables together, so that a stop loses nothing.

Parquet tables have no transactions. A publication therefore has three steps:

1. *Stage.* The new rows of every table are written next to it. Until all are there,
   no table has changed, and a later publication discards them.
2. *Commit.* One record, a table named ``publication_journal`` in the same database, says
   what to publish. Creating it is a single catalog operation; from then on the new contents count.
3. *Publish.* The staged partitions or tables take the place of the old ones. Every step can be
   repeated, so whatever a stop has left undone is done by the next ``Publication`` in
   the database, or by ``finish_publication``, before anything is read or staged.

After a stop and the next start, all tables are old or all are new. A database has
one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.catalog import (
    drop_partitions,
    overwrite_staged_partitions,
    partitions_left_empty,
    spread_for_write,
    stage_rows,
    staging_name,
    table_columns,
    table_exists,
    table_property,
)

CHANGES = "tillroll.publication.changes"


def journal_name(table: str) -> str:
    """The journal of the database that `table` lies in."""
    database, dot, _ = table.rpartition(".")
    return f"{database}{dot}publication_journal"


def publish(spark: SparkSession, name: str, partition_by: str | None, emptied: list[str]) -> None:
    """Publish the staged contents of one table; nothing is left to do once they are gone."""
    staging = staging_name(name)
    if not table_exists(spark, staging):
        return
    if partition_by is None:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    else:
        overwrite_staged_partitions(spark, name)
        drop_partitions(spark, name, partition_by, emptied)
        spark.sql(f"DROP TABLE {staging}")


def finish_publication(spark: SparkSession, table: str) -> bool:
    """Publish what a stopped run had committed in the database of `table`. Returns whether there was anything."""
    journal = journal_name(table)
    if not table_exists(spark, journal):
        return False
    for change in json.loads(table_property(spark, journal, CHANGES)):
        publish(spark, **change)
    spark.sql(f"DROP TABLE {journal}")
    return True


class Publication:
    """Changes to tables of one database that take effect together, on ``commit``.

    Creating one finishes what an earlier run had committed, so it has to be
    created before the tables are read.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.journal, self.changes = spark, journal_name(table), []
        finish_publication(spark, table)

    def _stage(self, name: str, rows: DataFrame, partition_by: str | None) -> None:
        if journal_name(name) != self.journal:
            raise ValueError(f"{name} lies in another database than {self.journal}")
        stage_rows(self.spark, name, rows, partition_by)

    def replace_table(self, name: str, rows: DataFrame) -> None:
        """Stage `rows` as the whole new contents of `name`, which need not exist yet."""
        self._stage(name, rows, None)
        self.changes.append({"name": name, "partition_by": None, "emptied": []})

    def replace_partitions(self, name: str, rows: DataFrame, partition_by: str, touched: Iterable[str]) -> None:
        """Stage `rows`, distributed as given, as the whole contents of the `touched` partitions."""
        self._stage(name, rows.select(*table_columns(self.spark, name)), partition_by)
        emptied = partitions_left_empty(self.spark, name, set(touched).__contains__)
        self.changes.append({"name": name, "partition_by": partition_by, "emptied": emptied})

    def commit(self) -> None:
        """Make all staged changes count, and publish them."""
        if not self.changes:
            return
        changes = json.dumps(self.changes).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {self.journal} (x INT) USING parquet TBLPROPERTIES ('{CHANGES}' = '{changes}')")
        finish_publication(self.spark, self.journal)


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Replace several tables of one database: all of them or none."""
    publication = Publication(spark, next(iter(tables)))
    for name, rows in tables.items():
        publication.replace_table(name, rows)
    publication.commit()


def replace_partitions(
    spark: SparkSession,
    name: str,
    rows: DataFrame,
    partition_by: str,
    touched: Iterable[str],
    spread_key: str,
    sort_by: Sequence[str] = (),
) -> None:
    """Make the touched partitions of `name` hold exactly `rows`, which must not be read from `name`.

    Partitions not touched keep their files. Each partition value is written by
    several tasks, chosen by a hash of `spread_key`.
    """
    publication = Publication(spark, name)
    publication.replace_partitions(name, spread_for_write(rows, partition_by, spread_key, sort_by), partition_by, touched)
    publication.commit()
