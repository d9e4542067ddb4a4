"""Writing managed catalog tables: create, append, and replace partitions.

Partition replacement goes through a staging table: the new contents of the
touched partitions are written there first, so a failed write leaves the
target as it was. Then the staged partitions overwrite theirs (dynamic
partition overwrite) and touched partitions that are now empty are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# How the catalog lists the partition of null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name.replace("`", ""))


def create_table(
    spark: SparkSession, name: str, schema: T.StructType, partition_by: str | None = None, replace: bool = False
) -> None:
    """Create an empty managed table of zstd-compressed Parquet; with `replace`, drop an existing one first."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    partitioning = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns(schema)}) USING parquet OPTIONS (compression 'zstd'){partitioning}")


def table_columns(spark: SparkSession, name: str) -> list[str]:
    return spark.table(name).columns


def append(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append `rows` to table `name`, matching columns by name."""
    rows.select(*table_columns(spark, name)).write.insertInto(name, overwrite=False)
    # Rows of a stream's batch are written by a session of their own; this one may hold an older file listing.
    spark.catalog.refreshTable(name.replace("`", ""))


def overwriting_session(spark: SparkSession, mode: str) -> SparkSession:
    """A child session (same catalog and cluster) whose partition overwrite mode is `mode`.

    Overwrites run there, so the caller's session settings are never changed,
    even briefly, and other threads of the caller keep their own mode.
    """
    child = spark.newSession()
    child.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    return child


def partition_values(spark: SparkSession, name: str) -> list[str]:
    """Values of the single partition column, from catalog metadata."""
    return [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A table property's value, null where it is not set."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == key).collect()
    return rows[0]["value"] if rows else None


def companion_name(name: str, ending: str) -> str:
    """The name of a table that belongs to table `name` and lies beside it."""
    return f"{name[:-1]}__{ending}`" if name.endswith("`") else f"{name}__{ending}"


def staging_name(name: str) -> str:
    return companion_name(name, "staging")


# Each partition value is spread over at most this many write tasks, so one
# large month or batch never lands in a single task.
WRITE_SPREAD = 16


def spread_for_write(rows: DataFrame, partition_by: str, spread_key: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Hash-distribute rows by (partition value, bucket of `spread_key`) and sort each task's rows."""
    bucket = F.pmod(F.xxhash64(F.col(spread_key)), F.lit(WRITE_SPREAD))
    return rows.repartition(F.col(partition_by), bucket).sortWithinPartitions(partition_by, *sort_by)


def stage_rows(spark: SparkSession, name: str, rows: DataFrame, partition_by: str | None = None) -> str:
    """Write `rows`, distributed as given, to the staging table of `name`; returns its name.

    The staging table is in the catalog before it has any rows, so what a stopped
    write leaves behind goes with the table when it is dropped.
    """
    staging = staging_name(name)
    try:
        create_table(spark, staging, rows.schema, partition_by, replace=True)
        append(spark, staging, rows)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise
    return staging


def overwrite_staged_partitions(spark: SparkSession, name: str) -> None:
    """Let the staged partitions of `name` take the place of its own ones."""
    writer = overwriting_session(spark, "dynamic")
    writer.table(staging_name(name)).select(*table_columns(spark, name)).write.insertInto(name, overwrite=True)
    # The caller's session may hold a file listing of the table from before.
    spark.catalog.refreshTable(name.replace("`", ""))


def partitions_left_empty(spark: SparkSession, name: str, touched: Callable[[str], bool]) -> list[str]:
    """The partitions of `name` whose value is `touched` but that have no staged rows."""
    staged = set(partition_values(spark, staging_name(name)))
    return [value for value in partition_values(spark, name) if touched(value) and value not in staged]


def drop_partitions(spark: SparkSession, name: str, partition_by: str, values: Iterable[str]) -> None:
    for value in values:
        literal = "null" if value == NULL_PARTITION else f"'{value}'"
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (`{partition_by}` = {literal})")


def publish_staged(spark: SparkSession, name: str, partition_by: str, touched: Callable[[str], bool]) -> None:
    """Swap the staged partitions into `name` and drop the staging table.

    Staged partition values overwrite theirs; after that, partitions for which
    `touched(value)` holds that have no staged rows are dropped. A write that fails
    leaves every old partition in place. Every step is idempotent, so a stopped
    publish can simply be run again.
    """
    overwrite_staged_partitions(spark, name)
    drop_partitions(spark, name, partition_by, partitions_left_empty(spark, name, touched))
    spark.sql(f"DROP TABLE {staging_name(name)}")


def rewrite_table(spark: SparkSession, name: str, write: Callable[[str], None]) -> None:
    """Make `name` the table that `write` saves under the name it is given; an old one stays until then."""
    staging = staging_name(name)
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    write(staging)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")


def rewrite_partitions(spark: SparkSession, name: str, rows: DataFrame, partition_by: str) -> None:
    """Make `name` hold exactly `rows`, distributed as given; an old table keeps its rows until all are staged."""
    if table_exists(spark, name):
        stage_rows(spark, name, rows.select(*table_columns(spark, name)), partition_by)
        publish_staged(spark, name, partition_by, lambda value: True)
    else:
        rows.write.format("parquet").partitionBy(partition_by).saveAsTable(name)
