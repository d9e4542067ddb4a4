"""Where writing jobs keep their tables.

Jobs that write (the stored summary, layouts, loads) keep their tables as
managed tables of a catalog database whose location is a folder under the
session's ``spark.checkpoint.dir``. On a cluster that setting names a shared
folder, so every executor sees the files and a lost executor loses nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for writing jobs")
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A catalog database with its files under a chosen folder."""

    spark: SparkSession
    database: str
    location: str

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None, name: str | None = None) -> Workspace:
        """Create (or reopen) a database under `root`, by default the shared root."""
        base = (root or shared_root(spark)).rstrip("/")
        database = name or f"tillroll_{uuid.uuid4().hex[:12]}"
        location = f"{base}/tillroll/{database}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
        return cls(spark, database, location)

    def table(self, name: str) -> str:
        """Qualified name of table `name` in this workspace."""
        return f"`{self.database}`.`{name}`"

    def path(self, name: str) -> str:
        """Folder for files of `name` that are not a catalog table."""
        return f"{self.location}/_files/{name}"


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session names a folder for reliable checkpoints."""
    return bool(spark.sparkContext.getCheckpointDir())


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of `df` with a reliable checkpoint in the session's checkpoint folder.

    Without such a folder `df` is returned as it is; callers only use this
    where recomputing the same plan gives the same rows.
    """
    return df.checkpoint() if has_checkpoint_dir(df.sparkSession) else df


def store(df: DataFrame) -> DataFrame:
    """``materialize`` for many rows: kept as compressed Parquet, which takes a fraction of a checkpoint's room.

    The rows come back without the distribution that `df` had.
    """
    if not has_checkpoint_dir(df.sparkSession):
        return df
    path = f"{df.sparkSession.sparkContext.getCheckpointDir()}/rows_{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
