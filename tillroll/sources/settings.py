"""Session settings for large runs.

A job's session usually belongs to whoever runs it, so the library never
changes settings on its own. The command line owns its session and applies
these: adaptive execution with skew-join splitting, shuffle partitions sized
from the input so each holds roughly ``target_partition_bytes``, and larger
scan splits for big Parquet files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under `paths`.

    Uses the binary-file source's ``length`` column only, so file contents are
    never read.
    """
    sizes = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(paths)
        .agg(F.sum("length"))
        .first()[0]
    )
    return int(sizes or 0)


def scale_settings(data_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Runtime settings for a run over `data_bytes` of input."""
    partitions = max(200, -(-data_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    }


def apply_scale_settings(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """Apply ``scale_settings`` for the files under `paths`; returns what was set."""
    settings = scale_settings(input_bytes(spark, paths))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
