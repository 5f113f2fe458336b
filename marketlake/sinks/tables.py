"""Table writers: full replacement, and the date-partitioned item fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a whole table at ``path``, replacing what was there.

    Used for dimensions and snapshot landing tables: rows missing from the new
    load disappear.
    """
    df.write.mode("overwrite").parquet(path)
    return path


def write_partitioned_clustered(
    df: DataFrame,
    path: str,
    partition: str,
    cluster: Sequence[str],
    mode: str = "overwrite",
) -> str:
    """Write a table partitioned by ``partition`` and sorted within files by ``cluster``.

    A rebalance on the partition column sends each partition value to few
    tasks, so each folder gets few files; AQE splits a value too large for
    one task (a peak sales day) over several and merges small ones, with no
    sampling pass over the input. Each file is sorted so parquet min/max
    statistics skip row groups on the cluster columns. ``mode="overwrite"``
    replaces the whole table.
    """
    (
        df.hint("rebalance", partition)
        .sortWithinPartitions(partition, *cluster)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition)
        .parquet(path)
    )
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
