"""Relational source tables read over JDBC.

A change log lives in an operational database. ``jdbc_table_scan`` reads a
table in parallel, splitting on a numeric or time column into
``num_partitions`` ranges, each read by its own task and connection.
Filters applied afterwards (such as the daily window on the update time)
are pushed into each range's SQL by Spark, so only the day's rows leave the
database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    split_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read every column of ``table``; split over ``num_partitions`` tasks on ``split_column``.

    The bounds only decide the range boundaries; rows outside them are read
    by the first and last ranges, so nothing is missed. Credentials and the
    driver class come in ``properties``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split_column is not None and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a split column needs a lower and an upper bound")
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    return reader.load()
