"""Exact positions in a global order without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import materialize


def rows_below(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` with ``below``, the rows with a lower one.

    Rows are first counted by value, so equal values, however many, are one
    row. The values are then sorted by ranges over all partitions. Within a
    range the counts are summed up, and the sum of all earlier ranges, one
    number for each partition, is added. NULL is the lowest value.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("_n"))
    ranges = materialize(counts.repartitionByRange(column).withColumn("_range", F.spark_partition_id()), "ranking")
    start, starts = 0, []
    for r in ranges.groupBy("_range").agg(F.sum("_n").alias("n")).orderBy("_range").collect():
        starts.append((r["_range"], start))
        start += r["n"]
    earlier = F.broadcast(df.sparkSession.createDataFrame(starts, "_range int, _start long"))  # a row for each partition
    within = Window.partitionBy("_range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    return summed.join(earlier, "_range").select(column, (F.col("_within") + F.col("_start")).alias("below"))
