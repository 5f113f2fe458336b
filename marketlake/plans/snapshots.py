"""Truncate-and-load of the snapshot feeds into their landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import TableSpec
from marketlake.sinks import landing
from marketlake.sources.snapshots import csv_snapshot_load


def truncate_and_load(spark: SparkSession, rows: DataFrame, landing_root: str, table: str) -> DataFrame:
    """Replace a landing table with a snapshot's rows.

    The new rows are written as a new version, which becomes current only
    when the write succeeds: a failed load leaves the previous table in place.
    """
    landing.commit(spark, rows, landing_root, table, None)
    return landing.read(spark, landing_root, table)


def load_csv_snapshot(spark: SparkSession, path: str, spec: TableSpec, landing_root: str) -> DataFrame:
    """Read a CSV snapshot with the table's declared types and replace its landing table."""
    rows = csv_snapshot_load(spark, path, spec.schema)
    return truncate_and_load(spark, rows, landing_root, spec.landing)
