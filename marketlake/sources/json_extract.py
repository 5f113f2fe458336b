"""Dated JSON-lines extracts: ``<root>/<table>/YYYY/MM/DD`` per run date.

The writer keeps microseconds and writes NULL fields, and the reader uses a
declared schema and fails on a malformed line, so an extract survives the
round trip exactly (NULLs, accents, emoji, quotes, CR LF, white space). Files
are compressed with gzip; readers tell by the name, so plain ones stay readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sinks.files import move_folder
from marketlake.operators.merge import run_date_of
from marketlake.schemas import STAMP

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "ignoreNullFields": "false",
    "encoding": "UTF-8",
    "compression": "gzip",
}


def day_folder(root: str, table: str, ds: dt.date | str) -> str:
    ds = ds if isinstance(ds, dt.date) else dt.date.fromisoformat(ds)
    return f"{root.rstrip('/')}/{table}/{ds:%Y/%m/%d}"


def json_dated_export(df: DataFrame, root: str, table: str, ds: dt.date | str) -> str:
    """Write one run date's extract as JSON lines, replacing that day's folder.

    The folder is named after the run date, not the rows' own dates.
    """
    path = day_folder(root, table, ds)
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    return path


def json_batch_load(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read extract folders with a declared schema; a malformed line fails."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).option("mode", "FAILFAST").json(path)


def archive_by_run_date(spark: SparkSession, df: DataFrame, root: str, table: str, ts: str = STAMP) -> list[dt.date]:
    """Archive many run dates' extracts in one job.

    Rows are written once, partitioned by their run date (the stamp's date
    plus one day), into a staging folder; each day's partition folder is
    then moved to ``<root>/<table>/YYYY/MM/DD``. Moving is a metadata
    operation, so the data is written once whatever the number of days.
    A rebalance on the run date gives each day few files, while AQE splits a
    busy day over several tasks instead of one. Returns the run dates written.
    """
    staging = f"{root.rstrip('/')}/{table}/_staging_{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    dated = df.withColumn("_run_date", F.date_format(run_date_of(ts), "yyyy-MM-dd"))
    dated.hint("rebalance", "_run_date").write.partitionBy("_run_date").options(**JSON_OPTIONS).json(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(staging)
    fs = base.getFileSystem(conf)
    written = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("_run_date="):
            continue
        ds = dt.date.fromisoformat(name.split("=", 1)[1])
        move_folder(spark, status.getPath().toString(), day_folder(root, table, ds))
        written.append(ds)
    fs.delete(base, True)
    return sorted(written)
