"""Versioned landing tables: each merge writes a new version, switched in on success.

A landing table lives under ``<root>/<table>/``. Every committed merge is a
folder ``v<NNNNNN>_<YYYY-MM-DD>`` holding parquet files and Spark's
``_SUCCESS`` marker; the date is the last run date merged. The current table
is the newest folder with a marker. A failed or interrupted write leaves no
marker, so readers keep seeing the previous version and a restart resumes at
the first run date not merged. Writing a new folder instead of overwriting
also avoids reading and overwriting the same files in one plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.sinks import files


@dataclass(frozen=True)
class Version:
    seq: int
    through: dt.date | None
    path: str


def _parse(root: str, table: str, name: str) -> Version | None:
    if not name.startswith("v") or "_" not in name:
        return None
    seq, _, day = name[1:].partition("_")
    if not seq.isdigit():
        return None
    through = dt.date.fromisoformat(day) if day and day != "full" else None
    return Version(int(seq), through, f"{root.rstrip('/')}/{table}/{name}")


def versions(spark: SparkSession, root: str, table: str) -> list[Version]:
    """Committed versions, oldest first."""
    out = []
    for name in files.list_folders(spark, f"{root.rstrip('/')}/{table}"):
        v = _parse(root, table, name)
        if v and files.exists(spark, f"{v.path}/_SUCCESS"):
            out.append(v)
    return sorted(out, key=lambda v: v.seq)


def current(spark: SparkSession, root: str, table: str) -> Version | None:
    vs = versions(spark, root, table)
    return vs[-1] if vs else None


def read(spark: SparkSession, root: str, table: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current version of a landing table, or None when none is committed."""
    v = current(spark, root, table)
    if v is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(v.path)


def commit(spark: SparkSession, df: DataFrame, root: str, table: str, through: dt.date | None) -> Version:
    """Write ``df`` as the next version; it becomes current once the write succeeds."""
    # A stopped write leaves a folder without a marker; its number is not used again.
    found = [_parse(root, table, name) for name in files.list_folders(spark, f"{root.rstrip('/')}/{table}")]
    seq = 1 + max((v.seq for v in found if v), default=0)
    label = through.isoformat() if through else "full"
    path = f"{root.rstrip('/')}/{table}/v{seq:06d}_{label}"
    df.write.mode("errorifexists").parquet(path)
    return Version(seq, through, path)


def create_if_missing(spark: SparkSession, like: DataFrame, root: str, table: str) -> DataFrame:
    """The current table, or an empty one with ``like``'s schema when none exists.

    An existing table is left alone and keeps its own schema.
    """
    existing = read(spark, root, table)
    if existing is not None:
        return existing
    empty = like.limit(0)
    commit(spark, empty, root, table, None)
    return read(spark, root, table)
