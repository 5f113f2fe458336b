"""Parquet source tables: one file or folder per table under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import SOURCE_SCHEMAS
from marketlake.sinks import files

#: Column names of the files read so far, by path and time of the last change.
_KNOWN_COLUMNS: dict[tuple[str, int], frozenset[str]] = {}


def _columns(spark: SparkSession, path: str) -> frozenset[str]:
    """The columns that a table's files hold; they are opened once while unchanged."""
    version = (path, files.changed_at(spark, path))
    if version not in _KNOWN_COLUMNS:
        _KNOWN_COLUMNS[version] = frozenset(spark.read.parquet(path).columns)
    return _KNOWN_COLUMNS[version]


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a marketplace source table with its declared schema.

    A declared column that the files lack raises here, and a changed type fails
    the scan, rather than silently changing a model's output. Column pruning
    and filter pushdown still reach the parquet reader.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.read
    schema = SOURCE_SCHEMAS.get(name)
    if schema is not None:
        missing = set(schema.fieldNames()) - _columns(spark, path)
        if missing:
            raise ValueError(f"{path} lacks the columns {sorted(missing)}")
        reader = reader.schema(schema)
    return reader.parquet(path)
