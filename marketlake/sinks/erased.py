"""What was erased from the landing tables, so that no load brings it back.

The source databases keep their own history, and a load that is repeated reads
it again. The ids of erased records are therefore kept beside the landing
tables, and every load passes its rows through `withheld` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import TableSpec
from marketlake.session import HELD_KEYS
from marketlake.sinks import files

#: By source table, the id that erasure goes by and the columns that are emptied;
#: without columns the whole row goes.
ERASABLE = {
    "customers": ("customer_id", []),
    "order_reviews": ("order_id", ["review_comment_title", "review_comment_message"]),
}


def _path(landing_root: str, spec: TableSpec) -> str:
    return f"{landing_root.rstrip('/')}/_erased/{spec.landing}"


def remember(ids: DataFrame, spec: TableSpec, landing_root: str) -> None:
    """Add ids to those whose records are erased. Once this returns, loads obey it."""
    ids.select(ERASABLE[spec.source][0]).distinct().write.mode("append").parquet(_path(landing_root, spec))


def erased_ids(spark: SparkSession, spec: TableSpec, landing_root: str) -> DataFrame | None:
    """The ids whose records are erased, or None. What checks many tables for
    them reads and counts them once and hands them on."""
    path = _path(landing_root, spec)
    if spec.source not in ERASABLE or not files.exists(spark, f"{path}/_SUCCESS"):
        return None
    ids = spark.read.parquet(path)  # an id that was erased twice may be there twice
    return F.broadcast(ids) if ids.count() <= HELD_KEYS else ids


def withheld(spark: SparkSession, rows: DataFrame, spec: TableSpec, landing_root: str) -> DataFrame:
    """``rows`` of a source table without what was erased from its landing table."""
    return without_erased(rows, spec, erased_ids(spark, spec, landing_root))


def without_erased(rows: DataFrame, spec: TableSpec, ids: DataFrame | None) -> DataFrame:
    """``rows`` of a table without what the erased ``ids`` stand for."""
    if ids is None:
        return rows
    key, emptied = ERASABLE[spec.source]
    if not emptied:
        return rows.join(ids, key, "left_anti").select(*rows.columns)
    marked = rows.join(ids.groupBy(key).agg(F.lit(True).alias("_erased")), key, "left")
    return marked.withColumns({c: F.when(F.col("_erased").isNull(), F.col(c)) for c in emptied}).select(*rows.columns)


def still_held(rows: DataFrame, spec: TableSpec, ids: DataFrame | None) -> DataFrame:
    """The rows that hold something which was to be erased."""
    if ids is None:
        return rows.limit(0)
    key, emptied = ERASABLE[spec.source]
    if emptied:
        rows = rows.where(F.coalesce(*[F.col(c) for c in emptied]).isNotNull())
    return rows.join(ids, key, "left_semi")
