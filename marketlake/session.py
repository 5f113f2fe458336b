"""Session settings and the shared work folder.

Jobs that write (landing tables, archives, checkpoints) put their output under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. The folder
is read from the session; callers that run without a cluster (tests, a
laptop) set it when they build the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on. Times are compared and truncated in UTC, and
#: AQE re-plans joins and partition counts from runtime statistics. Ids are most
#: of what is stored, and zstd halves them where the default leaves them as they are.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

#: Keys that every executor can hold (about 100 MB of ids); tables are joined to more by a shuffle.
HELD_KEYS = 1 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on and return the session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must never fall back to a
    folder that only one machine can see.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint root for one run.

    The name is unique per call, so reruns never overwrite each other and no
    job needs to clear an older run's files.
    """
    return f"{checkpoint_root(spark)}/marketlake/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint root
    and read it back.

    Later steps then read the stored rows instead of recomputing the plan,
    and the lineage is cut, so a lost executor costs a re-read rather than a
    recomputation from the sources. The plan runs once (a reliable RDD
    checkpoint of an unpersisted plan would run it twice). ``options`` are the
    writer's, such as ``compression``.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def joined_where_placed(spark: SparkSession) -> Iterator[None]:
    """Within, a join on several keys leaves a side in place that one of them
    already placed, such as order lines that were joined to their orders.

    Only for keys with many values of few rows each, as all rows of a value
    stay in one task.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)
