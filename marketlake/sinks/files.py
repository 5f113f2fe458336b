"""Folder operations on the cluster's file system (HDFS, object stores, local).

These run on the driver and touch metadata only; data is never read here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def changed_at(spark: SparkSession, path: str) -> int:
    """When a file or folder last changed, in milliseconds since 1970."""
    p, fs = _fs(spark, path)
    return int(fs.getFileStatus(p).getModificationTime())


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    p, fs = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def move_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder this library wrote to ``dst``, replacing an older copy there."""
    s, fs = _fs(spark, src)
    d, _ = _fs(spark, dst)
    if fs.exists(d):
        fs.delete(d, True)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote earlier in the same run."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def make_folder(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def swap_in(spark: SparkSession, src: str | None, dst: str, aside: str | None) -> None:
    """Move what is at ``dst`` to ``aside``, then ``src`` to ``dst``.

    May be repeated after a stop at any point: what was set aside first stays there.
    """
    d, fs = _fs(spark, dst)
    moves = [(d, aside)] if aside and fs.exists(d) and not exists(spark, aside) else []
    for origin, to in [*moves, *([(_fs(spark, src)[0], dst)] if src else [])]:
        target = _fs(spark, to)[0]
        fs.mkdirs(target.getParent())
        if not fs.rename(origin, target):
            raise OSError(f"could not move {origin} to {to}")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme: one without belongs to Spark's default file system."""
    p, fs = _fs(spark, path)
    return fs.makeQualified(p).toString()
