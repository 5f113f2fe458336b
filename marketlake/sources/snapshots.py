"""Whole-table snapshot feeds: CSV files, and CSV bodies fetched over HTTP.

A snapshot lands by replacing its landing table in full; rows missing from a
new snapshot disappear, exact copies are kept and no key is enforced.
"""

from __future__ import annotations

import hashlib
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sinks import files

#: Bytes copied per read while a fetched page is streamed to storage.
FETCH_CHUNK_BYTES = 1 << 20


def csv_snapshot_load(
    spark: SparkSession, path: str | list[str], schema: T.StructType | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a CSV snapshot with one header line; a malformed line fails the read.

    The header must name the schema's columns in order (a renamed or missing
    column fails the read). With no schema the column types are inferred
    (an extra pass over the file). ``path`` may be a list of files. A file is
    read by several tasks; ``multi_line`` allows line breaks within values, at
    the cost of one task per file.
    """
    reader = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("enforceSchema", "false")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def _fetch_default(url: str, timeout: float):
    return urllib.request.urlopen(url, timeout=timeout)


def _open_output(path: str):
    """An output stream for ``path`` on local, HDFS or object storage (via pyarrow)."""
    from pyarrow import fs as pafs

    if path.startswith("file:") or "://" not in path:
        local = "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path
        filesystem, target = pafs.LocalFileSystem(), local
    else:
        filesystem, target = pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
    return filesystem.open_output_stream(target)


def page_path(staging_dir: str, url: str) -> str:
    """Where a fetched page is stored: named by a hash of its URL, so a retried
    task rewrites the same file."""
    return f"{staging_dir.rstrip('/')}/page-{hashlib.sha256(url.encode('utf-8')).hexdigest()[:24]}.csv"


def http_fetch_pages(
    urls: DataFrame,
    staging_dir: str,
    timeout: float = 60.0,
    fetcher: Callable[[str, float], object] | None = None,
) -> DataFrame:
    """Stream each URL's body to a file under ``staging_dir`` on the executors.

    Returns one row per URL: ``url``, ``path`` and ``bytes``. Each URL is
    fetched by one task, in parallel across URLs, and copied in chunks of
    ``FETCH_CHUNK_BYTES``, so no task holds a whole body in memory. An HTTP
    error or a time-out fails the job. ``fetcher(url, timeout)`` returns a
    binary file-like object; it defaults to ``urllib``.
    """
    fetch = fetcher or _fetch_default

    def download(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {"url": [], "path": [], "bytes": []}
            for url in pdf["url"]:
                path = page_path(staging_dir, url)
                body = fetch(url, timeout)
                size = 0
                try:
                    with _open_output(path) as sink:
                        while chunk := body.read(FETCH_CHUNK_BYTES):
                            sink.write(chunk)
                            size += len(chunk)
                finally:
                    body.close()
                out["url"].append(url)
                out["path"].append(path)
                out["bytes"].append(size)
            yield pd.DataFrame(out)

    return urls.select(F.col("url").cast(T.StringType()).alias("url")).mapInPandas(
        download, "url string, path string, bytes long"
    )


def http_csv_ingest(
    urls: DataFrame,
    schema: T.StructType,
    staging_dir: str,
    timeout: float = 60.0,
    fetcher: Callable[[str, float], object] | None = None,
) -> DataFrame:
    """Fetch CSV snapshot pages on the executors and parse them into typed rows.

    The executors only move bytes (``http_fetch_pages``); Spark's CSV reader
    then parses every stored page in parallel in the JVM, with the same
    options as a file snapshot: one header line per page naming the schema's
    columns, and a malformed line failing the job. Only the list of page
    paths (one per URL) reaches the driver.
    """
    spark = urls.sparkSession
    staging_dir = files.qualified(spark, staging_dir)
    pages = [r["path"] for r in http_fetch_pages(urls, staging_dir, timeout, fetcher).select("path").collect()]
    if not pages:
        return spark.createDataFrame([], schema)
    return csv_snapshot_load(spark, pages, schema)
