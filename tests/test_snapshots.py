"""Snapshot feeds fetched over HTTP-style URLs and parsed by Spark's CSV reader."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlake.schemas import SPECS
from marketlake.sources.snapshots import http_csv_ingest

# Made-up seller rows for the test, with quotes, accents, a comma and spaces.
PAGE = (
    "seller_id,seller_zip_code_prefix,seller_city,seller_state\r\n"
    's1,1037,"São Paulo, centro",SP\r\n'
    's2,22790," rio de janeiro ",RJ\r\n'
    's3,1037,"say ""hi""",SP\r\n'
)


def _page(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="marketlake-feed-")
    path = os.path.join(folder, "sellers.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return "file://" + path


def test_fetched_pages_parse_with_text_kept(spark):
    urls = spark.createDataFrame([(_page(PAGE),)], "url string")
    rows = http_csv_ingest(urls, SPECS["sellers"].schema, tempfile.mkdtemp(prefix="marketlake-fetch-"))
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("s1", 1037, "São Paulo, centro", "SP"), ("s2", 22790, " rio de janeiro ", "RJ"),
                   ("s3", 1037, 'say "hi"', "SP")]


def test_fetch_error_fails_the_job(spark):
    def broken(url, timeout):
        raise OSError(f"HTTP 503 for {url}")

    urls = spark.createDataFrame([("http://feed.invalid/sellers.csv",)], "url string")
    with pytest.raises(Exception):
        http_csv_ingest(urls, SPECS["sellers"].schema, tempfile.mkdtemp(), fetcher=broken)


def test_renamed_column_fails_the_read(spark):
    urls = spark.createDataFrame([(_page(PAGE.replace("seller_city", "city")),)], "url string")
    with pytest.raises(Exception):
        http_csv_ingest(urls, SPECS["sellers"].schema, tempfile.mkdtemp()).collect()
