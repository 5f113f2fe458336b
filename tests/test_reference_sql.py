"""Every job that has reference SQL gives the same rows as the SQL in DuckDB."""

from __future__ import annotations

import pytest

from marketlake import jobs
from marketlake.plans.sql import available, reference_sql
from tests.compare import assert_same, duck

NAMES = available()
# Jobs that write landing tables and archives; run once, at the medium scale.
WRITING = {n for n in NAMES if n.startswith("land_")} | {"backfill_range", "ingest_day", "json_extract_roundtrip"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, medium_dir, name):
    df = getattr(jobs, name)(spark, medium_dir)
    assert_same(df, duck(medium_dir), reference_sql(name))


@pytest.mark.parametrize("name", sorted(set(NAMES) - WRITING))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), reference_sql(name))
