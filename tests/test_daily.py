"""The daily run of the whole warehouse: its figures, and stops at many steps."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import daily
from marketlake.plans.models import BUILD_ORDER, Models
from marketlake.plans.warehouse import read_fact
from marketlake.schemas import CHANGE_LOGS, SPECS, STAMP
from marketlake.sinks import landing
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def finished(spark, small_dir):
    root = tempfile.mkdtemp(prefix="marketlake-daily-")
    return root, spark_rows(jobs.daily_warehouse_run(spark, small_dir, root))


def _tables(spark, root):
    """Content of every stored table, and the versions they have."""
    stored = {name: landing.read(spark, f"{root}/landing", spec.landing) for name, spec in SPECS.items()}
    stored |= {name: landing.read(spark, f"{root}/tables", name) for name, _, kind in BUILD_ORDER if kind == "table"}
    stored["fact"] = read_fact(spark, f"{root}/tables/fact_order_items_sellers")
    return {name: spark_rows(df) for name, df in stored.items()}


def test_each_day_has_every_model(spark, finished, small_dir):
    root, rows = finished
    assert len(rows) == 5 * len(BUILD_ORDER)
    last = {r[1]: r for r in rows if r[0] == "2025-08-27"}
    models = Models.from_sources(spark, small_dir, as_of=dt.date(2025, 8, 27))
    for name, attr, kind in BUILD_ORDER:
        if kind != "partitioned":
            model = getattr(models, attr)
            newest = F.max(STAMP) if STAMP in model.columns else F.lit(None)
            assert last[name][2:4] == spark_rows(model.agg(F.count("*"), newest))[0], name
    for name in CHANGE_LOGS:
        assert os.path.isdir(f"{root}/archive/{SPECS[name].landing}/2025/08/25")


def test_failed_tests_are_counted(spark):
    """Made-up rows: one repeated id, one null id and a null name."""
    rows = spark.createDataFrame([("a", "x"), ("a", None), (None, "x")], "id string, name string")
    parts = daily.union_all(daily._standing("m", rows, {"m": (["id"], ["name"])}))
    assert spark_rows(parts.groupBy("model").agg(F.sum("rows"), F.max("newest_update"), F.sum("failed_tests"))) == [("m", 3, None, 3)]


def test_a_model_is_tested_in_one_pass(spark, tmp_path):
    """Nulls are no repeated value, and a model without rows fails nothing."""
    schema, stamp = f"id string, name string, {STAMP} timestamp", dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
    for rows, expected in (
        ([(None, "x", stamp), (None, "x", None)], (2, stamp, 1)),
        ([("a", "x", stamp), ("a", "x", stamp), ("b", "x", None)], (3, stamp, 1)),
        ([("a", "x", None), ("b", "x", None)], (2, None, 0)),
        ([], (0, None, 0)),
    ):
        path = str(tmp_path / f"rows-{len(list(tmp_path.iterdir()))}")
        spark.createDataFrame(rows, schema).write.parquet(path)
        standing = daily.union_all(daily._standing("m", spark.read.schema(schema).parquet(path), {"m": (["id"], ["name"])}))
        assert standing._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
        as_one = standing.agg(F.sum("rows"), F.max("newest_update") == F.lit(expected[1]), F.sum("failed_tests"))
        assert tuple(as_one.first()) == (expected[0], None if expected[1] is None else True, expected[2])


def test_a_repeated_run_writes_nothing(spark, finished, small_dir):
    root, rows = finished
    before = sorted(os.listdir(f"{root}/landing/orders")), _tables(spark, root)
    assert spark_rows(jobs.daily_warehouse_run(spark, small_dir, root)) == rows
    assert (sorted(os.listdir(f"{root}/landing/orders")), _tables(spark, root)) == before


def test_stops_at_many_steps_change_nothing(spark, finished, small_dir, monkeypatch):
    """Every eleventh write of a table version stops half done, and so does each second refresh."""
    root, rows = finished
    other = tempfile.mkdtemp(prefix="marketlake-daily-")
    commit, refresh, calls = landing.commit, daily.refresh_item_fact, {"commit": 0, "refresh": 0}

    def stopping_commit(spark, df, root, table, through):
        calls["commit"] += 1
        if calls["commit"] % 11 == 5:
            os.makedirs(f"{root}/{table}/v{len(landing.versions(spark, root, table)) + 1:06d}_{through}", exist_ok=True)
            raise RuntimeError("stopped")
        return commit(spark, df, root, table, through)

    def stopping_refresh(*args):
        refresh(*args)
        calls["refresh"] += 1
        if calls["refresh"] % 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(landing, "commit", stopping_commit)
    monkeypatch.setattr(daily, "refresh_item_fact", stopping_refresh)
    stops = 0
    while stops < 40:
        try:
            found = jobs.daily_warehouse_run(spark, small_dir, other)
            break
        except RuntimeError:
            stops += 1
    assert 5 < stops < 40
    assert spark_rows(found) == rows
    assert _tables(spark, other) == _tables(spark, root)
