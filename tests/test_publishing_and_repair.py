"""Published reports, composite keys, and the repair of a stored item fact."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators import quality
from marketlake.plans import warehouse as WH
from marketlake.plans.models import Models
from tests.compare import spark_rows


def test_composite_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("a", None), ("A", 1)], "x string, y long")
    found = quality.check_composite_keys({"m": (rows, ["x", "y"]), "fine": (rows.distinct(), ["x", "y"]), "empty": (rows.limit(0), ["x", "y"])})
    assert {tuple(r) for r in found.collect()} == {("m", "x, y", 5, 1, 2, False), ("fine", "x, y", 3, 0, 0, True), ("empty", "x, y", 0, 0, 0, True)}


def test_views_hold_the_reports(spark, odd_dir):
    found = jobs.publish_reports(spark, odd_dir)
    rows = {(r["report"], r["item"], r["measure"]): r["value"] for r in found.collect()}
    assert len(rows) == found.count()
    reports = {name for name, *_ in rows}
    assert len(reports) == 15
    for name in reports:
        assert spark_rows(spark.table(name)) == spark_rows(getattr(jobs, name)(spark, odd_dir))
    total = lambda name: sum(v for (report, _, measure), v in rows.items() if (report, measure) == (name, "orders"))
    assert total("report_monthly_orders") == total("report_orders_by_region") > 0
    month = spark.table("report_monthly_orders").where("month IS NOT NULL").first()
    assert rows["report_monthly_orders", month["month"].isoformat(), "orders"] == month["orders"]
    assert ("report_orders_per_customer", "all", "customers") in rows


@pytest.fixture
def stale(spark, small_dir):
    """A stored fact that lacks a line, holds one too many, and has one with an
    old price and one on a wrong date; and the full build."""
    full = Models.from_sources(spark, small_dir).fact_order_items_sellers
    keys = [tuple(r) for r in full.select(*WH.FACT_KEYS).orderBy(*WH.FACT_KEYS).limit(4).collect()]
    is_key = lambda k: (F.col("order_id") == k[0]) & (F.col("order_item_id") == k[1])
    missing, extra, price, date = keys
    old = full.where(~is_key(missing))
    old = old.withColumn("item_price", F.when(is_key(price), F.lit(1)).otherwise(F.col("item_price")).cast(full.schema["item_price"].dataType))
    old = old.withColumn("order_purchase_date", F.when(is_key(date), F.lit(dt.date(2020, 1, 1))).otherwise(F.col("order_purchase_date")))
    surplus = full.where(is_key(extra)).withColumn("order_item_id", F.lit(99).cast("long"))
    path = os.path.join(tempfile.mkdtemp(prefix="marketlake-fact-"), "fact")
    WH.write_partitioned_clustered(old.unionByName(surplus), path, WH.FACT_PARTITION, WH.FACT_CLUSTER)
    expected = {(*missing, "missing", None), (extra[0], 99, "surplus", None), (*price, "changed", "item_price"), (*date, "changed", "order_purchase_date")}
    return path, full, expected


def test_repair_mends_only_what_differs(spark, stale):
    path, full, expected = stale
    untouched = set(WH.stored_partitions(spark, path, WH.FACT_PARTITION))
    before = {name: set(os.listdir(f"{path}/{name}")) for name in untouched}
    assert {tuple(r) for r in WH.mend_item_fact(spark, path, full).collect()} == expected
    assert spark_rows(WH.read_fact(spark, path)) == spark_rows(full)
    assert WH.mend_item_fact(spark, path, full).count() == 0
    after = set(WH.stored_partitions(spark, path, WH.FACT_PARTITION))
    assert "order_purchase_date=2020-01-01" not in after
    assert sum(before.get(name) != set(os.listdir(f"{path}/{name}")) for name in after) <= 4


def test_stopped_repair_leaves_the_old_or_the_mended_fact(spark, stale, monkeypatch):
    path, full, expected = stale
    old = spark_rows(WH.read_fact(spark, path))

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # stops while it writes the new partitions
        patched.setattr(WH, "write_partitioned_clustered", stop)
        with pytest.raises(KeyboardInterrupt):
            WH.mend_item_fact(spark, path, full)
    assert spark_rows(WH.read_fact(spark, path)) == old
    with monkeypatch.context() as patched:  # stops once all of them are staged
        patched.setattr(WH, "switch_partitions", stop)
        with pytest.raises(KeyboardInterrupt):
            WH.mend_item_fact(spark, path, full)
    WH.finish_switches(spark, path)
    assert spark_rows(WH.read_fact(spark, path)) == spark_rows(full)


def test_refreshed_fact_goes_stale_and_is_repaired(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="marketlake-fact-"), "fact")
    found = jobs._refreshed_fact(spark, small_dir, path)
    full = Models.from_sources(spark, small_dir, as_of=jobs.REFRESH_DAYS[-1]).fact_order_items_sellers
    differing = set(spark_rows(found)) ^ set(spark_rows(full))
    repaired = jobs.repair_item_fact(spark, small_dir, path).collect()
    assert {r["order_id"] for r in repaired} == {r[0] for r in differing}
    assert spark_rows(WH.read_fact(spark, path)) == spark_rows(full)


def test_repair_moves_no_whole_lines(spark, stale, monkeypatch):
    """Built lines stay with their orders; of the stored ones keys and digests travel."""
    path, full, expected = stale
    plans, materialize = [], WH.materialize

    def noted(df, purpose, **options):
        plans.append(df._jdf.queryExecution().toString())
        return materialize(df, purpose, **options)

    monkeypatch.setattr(WH, "materialize", noted)
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        assert {tuple(r) for r in WH.mend_item_fact(spark, path, full).collect()} == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    physical = plans[0].split("== Physical Plan ==")[1]
    assert "FullOuter" in physical
    assert not re.search(r"Exchange hashpartitioning\(order_id#\d+, order_item_id#", physical)
