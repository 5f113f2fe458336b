"""Loads and refreshes that are stopped, repeated or run out of order."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from marketlake import jobs, session
from marketlake.operators.current import latest_per_key
from marketlake.operators.merge import extract_daily_window
from marketlake.plans import ingest, warehouse
from marketlake.schemas import SPECS, STAMP
from marketlake.sinks import files
from marketlake.sinks.tables import read_table, write_partitioned_clustered
from marketlake.sources.tables import read_source


def test_daily_window_does_not_follow_the_machines_zone(spark, small_dir, monkeypatch):
    rows = read_source(spark, small_dir, "order_headers")
    expected = rows.where(F.to_date(STAMP) == "2025-08-20").count()
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        assert expected > 0 and extract_daily_window(rows, dt.date(2025, 8, 21)).count() == expected
    finally:
        monkeypatch.undo()
        time.tzset()


def test_runs_out_of_order_bring_no_old_rows_back(spark, small_dir):
    spec, work = SPECS["order_headers"], session.new_work_dir(spark, "test")
    source = read_source(spark, small_dir, spec.source)
    for day in (dt.date(2025, 8, 27), dt.date(2025, 7, 20), dt.date(2025, 8, 25)):
        result = ingest.catch_up(spark, source, spec, day, f"{work}/landing", f"{work}/archive")
        assert result.merged_through == dt.date(2025, 8, 27)
    ingest.ingest_day(spark, source, spec, dt.date(2025, 6, 1), f"{work}/landing", f"{work}/archive")
    table = ingest.backfill_range(spark, source, spec, dt.date(2025, 1, 1), dt.date(2025, 6, 1), f"{work}/landing")
    newest = latest_per_key(source.select(*spec.columns), spec.keys, spec.ts)
    assert table.exceptAll(newest).count() == 0 and newest.exceptAll(table).count() == 0


def test_streams_take_rows_of_any_date_and_resume(spark, small_dir):
    """Some orders are stamped again, later than any run date."""
    folder, work = session.new_work_dir(spark, "test"), session.new_work_dir(spark, "test")
    orders = read_source(spark, small_dir, "order_headers").limit(300)
    later = orders.where("order_id < '4'").withColumn(STAMP, F.lit("2025-09-03 10:00:00").cast("timestamp"))
    session.materialize(orders.unionByName(later), "test").write.parquet(f"{folder}/order_headers.parquet")
    table = jobs.stream_upsert_orders(spark, folder, work_dir=work)
    newest = latest_per_key(read_source(spark, folder, "order_headers"), ["order_id"], STAMP)
    assert newest.select(*table.columns).exceptAll(table).count() == 0 and table.count() == newest.count()
    before = files.list_folders(spark, f"{work}/landing")
    assert jobs.stream_upsert_orders(spark, folder, work_dir=work).count() == newest.count()
    assert files.list_folders(spark, f"{work}/landing") == before


def test_a_stopped_partition_switch_is_completed(spark, monkeypatch):
    path = f"{session.new_work_dir(spark, 'test')}/fact"
    rows = spark.createDataFrame([(i, f"2025-01-0{i % 3 + 1}", 0) for i in range(30)], "id long, day string, v int")
    write_partitioned_clustered(rows, path, "day", ["id"])
    # Everything of day 3 moves to day 1, so one partition is emptied.
    new = rows.where("day != '2025-01-02'").withColumn("v", F.lit(1)).withColumn("day", F.lit("2025-01-01"))
    moves, swap = [], files.swap_in

    def stop_after_setting_aside(s, src, dst, aside):
        if moves:
            raise RuntimeError("stopped")
        moves.append(dst)
        swap(s, None, dst, aside)
        raise RuntimeError("stopped")

    monkeypatch.setattr(files, "swap_in", stop_after_setting_aside)
    with pytest.raises(RuntimeError):
        warehouse.upsert_partitioned(spark, path, new, ["id"], "day", ["id"])
    monkeypatch.undo()
    warehouse.finish_switches(spark, path)
    warehouse.finish_switches(spark, path)
    found = {r["id"]: (str(r["day"]), r["v"]) for r in read_table(spark, path).collect()}
    assert found == {i: ("2025-01-02", 0) if i % 3 == 1 else ("2025-01-01", 1) for i in range(30)}


def test_a_missing_source_column_is_an_error(spark, small_dir):
    folder = session.new_work_dir(spark, "test")
    spark.read.parquet(os.path.join(small_dir, "sellers.parquet")).withColumnRenamed("seller_state", "state").write.parquet(
        f"{folder}/sellers.parquet"
    )
    with pytest.raises(ValueError, match="seller_state"):
        read_source(spark, folder, "sellers")


def test_distinct_products_of_many_small_sellers(spark):
    from marketlake.plans.approx import approx_seller_distinct_products

    items = spark.range(60_000).select((F.col("id") % 4000).cast("string").alias("seller_id"), F.col("id").cast("string").alias("product_id"))
    off = approx_seller_distinct_products(items).where("abs(est_products - 15) > 0.05 * 15")
    assert off.count() == 0
