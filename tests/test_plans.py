"""Plan shape: filters reach the scan, no model crosses rows pairwise or calls
row-at-a-time Python, rankings are ordered limits."""

from __future__ import annotations

import inspect

import datetime as dt

import pytest

from marketlake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.extract_daily_window(spark, small_dir, dt.date(2025, 8, 27)))
    assert "PushedFilters: [IsNotNull(updated_at_timestamp), GreaterThanOrEqual(updated_at_timestamp" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.report_payment_revenue(spark, small_dir))
    assert "ReadSchema: struct<payment_type:string,payment_value:double>" in plan


#: Jobs that write tables run their plans themselves.
WRITING = {"backfill_range", "incremental_fact_refresh", "ingest_day", "json_extract_roundtrip", "warehouse_build"}
PLAN_JOBS = sorted(
    n for n, f in vars(jobs).items()
    if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith(("_", "land_", "stream_"))
    and n not in WRITING
)


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_pairwise_joins_or_row_udfs(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name} plans a {bad}"


def test_top_n_is_an_ordered_limit(spark, small_dir):
    plan = jobs.report_top_customers(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit 10" in plan and "Sort [" in plan
    physical = _plan(jobs.report_top_customers(spark, small_dir))
    assert "TakeOrderedAndProject" in physical


def test_current_rows_combine_before_the_shuffle(spark, small_dir):
    from marketlake.operators.current import current_rows
    from marketlake.sources.tables import read_source

    plan = _plan(current_rows(read_source(spark, small_dir, "order_items"), ["order_id", "order_item_id"]))
    assert "partial_max(struct(" in plan
    below_exchange = plan.split("Exchange")[1]
    assert "partial_max" in below_exchange


def test_no_unchecked_broadcast_hints(spark, small_dir):
    for name in ("fact_order_items_sellers", "report_category_revenue", "dim_sellers", "lead_first_sale"):
        logical = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().analyzed().toString()
        assert "broadcast" not in logical.lower()
