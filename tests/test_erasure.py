"""Erasing persons who stopped buying, from tables, versions and archives."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

from marketlake import jobs
from marketlake.operators.current import current_rows
from marketlake.plans import erasure
from marketlake.plans import ingest as IN
from marketlake.plans.models import Models
from marketlake.schemas import SPECS
from marketlake.sinks import erased, landing
from marketlake.sources.json_extract import archive_by_run_date, json_batch_load
from marketlake.sources.tables import read_source
from tests.compare import spark_rows

BEFORE = dt.datetime(2025, 3, 1)


def test_inactive_persons_are_erased_everywhere(spark, small_dir):
    m = Models.from_sources(spark, small_dir)
    person = {r["customer_id"]: r["customer_unique_id"] for r in m.stg_customers.collect()}
    bought = defaultdict(list)
    for r in m.stg_orders.collect():
        if r["customer_id"] in person:
            bought[person[r["customer_id"]]].append((r["order_purchase_timestamp"], r["order_id"]))
    gone = {p for p, orders in bought.items() if max(orders)[0] < BEFORE}
    customers, orders = {c for c, p in person.items() if p in gone}, {o for p in gone for _, o in bought[p]}
    commented = [r for r in m.stg_order_reviews.collect() if r["order_id"] in orders and (r["review_comment_title"] or r["review_comment_message"]) is not None]
    lines = m.fact_order_items_sellers.collect()

    work = tempfile.mkdtemp(prefix="marketlake-erasure-")
    found = {r["table"]: tuple(r)[1:] for r in jobs.erase_inactive_customers(spark, small_dir, work).collect()}
    assert customers and commented
    assert found == {
        "customers": (len(person), len(customers), 0),
        "order_reviews": (m.stg_order_reviews.count(), 0, len(commented)),
        "dim_customers": (len(person), len(customers), 0),
        "fact_order_items_sellers": (len(lines), 0, sum(r["customer_id"] in customers for r in lines)),
    }

    def held():
        for name in ("customers", "order_reviews"):
            spec = SPECS[name]
            for v in landing.versions(spark, f"{work}/landing", spec.landing):
                yield name, spark.read.schema(spec.schema).parquet(v.path)
            yield name, json_batch_load(spark, f"{work}/archive/{spec.landing}/*/*/*", spec.schema)

    def assert_clean():
        for name, rows in held():
            for r in rows.collect():
                if name == "customers":
                    assert r["customer_id"] not in customers
                elif r["order_id"] in orders:
                    assert r["review_comment_title"] is None and r["review_comment_message"] is None

    assert_clean()
    # The archives keep everything else.
    spec = SPECS["customers"]
    log = read_source(spark, small_dir, "customers").select(*spec.columns).where("updated_at_timestamp IS NOT NULL")
    archived = json_batch_load(spark, f"{work}/archive/{spec.landing}/*/*/*", spec.schema)
    assert spark_rows(archived) == spark_rows(log.where(~log["customer_id"].isin(sorted(customers))))

    # Repeating an old day's load, and erasing again, bring nothing back and change nothing.
    old = min(r["updated_at_timestamp"] for r in log.collect() if r["customer_id"] in customers).date() + dt.timedelta(days=1)
    IN.ingest_day(spark, read_source(spark, small_dir, "customers"), spec, old, f"{work}/landing", f"{work}/archive")
    assert os.path.isdir(f"{work}/archive/{spec.landing}/{old:%Y/%m/%d}")
    assert_clean()
    again = jobs.erase_inactive_customers(spark, small_dir, work).collect()
    assert all(r["rows_removed"] == r["rows_changed"] == 0 for r in again)


def test_erased_ids_are_counted_once_per_table(spark, small_dir, monkeypatch):
    counted, ids = [], erased.erased_ids

    def noting(spark, spec, landing_root):
        counted.append(spec.source)
        return ids(spark, spec, landing_root)

    work = tempfile.mkdtemp(prefix="marketlake-erasure-")
    monkeypatch.setattr(erasure, "erased_ids", noting)
    jobs.erase_inactive_customers(spark, small_dir, work)
    assert sorted(counted) == ["customers", "order_reviews"]


def test_the_least_change_is_seen(spark):
    """Made-up rows: one microsecond, and a null in place of its name."""
    schema = "id string, at timestamp, text string"
    at = dt.datetime(2025, 1, 1, 12, 0, 0, 1)
    before = spark.createDataFrame([("a", at, "x"), ("b", at, None), ("c", at, "null"), ("d", at, "y")], schema)
    after = spark.createDataFrame([("a", at + dt.timedelta(microseconds=1), "x"), ("b", at, None), ("c", at, None)], schema)
    assert spark_rows(erasure._changes("t", before, after, ["id"])) == [("t", 4, 1, 2)]


def test_lines_are_placed_by_order_once(spark):
    """Joined to orders, the current lines stay where the log was shuffled to."""
    log = spark.createDataFrame([("o", 1, 5, dt.datetime(2025, 1, 1)), ("o", 1, 6, dt.datetime(2025, 1, 2))], "order_id string, item long, price long, updated_at_timestamp timestamp")
    orders = spark.createDataFrame([("o",)], "order_id string").hint("merge")
    placed, plain = (current_rows(log, ["item", "order_id"], placed_by=by).join(orders, "order_id") for by in ("order_id", None))
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange") for df in (placed, plain)]
    assert shuffles == [2, 3]
    assert spark_rows(placed) == spark_rows(plain)


def test_archives_are_compressed(spark, tmp_path):
    spec = SPECS["customers"]
    row = ("c", "p", 1, "city", "SP", dt.datetime(2025, 1, 1))  # made up
    archive_by_run_date(spark, spark.createDataFrame([row], spec.schema), str(tmp_path), spec.landing)
    assert [f.suffix for f in tmp_path.glob("customers/2025/01/02/part-*")] == [".gz"]
