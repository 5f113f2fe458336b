"""The incremental item-fact refresh against a plain replay of its rule."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

from pyspark.sql import functions as F

from marketlake.plans import warehouse
from marketlake.plans.models import Models
from marketlake.plans.warehouse import FACT_KEYS, replay_item_fact
from marketlake.schemas import SOURCE_SCHEMAS
from marketlake.sources.tables import read_source
from tests.compare import rows_of


def test_refresh_equals_replayed_rule(spark, small_dir):
    start = dt.date(2025, 8, 20)
    days = [start + dt.timedelta(days=i) for i in range(1, 9)]
    path = os.path.join(tempfile.mkdtemp(prefix="marketlake-fact-"), "fact")
    got = replay_item_fact(spark, lambda ds: Models.from_sources(spark, small_dir, as_of=ds), start, days, path)
    logs = {n: read_source(spark, small_dir, n)
            for n in ("order_headers", "order_items", "order_reviews", "customers", "order_payments")}
    path2 = os.path.join(tempfile.mkdtemp(prefix="marketlake-fact-"), "fact")
    narrowed = replay_item_fact(spark, lambda ds: Models.from_sources(spark, small_dir, as_of=ds), start, days,
                                path2, logs=logs)

    # The rule, replayed with a dictionary keyed by (order_id, order_item_id).
    state = {}
    columns = None
    for i, ds in enumerate([start] + days):
        fact = Models.from_sources(spark, small_dir, as_of=ds).fact_order_items_sellers
        columns = fact.columns
        if state:
            mark = max(r["updated_at_timestamp"] for r in state.values())
            fact = fact.where(F.col("updated_at_timestamp") >= F.lit(mark))
        for r in fact.collect():
            state[(r.order_id, r.order_item_id)] = r.asDict()
    expected = rows_of(tuple(v[c] for c in columns) for v in state.values())
    assert rows_of(tuple(r) for r in got.select(*columns).collect()) == expected
    assert rows_of(tuple(r) for r in narrowed.select(*columns).collect()) == expected
    assert got.groupBy(*FACT_KEYS).count().where("count > 1").count() == 0


def test_refresh_leaves_the_change_logs_in_place(spark, monkeypatch):
    """Only the keys of changed orders travel, however large the logs are."""
    logs = {
        name: spark.range(9).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[name]])
        for name in ("order_headers", "order_items", "order_reviews", "customers", "order_payments")
    }
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        for held, join in ((1 << 20, "BroadcastHashJoin"), (1, "SortMergeJoin")):
            monkeypatch.setattr(warehouse, "HELD_KEYS", held)
            landing = warehouse.changed_order_models(logs, dt.date(2025, 8, 21), 5_000_000).landing
            for table in landing.values():
                plan = table._jdf.queryExecution().sparkPlan().toString()
                assert {"BroadcastHashJoin", "SortMergeJoin"} & set(re.findall(r"\w+Join", plan)) == {join}
                assert table.count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_refreshes_read_the_change_logs_once(spark, small_dir, monkeypatch):
    """The first refresh stores what all of them need of the logs."""
    logs = {n: read_source(spark, small_dir, n)
            for n in ("order_headers", "order_items", "order_reviews", "customers", "order_payments")}
    read, narrow = [], warehouse.changed_order_models

    def noting(given, as_of, mark_micros):
        read.append({n: frozenset(given[n].inputFiles()) for n in ("order_headers", "order_items", "order_reviews", "customers")})
        return narrow(given, as_of, mark_micros)

    monkeypatch.setattr(warehouse, "changed_order_models", noting)
    path = os.path.join(tempfile.mkdtemp(prefix="marketlake-fact-"), "fact")
    days = [dt.date(2025, 8, 21), dt.date(2025, 8, 22)]
    replay_item_fact(spark, lambda ds: Models.from_sources(spark, small_dir, as_of=ds), dt.date(2025, 8, 20), days, path, logs=logs)
    assert len(read) == 2 and read[0] == read[1]
    assert not any(files & set(logs[n].inputFiles()) for n, files in read[0].items())
