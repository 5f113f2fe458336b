"""Tables of change files, and status transitions that are counted from them."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import session
from marketlake.operators.current import latest_per_key
from marketlake.plans.warehouse import upsert_partitioned
from marketlake.sinks import files
from marketlake.sinks.changes import ChangeTable
from marketlake.sinks.tables import write_partitioned_clustered
from marketlake.streaming.jobs import _add_up, _changed_transitions

SCHEMA = T.StructType().add("id", "long").add("at", "long").add("v", "string")


def _table(spark, path):
    return ChangeTable(spark, path, SCHEMA, lambda rows: latest_per_key(rows, ["id"], "at"))


def test_batches_add_up_to_the_newest_rows_in_few_folders(spark):
    path, rng, newest = session.new_work_dir(spark, "test"), random.Random(3), {}
    assert _table(spark, path).current().count() == 0
    for batch in range(9):
        rows = [(rng.randrange(40), rng.randrange(1000), rng.choice("abc")) for _ in range(20)]
        for i, at, v in rows:
            newest[i] = max(newest.get(i, (-1, "")), (at, v))
        table = _table(spark, path) if batch % 3 == 0 else table  # a restart now and then
        table.add(spark.createDataFrame(rows, SCHEMA), batch)
        assert table.committed(batch) and not table.committed(batch + 1)
        assert table.batch(batch).count() == len({r[0] for r in rows})
        table.compact()
        assert {r.id: (r.at, r.v) for r in table.current().collect()} == newest
    assert len(table.segments()) < 5


def test_a_stopped_write_is_not_part_of_the_table(spark):
    path = session.new_work_dir(spark, "test")
    table = _table(spark, path)
    table.add(spark.createDataFrame([(1, 1, "a")], SCHEMA))
    table.add(spark.createDataFrame([(2, 1, "b")], SCHEMA))
    files.make_folder(spark, f"{path}/b{0:012d}-{1:012d}_stopped")
    assert [(s.first, s.last) for s in table.segments()] == [(0, 0), (1, 1)]
    assert table.rows(before=1).collect() == [(1, 1, "a")]


def test_transitions_of_late_equal_and_missing_versions(spark):
    schema = T.StructType.fromDDL("order_id string, customer_id string, order_status string, updated_at_timestamp timestamp")
    rng, rows = random.Random(5), []
    for _ in range(120):
        day = f"2025-01-0{rng.randrange(1, 5)} 10:00:00"
        rows.append((rng.choice("xyz"), rng.choice([None, "a", "b"]), rng.choice([None, "new", "sent"]), day))
    frame = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, at string").selectExpr(
        "order_id", "customer_id", "order_status", "to_timestamp(at) AS updated_at_timestamp"
    )
    stored = [r for r in frame.collect()]
    total = None
    for at in range(0, len(stored), 40):
        known, arrived = (spark.createDataFrame(part, schema) for part in (stored[:at], stored[at : at + 40]))
        change = _changed_transitions(known, arrived)
        total = change if total is None else total.unionByName(change)

    expected = Counter()
    for order in "xyz":
        versions = {tuple(r) for r in stored if r.order_id == order}
        previous = ()
        for v in sorted(versions, key=lambda v: (v[3], v[1] or "", v[2] or "")):
            if previous != (v[2],):
                expected[v[3].date(), previous[0] if previous else None, v[2]] += 1
            previous = (v[2],)
    assert {(r.day, r.from_status, r.to_status): r.transitions for r in _add_up(total).collect()} == expected


def test_an_upsert_reads_only_the_partitions_it_changes(spark):
    table = f"{session.new_work_dir(spark, 'test')}/fact"
    days = spark.range(40).selectExpr("id", "concat('2025-01-0', 1 + id % 4) AS day", "0 AS v")
    write_partitioned_clustered(days, table, "day", ["id"])
    first = days.where("id = 1").withColumn("v", F.lit(1))
    upsert_partitioned(spark, table, first, ["id"], "day", ["id"])
    # Made up for the test: a file that no reader could open, in a partition that is not touched.
    broken = Path(table, "day=2025-01-04", "part-broken.parquet")
    broken.write_text("not parquet")
    moved = days.where("id IN (1, 4)").withColumn("v", F.lit(2)).withColumn("day", F.lit("2025-01-03"))
    upsert_partitioned(spark, table, moved, ["id"], "day", ["id"])
    broken.unlink()
    found = {r.id: (str(r.day), r.v) for r in spark.read.parquet(table).collect()}
    assert found == {i: ("2025-01-03", 2) if i in (1, 4) else (f"2025-01-0{1 + i % 4}", 0) for i in range(40)}
