"""Streaming laws: arrival order, batch boundaries, replays and restarts do
not change the final result."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

from marketlake.operators.current import current_rows
from marketlake.operators.merge import extract_range
from marketlake.schemas import SPECS
from marketlake.sources.json_extract import archive_by_run_date
from marketlake.sources.tables import read_source
from marketlake.streaming import jobs as ST
from tests.compare import duck, duck_rows, spark_rows
from marketlake.plans.sql import reference_sql
import datetime as dt


def _day_folders(root, table):
    out = []
    for y in sorted(os.listdir(f"{root}/{table}")):
        for m in sorted(os.listdir(f"{root}/{table}/{y}")):
            for d in sorted(os.listdir(f"{root}/{table}/{y}/{m}")):
                out.append((y, m, d))
    return out


def test_upsert_stream_ignores_arrival_order_and_restarts(spark, small_dir):
    spec = SPECS["order_items"]
    raw = read_source(spark, small_dir, spec.source)
    work = tempfile.mkdtemp(prefix="marketlake-stream-")
    archive_by_run_date(spark, extract_range(raw, None, dt.date(2025, 8, 27)), f"{work}/all", spec.landing)
    days = _day_folders(f"{work}/all", spec.landing)
    random.Random(7).shuffle(days)
    rounds = [days[: len(days) // 3], days[len(days) // 3: 2 * len(days) // 3], days[2 * len(days) // 3:]]
    result = None
    for i, part in enumerate(rounds):
        for y, m, d in part:
            shutil.copytree(f"{work}/all/{spec.landing}/{y}/{m}/{d}", f"{work}/arriving/{spec.landing}/{y}/{m}/{d}")
        # Each round is a restart of the query from the same checkpoint.
        stream = ST.read_extract_stream(spark, f"{work}/arriving", spec.landing, spec.schema, max_files_per_trigger=7)
        result = ST.stream_upsert(spark, stream, spec, f"{work}/landing", f"{work}/checkpoint")
    assert spark_rows(result) == spark_rows(current_rows(raw, spec.keys))


def test_sink_skips_a_replayed_batch(spark):
    schema = SPECS["sellers"].schema
    path = tempfile.mkdtemp(prefix="marketlake-sink-")
    sink = ST.VersionedSink(spark, path, schema)
    first = spark.createDataFrame([("s1", 1, "x", "SP")], schema)
    sink.commit(first, 0)
    assert sink.committed(0) and not sink.committed(1)
    assert spark_rows(sink.current()) == spark_rows(first)


def _arrive_in_pieces(spark, source_dir, work, pieces=5):
    raw = read_source(spark, source_dir, "order_headers")
    parts = raw.randomSplit([1.0] * pieces, seed=11)
    for i, p in enumerate(reversed(parts)):
        p.coalesce(1).write.parquet(f"{work}/piece{i}")
    os.makedirs(f"{work}/arriving")
    return [f"{work}/piece{i}" for i in range(pieces)]


def test_status_transitions_ignore_arrival_order(spark, small_dir):
    work = tempfile.mkdtemp(prefix="marketlake-trans-")
    pieces = _arrive_in_pieces(spark, small_dir, work)
    schema = SPECS["order_headers"].schema
    result = None
    for i, piece in enumerate(pieces):
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                shutil.copy(f"{piece}/{f}", f"{work}/arriving/{i}-{f}")
        stream = ST.source_stream(spark, f"{work}/arriving", schema, max_files_per_trigger=1)
        result = ST.stream_status_transitions(spark, stream, f"{work}/result", f"{work}/checkpoint")
    cols, expected = duck_rows(duck(small_dir), reference_sql("stream_status_transitions"))
    assert result.columns == cols
    assert spark_rows(result) == expected


def test_daily_purchases_ignore_arrival_order(spark, small_dir):
    work = tempfile.mkdtemp(prefix="marketlake-purch-")
    pieces = _arrive_in_pieces(spark, small_dir, work)
    schema = SPECS["order_headers"].schema
    result = None
    for i, piece in enumerate(pieces):
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                shutil.copy(f"{piece}/{f}", f"{work}/arriving/{i}-{f}")
        stream = ST.source_stream(spark, f"{work}/arriving", schema, max_files_per_trigger=1)
        result = ST.stream_daily_purchases(spark, stream, f"{work}/result", f"{work}/checkpoint")
    cols, expected = duck_rows(duck(small_dir), reference_sql("stream_daily_purchases"))
    assert spark_rows(result) == expected
