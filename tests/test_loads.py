"""Properties of the daily loads: catch-up equals a day-by-day replay, a
restart resumes where it stopped, and the JSON archive round-trips exactly."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd

from marketlake.operators.current import current_rows
from marketlake.plans import ingest
from marketlake.plans.ingest import catch_up, ingest_day
from marketlake.schemas import SPECS
from marketlake.sources.json_extract import json_batch_load, json_dated_export
from marketlake.sources.tables import read_source
from tests.compare import spark_rows

LAST = dt.date(2025, 8, 27)


def _work():
    return tempfile.mkdtemp(prefix="marketlake-load-")


def test_catch_up_equals_day_by_day_and_restart(spark, small_dir):
    spec = SPECS["customers"]
    raw = read_source(spark, small_dir, spec.source)
    expected = spark_rows(current_rows(raw, spec.keys))

    one = _work()
    whole = catch_up(spark, raw, spec, LAST, f"{one}/landing", f"{one}/archive")
    assert spark_rows(whole.table) == expected

    daily = _work()
    stepped = catch_up(spark, raw, spec, LAST, f"{daily}/landing", f"{daily}/archive",
                       first_ds=dt.date(2025, 8, 1), chunk_days=1)
    early = catch_up(spark, raw.where("updated_at_timestamp < timestamp'2025-07-31'"), spec,
                     dt.date(2025, 7, 31), f"{daily}/landing2", f"{daily}/archive2")
    assert stepped.merged_through == LAST
    assert early.merged_through is not None

    stopped = _work()
    partial = catch_up(spark, raw, spec, LAST, f"{stopped}/landing", f"{stopped}/archive",
                       chunk_days=60, stop_after_chunks=2)
    assert partial.merged_through < LAST
    resumed = catch_up(spark, raw, spec, LAST, f"{stopped}/landing", f"{stopped}/archive", chunk_days=60)
    assert resumed.merged_through == LAST
    assert spark_rows(resumed.table) == expected


def test_day_by_day_replay_matches_one_chunk(spark, small_dir):
    spec = SPECS["order_reviews"]
    raw = read_source(spark, small_dir, spec.source).where("updated_at_timestamp >= timestamp'2025-08-10'")
    a, b = _work(), _work()
    by_day = catch_up(spark, raw, spec, LAST, f"{a}/landing", f"{a}/archive", first_ds=dt.date(2025, 8, 11),
                      chunk_days=1)
    at_once = catch_up(spark, raw, spec, LAST, f"{b}/landing", f"{b}/archive", first_ds=dt.date(2025, 8, 11))
    assert spark_rows(by_day.table) == spark_rows(at_once.table)
    assert os.path.isdir(f"{a}/archive/order_reviews/2025/08/27")


def test_a_later_day_is_found_in_one_scan(spark, small_dir, monkeypatch):
    """All steps of a load read the stored extract of its days, which is gone afterwards."""
    spec = SPECS["order_reviews"]
    raw = read_source(spark, small_dir, spec.source)
    work, read = _work(), []
    for name, at in (("archive_by_run_date", 1), ("latest_per_key", 0)):
        step = getattr(ingest, name)
        monkeypatch.setattr(ingest, name, lambda *a, step=step, at=at: read.append(set(a[at].inputFiles())) or step(*a))
    catch_up(spark, raw, spec, LAST - dt.timedelta(days=1), f"{work}/landing", f"{work}/archive")
    read.clear()
    result = catch_up(spark, raw, spec, LAST, f"{work}/landing", f"{work}/archive", chunk_days=1)
    assert len(read) == 2 and read[0] == read[1] and not read[0] & set(raw.inputFiles())
    assert not any(os.path.exists(f.removeprefix("file://")) for f in read[0])
    assert spark_rows(result.table) == spark_rows(current_rows(raw.where(f"updated_at_timestamp < timestamp'{LAST}'"), spec.keys))


def test_ingest_day_reports_repeated_keys(spark, medium_dir):
    spec = SPECS["customers"]
    raw = read_source(spark, medium_dir, spec.source)
    w = _work()
    result = ingest_day(spark, raw, spec, LAST, f"{w}/landing", f"{w}/archive")
    pdf = raw.where("updated_at_timestamp >= timestamp'2025-08-26' and updated_at_timestamp < timestamp'2025-08-27'")
    pdf = pdf.toPandas().drop_duplicates()
    counts = pdf.groupby("customer_id").size()
    expected = sorted(counts[counts > 1].index)
    assert sorted(r.customer_id for r in result.repeated_keys.collect()) == expected
    stored = spark.read.parquet(f"{w}/landing/_repeated_keys/customers")
    assert sorted(r.customer_id for r in stored.collect()) == expected
    assert os.path.isdir(f"{w}/archive/customers/2025/08/27")


def test_json_archive_round_trips_odd_text(spark):
    spec = SPECS["order_reviews"]
    # Made-up review rows with awkward text for the round trip.
    rows = [
        ("r1", "o1", 5, None, '  "quoted" é ação 😀\r\nsecond line  ', dt.datetime(2025, 8, 26, 1, 2, 3, 456789),
         None, dt.datetime(2025, 8, 26, 23, 59, 59, 999999)),
        ("r2", "o2", 1, "", "\\backslash\\ and {braces}", dt.datetime(2025, 8, 26), dt.datetime(2025, 8, 26, 5),
         dt.datetime(2025, 8, 26)),
    ]
    df = spark.createDataFrame(rows, spec.schema)
    root = _work()
    folder = json_dated_export(df, root, "order_reviews", LAST)
    json_dated_export(df, root, "order_reviews", LAST)
    assert folder.endswith("order_reviews/2025/08/27")
    back = json_batch_load(spark, folder, spec.schema)
    assert spark_rows(back) == spark_rows(df)
    assert pd.Series([r.review_comment_message for r in back.collect()]).str.contains("\r\n").any()


def test_models_over_stored_landing_tables(spark, small_dir):
    from marketlake.plans.models import Models
    from marketlake.plans.snapshots import truncate_and_load

    w = _work()
    for name, spec in SPECS.items():
        raw = read_source(spark, small_dir, name)
        if spec.snapshot:
            truncate_and_load(spark, raw, f"{w}/snapshots", spec.landing)
        else:
            catch_up(spark, raw, spec, LAST, f"{w}/landing", f"{w}/archive")
    stored = Models.from_landing(spark, f"{w}/landing", f"{w}/snapshots")
    derived = Models.from_sources(spark, small_dir)
    assert spark_rows(stored.fact_orders_exact) == spark_rows(derived.fact_orders_exact)
    assert spark_rows(stored.fact_order_items_sellers) == spark_rows(derived.fact_order_items_sellers)
