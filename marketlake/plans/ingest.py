"""Daily loads of change logs into landing tables, and catch-up over many days.

A daily load for run date ``ds`` extracts the rows stamped in the day before
``ds``, archives them as JSON lines under ``<table>/YYYY/MM/DD``, loads them
back as the day's batch, creates the landing table if missing and merges the
batch by key. Keys repeated within a batch are reported; their newest row is
merged (exact copies count once).

Catch-up over a range of run dates gives the table that running each day's
load in order would give, in one job per chunk of days rather than one per
day (the archive is written for every day, and the merge reduces the same
extract): within a chunk every key's newest row comes from the last day that
holds the key, which is the row a day-by-day replay leaves behind. Each
chunk commits a new landing version labelled with its last run date, so a
restart resumes at the first day not merged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import row_digest
from marketlake.operators.current import latest_per_key, latest_with_repeats
from marketlake.operators.merge import (
    extract_daily_window,
    extract_range,
    merge_only_if_newer,
    merge_upsert,
    run_date_of,
)
from marketlake.schemas import TableSpec
from marketlake.session import materialize, new_work_dir
from marketlake.sinks import files, landing
from marketlake.sinks.erased import withheld
from marketlake.sinks.tables import replace_table
from marketlake.sources.json_extract import archive_by_run_date, json_batch_load, json_dated_export


@dataclass
class LoadResult:
    """The landing table after a load, and the keys that repeated within a batch."""

    table: DataFrame
    repeated_keys: DataFrame
    merged_through: dt.date | None


def _reduce_batch(batch: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Newest row per key, and the keys with two or more different rows."""
    # Stored once in the shared folder: the merge and the report read the
    # reduced batch without recomputing it, and the lineage is cut.
    reduced = materialize(latest_with_repeats(batch, spec.keys, spec.ts), "reduced_batch")
    rows = reduced.drop("rows", "repeated")
    repeats = reduced.where(F.col("repeated")).select(*spec.keys, "rows")
    return rows, repeats


def repeated_keys_path(landing_root: str, table: str) -> str:
    """Where the loads list the keys repeated within a batch, one part per commit."""
    return f"{landing_root.rstrip('/')}/_repeated_keys/{table}"


def _report_repeats(repeats: DataFrame, landing_root: str, table: str, through: dt.date) -> DataFrame:
    """Store the repeated keys of a commit and read them back."""
    path = f"{repeated_keys_path(landing_root, table)}/through={through.isoformat()}"
    repeats.write.mode("overwrite").parquet(path)
    return repeats.sparkSession.read.schema(repeats.schema).parquet(path)


def ingest_day(
    spark: SparkSession,
    source: DataFrame,
    spec: TableSpec,
    ds: dt.date,
    landing_root: str,
    archive_root: str,
) -> LoadResult:
    """One table's daily load for run date ``ds``."""
    source = withheld(spark, source, spec, landing_root)
    extract = extract_daily_window(source.select(*spec.columns), ds, spec.ts)
    folder = json_dated_export(extract, archive_root, spec.landing, ds)
    batch = json_batch_load(spark, folder, spec.schema)
    rows, repeats = _reduce_batch(batch, spec)
    _report_repeats(repeats, landing_root, spec.landing, ds)
    target = landing.create_if_missing(spark, batch, landing_root, spec.landing)
    _merge(spark, target, rows, spec, landing_root, ds, ds)
    return LoadResult(landing.read(spark, landing_root, spec.landing), repeats, ds)


def _merge(
    spark: SparkSession, target: DataFrame, rows: DataFrame, spec: TableSpec, landing_root: str, first_ds: dt.date | None, last_ds: dt.date
) -> None:
    """Merge the rows of run dates up to ``last_ds`` and commit.

    Later run dates may have been merged already. Then a row replaces another
    only if it is newer, and the table's merged-through date stays.
    """
    state = landing.current(spark, landing_root, spec.landing)
    through = state.through if state else None
    replay = through is not None and (first_ds is None or through > first_ds)
    merged = merge_only_if_newer(target, rows, spec.keys, spec.ts) if replay else merge_upsert(target, rows, spec.keys)
    landing.commit(spark, merged, landing_root, spec.landing, max(last_ds, through or last_ds))


def _chunks(first: dt.date, last: dt.date, days: int | None) -> list[tuple[dt.date, dt.date]]:
    if days is None:
        return [(first, last)]
    out, lo = [], first
    while lo <= last:
        hi = min(lo + dt.timedelta(days=days - 1), last)
        out.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return out


def catch_up(
    spark: SparkSession,
    source: DataFrame,
    spec: TableSpec,
    last_ds: dt.date,
    landing_root: str,
    archive_root: str,
    first_ds: dt.date | None = None,
    chunk_days: int | None = None,
    stop_after_chunks: int | None = None,
) -> LoadResult:
    """Load every run date up to ``last_ds`` not yet merged, oldest first.

    Resumes after the last run date the landing table has merged; with no
    landing table it starts at ``first_ds`` (None: the start of the log).
    ``chunk_days`` commits after every so many run dates (None: one chunk).
    ``stop_after_chunks`` stops early, as an interrupted run would.
    """
    source = withheld(spark, source, spec, landing_root)
    state = landing.current(spark, landing_root, spec.landing)
    start = state.through + dt.timedelta(days=1) if state and state.through else first_ds
    columns = spec.columns
    all_repeats = []
    if start is None and chunk_days is not None:
        # Chunking needs the first run date; one chunk can start open-ended.
        lo_rows = extract_range(source.select(*columns), None, last_ds, spec.ts)
        first_day = lo_rows.agg(F.min(run_date_of(spec.ts))).first()[0]
        start = first_day if first_day is not None else last_ds
    if start is not None and start > last_ds:
        chunks = []  # every run date asked for is merged already
    else:
        chunks = [(None, last_ds)] if start is None else _chunks(start, last_ds, chunk_days)
    done = 0
    for lo, hi in chunks:
        extract = extract_range(source.select(*columns), lo, hi, spec.ts)
        found = None
        if lo is not None:
            # Days out of a longer log: one scan finds them for the steps below.
            found = replace_table(extract, new_work_dir(spark, "extract"))
            extract = spark.read.schema(extract.schema).parquet(found)
        archive_by_run_date(spark, extract, archive_root, spec.landing, spec.ts)
        # The archive round-trips exactly, so the chunk's batches are reduced
        # from the columnar extract rather than by re-parsing the JSON lines.
        batch = extract
        per_day = batch.withColumn("_run_date", run_date_of(spec.ts))
        row = row_digest(columns)
        days = per_day.groupBy("_run_date", *spec.keys).agg(F.count("*").alias("rows"), F.min(row).alias("one"), F.max(row).alias("other"))
        repeats = days.where("one <> other").select("_run_date", *spec.keys, "rows")
        all_repeats.append(_report_repeats(repeats, landing_root, spec.landing, hi))
        newest = latest_per_key(batch, spec.keys, spec.ts)
        if landing.current(spark, landing_root, spec.landing):
            newest = merge_upsert(landing.read(spark, landing_root, spec.landing), newest, spec.keys)
        landing.commit(spark, newest, landing_root, spec.landing, hi)
        if found:  # no copy stays that a later erasure would miss
            files.delete_own(spark, found)
        done += 1
        if stop_after_chunks is not None and done >= stop_after_chunks:
            break
    final = landing.current(spark, landing_root, spec.landing)
    table = landing.read(spark, landing_root, spec.landing)
    if table is None:
        table = landing.create_if_missing(spark, source.select(*columns), landing_root, spec.landing)
    repeats = all_repeats[0] if all_repeats else None
    for r in all_repeats[1:]:
        repeats = repeats.unionByName(r)
    if repeats is None:
        repeats = spark.createDataFrame([], source.select(*spec.keys).schema)
    return LoadResult(table, repeats, final.through if final else None)


def backfill_range(
    spark: SparkSession,
    source: DataFrame,
    spec: TableSpec,
    first_ds: dt.date,
    last_ds: dt.date,
    landing_root: str,
) -> DataFrame:
    """Catch a landing table up over ``[first_ds, last_ds]`` in one write.

    One scan of the stamps in ``[first_ds - 1 day, last_ds)``, the newest row
    per key, one merge into the current table (or an empty one), one commit.
    Equal to running each day's merge in order.
    """
    source = withheld(spark, source, spec, landing_root)
    extract = extract_range(source.select(*spec.columns), first_ds, last_ds, spec.ts)
    newest = latest_per_key(extract, spec.keys, spec.ts)
    target = landing.create_if_missing(spark, extract, landing_root, spec.landing)
    _merge(spark, target, newest, spec, landing_root, first_ds, last_ds)
    return landing.read(spark, landing_root, spec.landing)
