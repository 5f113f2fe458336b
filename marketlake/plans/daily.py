"""The daily run of the whole warehouse on stored tables.

A run loads every source's changes of the day before, refreshes the item fact,
replaces the dimensions, tests all models and notes how they stand. Each step
leaves a record with what it wrote, so a stopped run goes on where it ended,
and a finished one, if repeated, changes nothing.

Below the store's root lie ``landing`` (versioned tables, labelled with the
last run date they hold), ``archive`` (each day's extracts as JSON lines),
``tables`` (dimensions and item fact) and ``runs`` (one summary for each
finished run date).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.current import current_rows
from marketlake.operators.quality import repeated_keys, union_all
from marketlake.plans.ingest import ingest_day
from marketlake.plans.models import BUILD_ORDER, Models
from marketlake.plans.warehouse import read_fact, refresh_item_fact
from marketlake.schemas import SPECS, STAMP, TableSpec
from marketlake.sinks import files, landing

#: A model's declared tests: its unique columns, and those that only may not be null.
Tests = Mapping[str, tuple[Sequence[str], Sequence[str]]]

#: Tables that a run loads or writes at the same time.
AT_ONCE = 4


def _all(spark: SparkSession, tasks: Sequence[Callable[[], object]]) -> None:
    """Run independent steps side by side; the first failure is raised once all have ended."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]
    for step in running:
        step.result()


def _through(spark: SparkSession, root: str, table: str) -> dt.date:
    """The last run date that a stored table holds."""
    state = landing.current(spark, root, table)
    return state.through if state and state.through else dt.date.min


def start_store(spark: SparkSession, sources: Mapping[str, DataFrame], root: str, ds: dt.date) -> None:
    """Fill the landing tables and the item fact as they stand after run date
    ``ds``; what the store already holds is left alone."""

    def first_load(spec: TableSpec) -> None:
        if _through(spark, f"{root}/landing", spec.landing) == dt.date.min:
            rows = sources[spec.source].select(*spec.columns)
            if not spec.snapshot:
                rows = current_rows(rows.where(F.col(spec.ts) < F.lit(ds).cast(T.TimestampType())), spec.keys, spec.ts)
            landing.commit(spark, rows, f"{root}/landing", spec.landing, ds)

    _all(spark, [lambda spec=spec: first_load(spec) for spec in SPECS.values()])
    if not files.exists(spark, _fact(root)):
        refresh_item_fact(spark, _stored_models(spark, root), _fact(root))


def _fact(root: str) -> str:
    return f"{root}/tables/fact_order_items_sellers"


def _stored_models(spark: SparkSession, root: str) -> Models:
    return Models.from_landing(spark, f"{root}/landing", f"{root}/landing")


def _changed_since(models: Models, mark_micros: int) -> Models:
    """The models over those orders alone that were stamped at or after the mark."""
    tables = dict(models.landing)
    orders = tables["order_headers"].where(F.col(STAMP) >= F.timestamp_micros(F.lit(mark_micros)))
    ids = orders.select("order_id")
    for name in ("order_items", "order_payments", "order_reviews"):
        tables[name] = tables[name].join(ids, "order_id", "left_semi")
    customers = tables["customers"].join(orders.select("customer_id"), "customer_id", "left_semi")
    return Models(tables | {"order_headers": orders, "customers": customers})


def _standing(name: str, model: DataFrame, tests: Tests) -> list[DataFrame]:
    """rows, newest_update and failed_tests of a model, in parts that add up.

    The rows are counted per value of the first unique column, so that one pass
    over the model also tells whether a value repeats."""
    unique, not_null = tests.get(name, ((), ()))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(T.LongType())
    failed = lambda c: c.cast(T.LongType())
    newest = F.max(STAMP) if STAMP in model.columns else F.lit(None).cast(T.TimestampType())
    checked = [*unique, *not_null]
    counts = model.groupBy(*[F.col(c).alias("_value") for c in unique[:1]]).agg(
        F.count("*").alias("_rows"), newest.alias("_newest"), *[F.count_if(F.col(c).isNull()).alias(f"_missing{i}") for i, c in enumerate(checked)]
    )
    fails = [failed(total(f"_missing{i}") > 0) for i in range(len(checked))]
    if unique:
        fails.append(failed(F.count_if(F.col("_value").isNotNull() & (F.col("_rows") > 1)) > 0))
    whole = counts.agg(total("_rows").alias("rows"), F.max("_newest").alias("newest_update"), sum(fails, F.lit(0).cast(T.LongType())).alias("failed_tests"))
    repeats = [
        repeated_keys(model, [c]).agg(failed(F.count("*") > 0).alias("failed_tests")).select(
            F.lit(0).cast(T.LongType()).alias("rows"), F.lit(None).cast(T.TimestampType()).alias("newest_update"), "failed_tests"
        )
        for c in unique[1:]
    ]
    return [part.withColumn("model", F.lit(name)) for part in (whole, *repeats)]


def run_day(spark: SparkSession, sources: Mapping[str, DataFrame], root: str, ds: dt.date, tests: Tests) -> None:
    """The run of date ``ds`` on a store that holds the day before, by its unfinished steps.

    ``sources`` has the change logs and snapshots by name. A table that already
    holds ``ds`` or a later date is not loaded again.
    """
    summary = f"{root}/runs/run_date={ds.isoformat()}"
    if files.exists(spark, f"{summary}/_SUCCESS"):
        return

    def load(spec: TableSpec) -> None:
        if _through(spark, f"{root}/landing", spec.landing) >= ds:
            return
        if spec.snapshot:
            landing.commit(spark, sources[spec.source].select(*spec.columns), f"{root}/landing", spec.landing, ds)
        else:
            ingest_day(spark, sources[spec.source], spec, ds, f"{root}/landing", f"{root}/archive")

    _all(spark, [lambda spec=spec: load(spec) for spec in SPECS.values()])
    models = _stored_models(spark, root)
    # Repeated on the same landing tables, a refresh leaves the fact as it is.
    refresh_item_fact(spark, models, _fact(root), lambda mark: _changed_since(models, mark))

    def replace(name: str, attr: str) -> None:
        if _through(spark, f"{root}/tables", name) < ds:
            landing.commit(spark, getattr(models, attr), f"{root}/tables", name, ds)

    _all(spark, [lambda name=name, attr=attr: replace(name, attr) for name, attr, kind in BUILD_ORDER if kind == "table"])
    parts = []
    for name, attr, kind in BUILD_ORDER:
        stored = {"table": lambda name=name: landing.read(spark, f"{root}/tables", name), "partitioned": lambda: read_fact(spark, _fact(root))}
        parts += _standing(name, stored[kind]() if kind in stored else getattr(models, attr), tests)
    standing = union_all(parts).groupBy("model").agg(
        F.sum("rows").alias("rows"), F.max("newest_update").alias("newest_update"), F.sum("failed_tests").alias("failed_tests")
    )
    standing.coalesce(1).write.mode("overwrite").parquet(summary)


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """run_date, model, rows, newest_update and failed_tests of every finished run."""
    done = [f"{root}/runs/{name}" for name in files.list_folders(spark, f"{root}/runs") if files.exists(spark, f"{root}/runs/{name}/_SUCCESS")]
    runs = spark.read.option("basePath", f"{root}/runs").parquet(*done)
    return runs.select(F.col("run_date").cast(T.DateType()).alias("run_date"), "model", "rows", "newest_update", "failed_tests")
