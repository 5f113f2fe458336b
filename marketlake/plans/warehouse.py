"""Building and publishing the warehouse, and refreshing the item fact incrementally."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.current import current_rows
from marketlake.operators.quality import union_all
from marketlake.plans.marts import FACT_ITEM_COLUMNS, fact_order_items_sellers
from marketlake.plans.models import BUILD_ORDER, Models
from marketlake.schemas import SPECS, STAMP
from marketlake.session import HELD_KEYS, joined_where_placed, materialize
from marketlake.sinks import files
from marketlake.sinks.changes import ChangeTable
from marketlake.sinks.tables import read_table, replace_table, write_partitioned_clustered

FACT_PARTITION = "order_purchase_date"
FACT_CLUSTER = ["order_id", "seller_id", "product_id"]
FACT_KEYS = ["order_id", "order_item_id"]


def build_warehouse(spark: SparkSession, models: Models, warehouse_root: str) -> DataFrame:
    """Build every model in dependency order and publish it.

    Staging and intermediate models and the order fact become temporary
    views; the four dimensions are written as tables replaced in full; the
    item fact is written partitioned by purchase date and clustered by order,
    seller and product, then published as a view over the written files.
    Returns one row per model with its row count, computed in one job so that
    shuffles shared between models are reused.
    """
    counts = []
    for name, attr, kind in BUILD_ORDER:
        df = getattr(models, attr)
        if kind == "table":
            df = read_table(spark, replace_table(df, f"{warehouse_root}/{name}"))
        elif kind == "partitioned":
            path = f"{warehouse_root}/{name}"
            write_partitioned_clustered(df, path, FACT_PARTITION, FACT_CLUSTER)
            df = read_fact(spark, path)
        df.createOrReplaceTempView(name)
        counts.append(df.agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows")).select(
            F.lit(name).alias("model"), "rows"))
    return union_all(counts)


def _partition_name(partition: str, value) -> str:
    return f"{partition}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


#: Names within and of a staging folder: it is complete, partitions left
#: without rows, and partitions that were replaced.
STAGING, READY, EMPTIED, REPLACED = "_staging_", "_ready", "_emptied", "_replaced"

#: Kept within a stored table, where readers pass over them and a full rewrite
#: removes them: the partitions that each key was ever written to, and the
#: greatest stamp as the name of an empty folder.
PLACES, MARK = "_places", "_mark"


def stored_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """The distinct values of key columns, stored once. Up to HELD_KEYS are sent
    to the tables that are joined to them, so these stay in place."""
    keys = materialize(rows.select(*columns).distinct(), "keys")
    return F.broadcast(keys) if keys.count() <= HELD_KEYS else keys


def stored_partitions(spark: SparkSession, table_path: str, partition: str) -> list[str]:
    """Partition folders of a stored partitioned table (empty when it is missing)."""
    return [n for n in files.list_folders(spark, table_path) if n.startswith(f"{partition}=")]


def _places(spark: SparkSession, table: str, new_rows: DataFrame, key: str, partition: str) -> ChangeTable:
    """Every partition that rows of each ``key`` were written to since the
    table was built; the first call reads them from the table itself."""
    rows = new_rows.select(key, partition)
    places = ChangeTable(spark, f"{table}/{PLACES}", rows.schema, DataFrame.distinct)
    if not places.segments():
        places.add(spark.read.schema(new_rows.schema).parquet(table))
    return places


def upsert_partitioned(
    spark: SparkSession,
    table_path: str,
    new_rows: DataFrame,
    keys: Sequence[str],
    partition: str,
    cluster: Sequence[str],
    stamp: str | None = None,
    removed: DataFrame | None = None,
) -> None:
    """Upsert rows into a date-partitioned table by key, reading and rewriting
    only the partitions that hold old or new copies of the upserted keys.
    Rows whose key is in ``removed`` leave the table in the same step.

    A key whose partition value changed leaves its old partition and appears
    once, in its new one. A narrow table within the stored one tells where rows
    of the first key column are. The rewritten partitions are staged in a new
    folder first, because a plan cannot overwrite the files it reads, and then
    moved into place one partition folder at a time; a partition left empty is
    removed. The affected partition values (dates) are the only thing collected
    to the driver. With ``stamp``, a timestamp column, the greatest value stored
    so far is kept for `stored_mark`. Once a table was upserted into, only this
    function or a full rewrite may change it.
    """
    keys, table = list(keys), table_path.rstrip("/")
    # The new rows feed several steps; storing them once in the shared folder
    # computes their plan once and cuts its lineage.
    new_rows = materialize(new_rows, "fact_refresh_rows")
    replaced = new_rows.select(*keys)
    if removed is not None:
        replaced = replaced.union(removed.select(*keys))
    if replaced.isEmpty():
        return
    replaced = stored_keys(replaced, *keys)
    places = _places(spark, table, new_rows, keys[0], partition)
    held = places.rows().join(stored_keys(replaced, keys[0]), keys[0], "left_semi").select(partition)
    affected = {_partition_name(partition, r[0]) for r in new_rows.select(partition).union(held).distinct().collect()}
    # Noted before any row moves, so a stop in between leaves a place too many, never one too few.
    places.add(new_rows)
    places.compact()
    rewritten, stored = new_rows, sorted(affected.intersection(stored_partitions(spark, table, partition)))
    if stored:
        reader = spark.read.schema(new_rows.schema).option("basePath", table)
        old = reader.parquet(*[f"{table}/{name}" for name in stored])
        rewritten = old.join(replaced, keys, "left_anti").unionByName(new_rows)
    staging = f"{table}{STAGING}{uuid.uuid4().hex}"
    write_partitioned_clustered(rewritten, staging, partition, cluster, mode="errorifexists")
    for name in set(stored).difference(stored_partitions(spark, staging, partition)):
        files.make_folder(spark, f"{staging}/{EMPTIED}/{name}")
    if stamp:
        # The mark travels as epoch microseconds: no time-zone conversion on the driver.
        newest = new_rows.agg(F.max(F.unix_micros(stamp))).first()[0]
        marks = [m for m in (newest, stored_mark(spark, table, partition, stamp)) if m is not None]
        if marks:
            files.make_folder(spark, f"{staging}/{MARK}/{max(marks)}")
    files.make_folder(spark, f"{staging}/{READY}")
    switch_partitions(spark, staging, table)
    files.delete_own(spark, staging)


def stored_mark(spark: SparkSession, table_path: str, partition: str, stamp: str) -> int | None:
    """The greatest ``stamp`` of a stored table in microseconds since 1970, or
    None if it is missing or empty. Only a table that was not upserted into yet is read for it."""
    table = table_path.rstrip("/")
    marks = files.list_folders(spark, f"{table}/{MARK}")
    if marks:
        return max(map(int, marks))
    if not stored_partitions(spark, table, partition):
        return None
    return read_table(spark, table).agg(F.max(F.unix_micros(stamp))).first()[0]


def switch_partitions(spark: SparkSession, staging: str, table_path: str) -> None:
    """Put every staged partition in the place of the stored one.

    Replaced partitions are moved aside into the staging folder, never
    deleted, so each step can be repeated: a run that died in between is
    completed by `finish_switches`.
    """
    table = table_path.rstrip("/")
    for name in files.list_folders(spark, staging):
        if "=" in name:
            files.swap_in(spark, f"{staging}/{name}", f"{table}/{name}", f"{staging}/{REPLACED}/{name}")
    for name in files.list_folders(spark, f"{staging}/{EMPTIED}"):
        files.swap_in(spark, None, f"{table}/{name}", f"{staging}/{REPLACED}/{name}")
    for name in files.list_folders(spark, f"{staging}/{MARK}"):
        files.make_folder(spark, f"{table}/{MARK}/{name}")
    files.swap_in(spark, f"{staging}/{READY}", f"{staging}/_applied", None)


def finish_switches(spark: SparkSession, table_path: str) -> None:
    """Complete the switches that an earlier run staged in full but did not finish."""
    parent, _, name = table_path.rstrip("/").rpartition("/")
    for folder in files.list_folders(spark, parent):
        if folder.startswith(f"{name}{STAGING}") and files.exists(spark, f"{parent}/{folder}/{READY}"):
            switch_partitions(spark, f"{parent}/{folder}", table_path)


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stored item fact with its columns in their declared order
    (a partitioned read puts the partition column last)."""
    return read_table(spark, fact_path).select(*FACT_ITEM_COLUMNS)


def changed_logs(logs: dict[str, DataFrame], as_of: dt.date, mark_micros: int) -> dict[str, DataFrame]:
    """The change logs of the orders whose current version is stamped at or after the mark.

    An order's current stamp is its largest, so it is at or after the mark
    exactly when some version before ``as_of`` is. Each change log is cut to
    the rows that can decide those orders' current rows before any reduction:
    lines by order, reviews by the review ids ever attached to a changed
    order (a review id can move between orders, so its other versions must
    stay), customers by the changed orders' customer ids, payments by order.
    The ids go to the logs, so that no log is shuffled to find its few rows.
    """
    before = F.col(STAMP) < F.lit(as_of).cast(T.TimestampType())
    orders_log = logs["order_headers"].where(before)
    # An order's current version is among these, so its customer is too.
    versions = materialize(orders_log.where(F.col(STAMP) >= F.timestamp_micros(F.lit(mark_micros))).select("order_id", "customer_id"), "keys")
    changed = stored_keys(versions, "order_id")
    reviews_log = logs["order_reviews"].where(before)
    review_ids = stored_keys(reviews_log.join(changed, "order_id", "left_semi"), "review_id")
    customer_ids = stored_keys(versions.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()), "customer_id")
    return {
        "order_headers": orders_log.join(changed, "order_id", "left_semi"),
        "order_items": logs["order_items"].where(before).join(changed, "order_id", "left_semi"),
        "order_reviews": reviews_log.join(review_ids, "review_id", "left_semi"),
        "customers": logs["customers"].where(before).join(customer_ids, "customer_id", "left_semi"),
        "order_payments": logs["order_payments"].join(changed, "order_id", "left_semi"),
    }


def changed_order_models(logs: dict[str, DataFrame], as_of: dt.date, mark_micros: int) -> Models:
    """Models over only the orders whose current version is stamped at or after
    the mark, so that a refresh reduces a day's changes rather than the whole history."""
    return Models({
        name: log if SPECS[name].snapshot else current_rows(log, SPECS[name].keys)
        for name, log in changed_logs(logs, as_of, mark_micros).items()
    })


def refresh_item_fact(
    spark: SparkSession,
    models: Models,
    fact_path: str,
    changed_models=None,
) -> None:
    """One incremental refresh of the item fact by the order high-water mark.

    The mark is the largest order update time in the stored fact; item rows
    are rebuilt for orders stamped at or after it (inclusive) and upserted by
    (order_id, order_item_id). A missing or empty fact gets a full build.
    Changes to a line, review or customer of an order whose own stamp did not
    move are not picked up, and lines that lost their price stay.
    ``changed_models(mark_micros)``, when given, returns models restricted to
    the orders at or after the mark, so a refresh reads only what changed.
    """
    finish_switches(spark, fact_path)
    mark = stored_mark(spark, fact_path, FACT_PARTITION, STAMP)
    if mark is None:
        fact = models.fact_order_items_sellers
        write_partitioned_clustered(fact, fact_path, FACT_PARTITION, FACT_CLUSTER, mode="overwrite")
        return
    if changed_models is not None:
        models = changed_models(mark)
    consolidated = models.int_orders_consolidated.where(F.col(STAMP) >= F.timestamp_micros(F.lit(mark)))
    new_rows = fact_order_items_sellers(consolidated, models.stg_order_items, models.stg_customers)
    upsert_partitioned(spark, fact_path, new_rows, FACT_KEYS, FACT_PARTITION, FACT_CLUSTER, stamp=STAMP)


def replay_item_fact(
    spark: SparkSession,
    models_as_of,
    start_ds: dt.date,
    run_dates: Sequence[dt.date],
    fact_path: str,
    logs: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Build the item fact on the state of ``start_ds``, then refresh it for each run date in order.

    ``models_as_of(ds)`` returns the models over the landing state of run date
    ``ds``. With the raw change ``logs``, each refresh reduces only the
    changed orders' rows (``changed_order_models``). What any of the refreshes
    needs of the logs is stored by the first one, and the others read that.
    """
    refresh_item_fact(spark, models_as_of(start_ds), fact_path)
    recent: dict[str, DataFrame] = {}

    def changed(ds: dt.date, mark_micros: int) -> Models:
        if not recent:  # the mark only rises, so later refreshes look for some of these orders
            for name, log in changed_logs(logs, max(run_dates), mark_micros).items():
                recent[name] = log if SPECS[name].snapshot else materialize(log, "recent_changes")
        return changed_order_models(recent, ds, mark_micros)

    for ds in run_dates:
        refresh_item_fact(spark, models_as_of(ds), fact_path, partial(changed, ds) if logs else None)
    return read_fact(spark, fact_path)


def mend_item_fact(spark: SparkSession, fact_path: str, expected: DataFrame) -> DataFrame:
    """Make the stored item fact equal to ``expected``, a full build, and return what differed.

    One row per differing line: ``difference`` is 'missing' (from the stored
    fact), 'surplus' (only there) or 'changed', with the names of the changed
    columns. Only the purchase dates of differing lines are rewritten. They are
    staged in full first: a run that stops before that leaves the fact as it
    was, and once they are staged `finish_switches`, which every refresh and
    repair begins with, completes the mended one.
    """
    finish_switches(spark, fact_path)
    # A digest stands for each stored line, so that the lines themselves stay in place unless they differ.
    digest = F.unhex(F.md5(F.to_json(F.struct(*[F.col(c).cast("string") for c in FACT_ITEM_COLUMNS]))))
    stored = read_fact(spark, fact_path).withColumn("digest", digest)
    built = expected.select(*FACT_KEYS, F.struct(*FACT_ITEM_COLUMNS).alias("built"), digest.alias("built_digest"))
    both = stored.select(*FACT_KEYS, "digest").join(built, FACT_KEYS, "full")
    with joined_where_placed(spark):
        unlike = materialize(both.where(~F.col("digest").eqNullSafe(F.col("built_digest"))).drop("built_digest"), "fact_differences")
    one_sided = F.when(F.col("digest").isNull(), "missing").when(F.col("built").isNull(), "surplus")
    found = unlike.withColumn("difference", one_sided)
    pairs = found.where("difference IS NULL").drop("difference")
    line = [*FACT_KEYS, "digest"]
    was = stored.join(stored_keys(pairs, *line), line, "left_semi").distinct().select(*line, F.struct(*FACT_ITEM_COLUMNS).alias("stored"))
    differs = {c: ~F.col(f"stored.{c}").eqNullSafe(F.col(f"built.{c}")) for c in FACT_ITEM_COLUMNS}
    names = F.concat_ws(", ", *[F.when(d, F.lit(c)) for c, d in differs.items()])
    changed = pairs.join(was, line).select(*FACT_KEYS, F.lit("changed").alias("difference"), names.alias("names"), "built").where("names <> ''")
    single = found.where("difference IS NOT NULL").select(*FACT_KEYS, "difference", F.lit(None).cast("string").alias("names"), "built")
    found = materialize(single.unionByName(changed), "fact_differences")
    upsert_partitioned(
        spark, fact_path, found.where("difference <> 'surplus'").select("built.*"), FACT_KEYS, FACT_PARTITION, FACT_CLUSTER,
        stamp=STAMP, removed=found.where("difference = 'surplus'"),
    )
    return found.select(*FACT_KEYS, "difference", F.col("names").alias("changed_columns"))
