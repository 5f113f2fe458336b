"""Erasing the personal data of customers who stopped buying."""

from __future__ import annotations

import datetime as dt
from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import row_digest
from marketlake.operators.merge import run_date_of
from marketlake.operators.quality import union_all
from marketlake.plans.models import Models
from marketlake.plans.warehouse import FACT_CLUSTER, FACT_PARTITION, read_fact, stored_keys
from marketlake.schemas import SPECS, TableSpec
from marketlake.session import materialize
from marketlake.sinks import landing
from marketlake.sinks.erased import erased_ids, remember, still_held, without_erased
from marketlake.sinks.tables import read_table, replace_table, write_partitioned_clustered
from marketlake.sources.json_extract import archive_by_run_date, json_batch_load, json_dated_export

CLEANED = ["customers", "order_reviews"]


def inactive_orders(orders: DataFrame, customers: DataFrame, before: dt.date) -> DataFrame:
    """order_id and customer_unique_id of all orders of persons who placed none from ``before`` on."""
    owned = orders.select("order_id", "customer_id", "order_purchase_timestamp").join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    last = owned.groupBy("customer_unique_id").agg(F.max("order_purchase_timestamp").alias("_last"))
    gone = last.where(F.col("_last") < F.lit(before).cast(T.TimestampType()))
    return owned.join(gone, "customer_unique_id", "left_semi").select("order_id", "customer_unique_id")


def _changes(table: str, before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: the rows of ``before``, and how many of them are gone or differ in ``after``."""
    digest = row_digest(before.columns)  # so that only keys and digests move
    both = before.select(*keys, digest.alias("was")).join(after.select(*keys, digest.alias("now")), list(keys), "left")
    gone = F.col("now").isNull()
    return both.agg(
        F.count("*").alias("rows_before"),
        F.count_if(gone).alias("rows_removed"),
        F.count_if(~gone & (F.col("was") != F.col("now"))).alias("rows_changed"),
    ).select(F.lit(table).alias("table"), "*")


def _changed_lines(fact: DataFrame, erased: DataFrame) -> DataFrame:
    """`_changes` of the item fact, from the stored one and the ``erased`` customers.

    The fact looks persons up by customer id and keeps lines that find none. So
    it has the lines that it had, and only the persons of these customers differ.
    """
    was = stored_keys(erased.withColumnRenamed("customer_unique_id", "was"), "customer_id", "was")
    return fact.select("customer_id", "customer_unique_id").join(was, "customer_id", "left").agg(
        F.count("*").alias("rows_before"),
        F.lit(0).cast(T.LongType()).alias("rows_removed"),
        F.count_if(F.col("was").isNotNull() & ~F.col("was").eqNullSafe(F.col("customer_unique_id"))).alias("rows_changed"),
    ).select(F.lit("fact_order_items_sellers").alias("table"), "*")


def _clean_archive(spark: SparkSession, spec: TableSpec, ids: DataFrame | None, archive_root: str) -> None:
    """Write anew the archived days that hold erased data, and no others."""
    archived = json_batch_load(spark, f"{archive_root}/{spec.landing}/*/*/*", spec.schema)
    held = still_held(archived, spec, ids)
    days = {r[0] for r in held.select(run_date_of(spec.ts)).distinct().collect()}
    if days:
        rows = without_erased(archived.where(run_date_of(spec.ts).isin(sorted(days))), spec, ids)
        written = archive_by_run_date(spark, rows, archive_root, spec.landing, spec.ts)
        for day in sorted(days.difference(written)):  # nothing is left of these
            json_dated_export(spark.createDataFrame([], spec.schema), archive_root, spec.landing, day)


def _clean_versions(
    spark: SparkSession, spec: TableSpec, ids: DataFrame | None, landing_root: str, cleaned: landing.Version | None
) -> None:
    """Take erased data out of the earlier versions of a landing table, which stay
    readable. The newest version holds what is left of ``cleaned``, if given."""
    for version in landing.versions(spark, landing_root, spec.landing)[:-1]:
        rows = spark.read.schema(spec.schema).parquet(version.path)
        if not still_held(rows, spec, ids).isEmpty():
            if version == cleaned:
                rest = landing.read(spark, landing_root, spec.landing, spec.schema)
            else:
                rest = materialize(without_erased(rows, spec, ids), "erasure")
            replace_table(rest, version.path)


def erase_inactive_customers(
    spark: SparkSession, others: Mapping[str, DataFrame], landing_root: str, archive_root: str, warehouse_root: str, before: dt.date
) -> DataFrame:
    """Erase persons whose last order was placed before a day; one row per changed table.

    Their records leave the landing table of customers and the comments on their
    orders are emptied, in all versions and in the dated archives. The customer
    dimension and the item fact are then built anew below ``warehouse_root``; the
    fact keeps every line. ``others`` holds the landing tables that stay as they
    are, by source name.

    The erased ids are noted before anything changes, and the loads pass over
    them from then on. A run that stopped is completed by the next one. A person
    who buys again gets a new customer id and is stored like a new customer.
    """
    read = lambda: {name: landing.read(spark, landing_root, SPECS[name].landing, SPECS[name].schema) for name in CLEANED}
    stored = read()
    orders = materialize(inactive_orders(others["order_headers"], stored["customers"], before), "erasure")
    remember(stored["customers"].join(orders, "customer_unique_id", "left_semi"), SPECS["customers"], landing_root)
    remember(orders, SPECS["order_reviews"], landing_root)
    ids = {name: erased_ids(spark, SPECS[name], landing_root) for name in CLEANED}
    replaced = {}
    for name, rows in stored.items():
        spec = SPECS[name]
        if not still_held(rows, spec, ids[name]).isEmpty():
            replaced[name] = landing.current(spark, landing_root, spec.landing)
            landing.commit(spark, without_erased(rows, spec, ids[name]), landing_root, spec.landing, replaced[name].through)
    cleaned = read()

    old, new = (Models(ChainMap(tables, others)) for tables in (stored, cleaned))
    dimension = read_table(spark, replace_table(new.dim_customers, f"{warehouse_root}/dim_customers"))
    fact_path = f"{warehouse_root}/fact_order_items_sellers"
    write_partitioned_clustered(new.fact_order_items_sellers, fact_path, FACT_PARTITION, FACT_CLUSTER)
    report = materialize(union_all([
        *[_changes(name, stored[name], cleaned[name], SPECS[name].keys) for name in CLEANED],
        _changes("dim_customers", old.dim_customers, dimension, ["customer_id"]),
        _changed_lines(read_fact(spark, fact_path), still_held(stored["customers"], SPECS["customers"], ids["customers"])),
    ]), "erasure")
    for name in CLEANED:
        _clean_versions(spark, SPECS[name], ids[name], landing_root, replaced.get(name))
        _clean_archive(spark, SPECS[name], ids[name], archive_root)
    return report
