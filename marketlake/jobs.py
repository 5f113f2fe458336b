"""Named jobs: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the marketplace's raw tables as
``<name>.parquet``. Every job reads the whole tables it needs and returns a
DataFrame; nothing is collected to the driver. Jobs that write (landing
tables, archives, checkpoints) write under the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import session
from marketlake.operators import merge as MG
from marketlake.operators import quality as Q
from marketlake.operators.current import current_rows, latest_per_key
from marketlake.plans import analytics as A
from marketlake.plans import approx as X
from marketlake.plans import complaints as CW
from marketlake.plans import customers as C
from marketlake.plans import daily as DY
from marketlake.plans import delivery as DL
from marketlake.plans import demand as DM
from marketlake.plans import erasure as E
from marketlake.plans import history as H
from marketlake.plans import ingest as IN
from marketlake.plans import places as P
from marketlake.plans import publishing as PB
from marketlake.plans import reports as R
from marketlake.plans import risk as K
from marketlake.plans import warehouse as WH
from marketlake.plans.models import BUILD_ORDER, LandingFromSources, Models
from marketlake.schemas import CHANGE_LOGS, SPECS, STAMP
from marketlake.sinks import files
from marketlake.sinks import landing as LD
from marketlake.sinks.tables import replace_table, write_partitioned_clustered
from marketlake.sources.json_extract import archive_by_run_date, json_batch_load, json_dated_export
from marketlake.sources.tables import read_source
from marketlake.streaming import jobs as ST

#: The last run date of the daily schedule; its window is the day before.
LAST_RUN_DATE = dt.date(2025, 8, 27)


def _models(spark: SparkSession, source_dir: str) -> Models:
    session.prepare(spark)
    return Models.from_sources(spark, source_dir)


def _ordered(df: DataFrame, name: str) -> DataFrame:
    order = R.presentation_order(name)
    return df.orderBy(*order) if order else df


# ---------------------------------------------------------------- models


def stg_orders(spark, source_dir):
    return _models(spark, source_dir).stg_orders


def stg_order_items(spark, source_dir):
    return _models(spark, source_dir).stg_order_items


def stg_order_payments(spark, source_dir):
    return _models(spark, source_dir).stg_order_payments


def stg_order_reviews(spark, source_dir):
    return _models(spark, source_dir).stg_order_reviews


def stg_customers(spark, source_dir):
    return _models(spark, source_dir).stg_customers


def stg_geolocation(spark, source_dir):
    return _models(spark, source_dir).stg_geolocation


def stg_products(spark, source_dir):
    return _models(spark, source_dir).stg_products


def stg_category_translation(spark, source_dir):
    return _models(spark, source_dir).stg_category_translation


def stg_sellers(spark, source_dir):
    return _models(spark, source_dir).stg_sellers


def stg_leads_qualified(spark, source_dir):
    return _models(spark, source_dir).stg_leads_qualified


def stg_leads_closed(spark, source_dir):
    return _models(spark, source_dir).stg_leads_closed


def int_geolocation_deduplicated(spark, source_dir):
    return _models(spark, source_dir).int_geolocation_deduplicated


def int_customer_geolocation(spark, source_dir):
    return _models(spark, source_dir).int_customer_geolocation


def int_product_with_translation(spark, source_dir):
    return _models(spark, source_dir).int_product_with_translation


def int_orders_consolidated(spark, source_dir):
    return _models(spark, source_dir).int_orders_consolidated


def int_orders_consolidated_exact(spark, source_dir):
    return _models(spark, source_dir).int_orders_consolidated_exact


def _published(spark, df: DataFrame, name: str) -> DataFrame:
    """Write a dimension as a table, replacing the previous one, and read it back."""
    path = f"{session.new_work_dir(spark, 'warehouse')}/{name}"
    return spark.read.parquet(replace_table(df, path))


def dim_customers(spark, source_dir):
    return _published(spark, _models(spark, source_dir).dim_customers, "dim_customers")


def dim_products(spark, source_dir):
    return _published(spark, _models(spark, source_dir).dim_products, "dim_products")


def dim_sellers(spark, source_dir):
    return _published(spark, _models(spark, source_dir).dim_sellers, "dim_sellers")


def dim_leads(spark, source_dir):
    return _published(spark, _models(spark, source_dir).dim_leads, "dim_leads")


def fact_orders(spark, source_dir):
    return _models(spark, source_dir).fact_orders


def fact_orders_exact(spark, source_dir):
    return _models(spark, source_dir).fact_orders_exact


def fact_order_items_sellers(spark, source_dir):
    """Full build of the item fact, written partitioned by purchase date and
    clustered by order, seller and product, replacing any previous build."""
    path = f"{session.new_work_dir(spark, 'warehouse')}/fact_order_items_sellers"
    fact = _models(spark, source_dir).fact_order_items_sellers
    write_partitioned_clustered(fact, path, WH.FACT_PARTITION, WH.FACT_CLUSTER)
    return WH.read_fact(spark, path)


# ---------------------------------------------------------------- reports


def report_top_customers(spark, source_dir, n: int = 10):
    m = _models(spark, source_dir)
    return _ordered(R.report_top_customers(m.fact_orders_exact, n), "report_top_customers")


def report_orders_per_customer(spark, source_dir):
    return R.report_orders_per_customer(_models(spark, source_dir).fact_orders_exact)


def report_segment_lifetime_value(spark, source_dir):
    m = _models(spark, source_dir)
    return _ordered(R.report_segment_lifetime_value(m.fact_orders_exact, m.dim_customers),
                    "report_segment_lifetime_value")


def report_top_products(spark, source_dir, n: int = 10):
    m = _models(spark, source_dir)
    return _ordered(R.report_top_products(m.fact_order_items_sellers, n), "report_top_products")


def report_category_revenue(spark, source_dir):
    m = _models(spark, source_dir)
    return _ordered(R.report_category_revenue(m.fact_order_items_sellers, m.dim_products), "report_category_revenue")


def report_category_delivery_time(spark, source_dir):
    m = _models(spark, source_dir)
    return _ordered(R.report_category_delivery_time(m.fact_order_items_sellers, m.dim_products),
                    "report_category_delivery_time")


def report_monthly_orders(spark, source_dir):
    m = _models(spark, source_dir)
    return _ordered(R.report_monthly_orders(m.fact_orders_exact), "report_monthly_orders")


def report_on_time_share(spark, source_dir):
    m = _models(spark, source_dir)
    return _ordered(R.report_on_time_share(m.fact_orders_exact), "report_on_time_share")


def report_orders_by_region(spark, source_dir):
    m = _models(spark, source_dir)
    return _ordered(R.report_orders_by_region(m.fact_orders_exact, m.dim_customers), "report_orders_by_region")


def report_payment_distribution(spark, source_dir):
    m = _models(spark, source_dir)
    return _ordered(R.report_payment_distribution(m.stg_order_payments), "report_payment_distribution")


def report_payment_revenue(spark, source_dir):
    m = _models(spark, source_dir)
    return _ordered(R.report_payment_revenue(m.stg_order_payments), "report_payment_revenue")


def report_monthly_revenue(spark, source_dir):
    m = _models(spark, source_dir)
    return _ordered(R.report_monthly_revenue(m.fact_orders_exact), "report_monthly_revenue")


def report_top_sellers(spark, source_dir, n: int = 10):
    m = _models(spark, source_dir)
    return _ordered(R.report_top_sellers(m.fact_order_items_sellers, n), "report_top_sellers")


def report_seller_rating(spark, source_dir):
    return R.report_seller_rating(_models(spark, source_dir).fact_order_items_sellers)


def report_category_review_score(spark, source_dir):
    m = _models(spark, source_dir)
    return _ordered(R.report_category_review_score(m.fact_order_items_sellers, m.dim_products),
                    "report_category_review_score")


# ---------------------------------------------------------------- analytics


def seller_scorecard(spark, source_dir):
    m = _models(spark, source_dir)
    return A.seller_scorecard(m.fact_order_items_sellers, m.dim_sellers)


def category_scorecard(spark, source_dir):
    m = _models(spark, source_dir)
    return A.category_scorecard(m.fact_order_items_sellers, m.dim_products)


def state_delivery_performance(spark, source_dir):
    m = _models(spark, source_dir)
    return A.state_delivery_performance(m.fact_orders_exact, m.dim_customers)


def late_delivery_review_impact(spark, source_dir):
    return A.late_delivery_review_impact(_models(spark, source_dir).fact_orders_exact)


def lead_conversion_by_origin(spark, source_dir):
    return A.lead_conversion_by_origin(_models(spark, source_dir).dim_leads)


def lead_first_sale(spark, source_dir):
    m = _models(spark, source_dir)
    return A.lead_first_sale(m.dim_leads, m.fact_order_items_sellers)


def geolocation_conflicts(spark, source_dir):
    session.prepare(spark)
    return A.geolocation_conflicts(read_source(spark, source_dir, "geolocation"))


def review_response_time(spark, source_dir):
    return A.review_response_time(_models(spark, source_dir).stg_order_reviews)


def customer_order_summary(spark, source_dir):
    return A.customer_order_summary(_models(spark, source_dir).fact_orders_exact)


def order_total_fanout_audit(spark, source_dir):
    m = _models(spark, source_dir)
    return A.order_total_fanout_audit(m.stg_orders, m.stg_order_items, m.stg_order_payments, m.stg_order_reviews)


def payment_reconciliation(spark, source_dir):
    return A.payment_reconciliation(_models(spark, source_dir).int_orders_consolidated_exact)


def approx_monthly_unique_customers(spark, source_dir):
    return X.approx_monthly_unique_customers(_models(spark, source_dir).fact_orders_exact)


def approx_delivery_days_quantiles(spark, source_dir):
    m = _models(spark, source_dir)
    return X.approx_delivery_days_quantiles(m.fact_order_items_sellers, m.dim_products)


def approx_seller_distinct_products(spark, source_dir):
    return X.approx_seller_distinct_products(_models(spark, source_dir).fact_order_items_sellers)


def approx_order_value_quantiles(spark, source_dir):
    return X.approx_order_value_quantiles(_models(spark, source_dir).fact_orders_exact)


# ---------------------------------------------------------------- checks

#: Declared key of each source table, checked on the raw rows.
SOURCE_KEYS = {
    "order_headers": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_reviews": ["review_id"],
    "customers": ["customer_id"],
    "products": ["product_id"],
    "leads_qualified": ["mql_id"],
    "leads_closed": ["mql_id"],
    "sellers": ["seller_id"],
    "product_category_name_translation": ["product_category_name"],
    "geolocation": ["geolocation_zip_code_prefix"],
}

#: Raw columns the models join or sum on, checked for NULLs.
NULL_CHECKED = {
    "order_headers": ["customer_id", "order_approved_at", "order_delivered_customer_date",
                      "order_estimated_delivery_date", "updated_at_timestamp"],
    "order_items": ["price", "freight_value"],
    "order_reviews": ["review_comment_message", "review_answer_timestamp"],
    "customers": ["customer_zip_code_prefix"],
    "products": ["product_category_name", "product_weight_g"],
    "leads_qualified": ["origin"],
    "leads_closed": ["seller_id", "business_segment", "lead_type"],
}


def check_unique(spark, source_dir):
    session.prepare(spark)
    return Q.check_unique({
        name: (read_source(spark, source_dir, name), keys) for name, keys in SOURCE_KEYS.items()
    })


def check_not_null(spark, source_dir):
    session.prepare(spark)
    return Q.check_not_null({
        name: (read_source(spark, source_dir, name), cols) for name, cols in NULL_CHECKED.items()
    })


def check_foreign_keys(spark, source_dir):
    m = _models(spark, source_dir)
    rel = [
        ("stg_order_items.order_id -> stg_orders.order_id", m.stg_order_items, "order_id", m.stg_orders, "order_id"),
        ("fact_order_items_sellers.product_id -> dim_products.product_id",
         m.fact_order_items_sellers, "product_id", m.dim_products, "product_id"),
        ("fact_order_items_sellers.seller_id -> dim_sellers.seller_id",
         m.fact_order_items_sellers, "seller_id", m.dim_sellers, "seller_id"),
        ("stg_orders.customer_id -> dim_customers.customer_id",
         m.stg_orders, "customer_id", m.dim_customers, "customer_id"),
        ("stg_order_payments.order_id -> stg_orders.order_id",
         m.stg_order_payments, "order_id", m.stg_orders, "order_id"),
        ("stg_order_reviews.order_id -> stg_orders.order_id",
         m.stg_order_reviews, "order_id", m.stg_orders, "order_id"),
        ("stg_leads_closed.mql_id -> stg_leads_qualified.mql_id",
         m.stg_leads_closed, "mql_id", m.stg_leads_qualified, "mql_id"),
        ("stg_leads_closed.seller_id -> dim_sellers.seller_id",
         m.stg_leads_closed, "seller_id", m.dim_sellers, "seller_id"),
    ]
    return Q.check_foreign_keys(rel)


#: The project's declared model tests: (model, unique-and-not-null columns,
#: not-null-only columns).
DECLARED_TESTS = [
    ("stg_orders", ["order_id"], []),
    ("stg_order_items", [], ["order_id", "order_item_id"]),
    ("stg_order_reviews", ["review_id"], []),
    ("stg_customers", ["customer_id"], []),
    ("stg_geolocation", [], ["geolocation_zip_code_prefix"]),
    ("stg_leads_closed", ["mql_id"], []),
    ("stg_leads_qualified", ["mql_id"], []),
    ("stg_products", ["product_id"], []),
    ("stg_product_category_name_translation", [], ["product_category_name", "product_category_name_english"]),
    ("stg_sellers", ["seller_id"], []),
    ("int_orders_consolidated", ["order_id"], []),
    ("int_customer_geolocation", ["customer_id"], []),
    ("int_product_with_translation", ["product_id"], []),
    ("fact_orders", ["order_id"], []),
    ("fact_order_items_sellers", [], ["order_id", "order_item_id", "seller_id", "product_id"]),
    ("dim_customers", ["customer_id"], []),
    ("dim_products", ["product_id"], []),
    ("dim_sellers", ["seller_id"], []),
    ("dim_leads", ["mql_id"], []),
]


def quality_suite(spark, source_dir):
    m = _models(spark, source_dir)
    attr = {name: attr for name, attr, _ in BUILD_ORDER}
    parts = []
    for model, unique, not_null in DECLARED_TESTS:
        parts += Q.model_tests(model, getattr(m, attr[model]), unique, not_null)
    return Q.union_all(parts)


def landing_freshness(spark, source_dir, run_date: dt.date = LAST_RUN_DATE):
    """Per change log: rows, unstamped rows, current keys and change-time range."""
    session.prepare(spark)
    lo = F.lit(run_date - dt.timedelta(days=1)).cast(T.TimestampType())
    hi = F.lit(run_date).cast(T.TimestampType())
    parts = []
    for name in CHANGE_LOGS:
        spec = SPECS[name]
        df = read_source(spark, source_dir, name)
        stamped = F.col(STAMP).isNotNull()
        parts.append(df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count(F.when(~stamped, 1)).alias("unstamped_rows"),
            F.count_distinct(F.when(stamped, F.struct(*spec.keys))).alias("current_keys"),
            F.min(STAMP).alias("first_update"),
            F.max(STAMP).alias("last_update"),
            F.count(F.when((F.col(STAMP) >= lo) & (F.col(STAMP) < hi), 1)).alias("rows_last_day"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return Q.union_all(parts)


# ---------------------------------------------------------------- ingestion


#: The project's catch-up schedule for the database loads.
SCHEDULE_FIRST, SCHEDULE_LAST = dt.date(2025, 8, 23), dt.date(2025, 8, 27)
#: The day whose one-day batch the merge jobs apply.
MERGE_DAY = dt.date(2025, 8, 27)


def _source(spark, source_dir, name):
    session.prepare(spark)
    return read_source(spark, source_dir, name)


def _current_before(df: DataFrame, keys, before: dt.date) -> DataFrame:
    return current_rows(df.where(F.col(STAMP) < F.lit(before).cast(T.TimestampType())), keys)


def extract_daily_window(spark, source_dir, ds: dt.date = LAST_RUN_DATE):
    return MG.extract_daily_window(_source(spark, source_dir, "order_headers"), ds)


def json_extract_roundtrip(spark, source_dir, ds: dt.date = LAST_RUN_DATE):
    """Archive one day's review extract as dated JSON lines and load it back."""
    spec = SPECS["order_reviews"]
    extract = MG.extract_daily_window(_source(spark, source_dir, spec.source), ds)
    root = session.new_work_dir(spark, "archive")
    folder = json_dated_export(extract, root, spec.source, ds)
    return json_batch_load(spark, folder, spec.schema)


def _one_day_merge(spark, source_dir, name, dedup: bool):
    spec = SPECS[name]
    raw = _source(spark, source_dir, name)
    target = _current_before(raw, spec.keys, MERGE_DAY - dt.timedelta(days=1))
    day = MG.extract_daily_window(raw, MERGE_DAY)
    batch = latest_per_key(day, spec.keys) if dedup else current_rows(day, spec.keys)
    return MG.merge_upsert(target, batch, spec.keys)


def merge_upsert(spark, source_dir):
    return _one_day_merge(spark, source_dir, "order_headers", dedup=False)


def merge_upsert_composite(spark, source_dir):
    return _one_day_merge(spark, source_dir, "order_items", dedup=False)


def merge_upsert_dedup(spark, source_dir):
    return _one_day_merge(spark, source_dir, "order_reviews", dedup=True)


def merge_only_if_newer(spark, source_dir):
    spec = SPECS["order_headers"]
    raw = _source(spark, source_dir, spec.source)
    target = current_rows(raw.where(F.col(STAMP) >= F.lit(dt.date(2025, 8, 1)).cast(T.TimestampType())), spec.keys)
    batch = _current_before(raw, spec.keys, dt.date(2025, 8, 15))
    return MG.merge_only_if_newer(target, batch, spec.keys)


def backfill_range(spark, source_dir):
    """Catch the orders landing table up over the project's schedule in one write."""
    spec = SPECS["order_headers"]
    root = session.new_work_dir(spark, "landing")
    return IN.backfill_range(spark, _source(spark, source_dir, spec.source), spec,
                             SCHEDULE_FIRST, SCHEDULE_LAST, root)


def ingest_day(spark, source_dir, ds: dt.date = LAST_RUN_DATE):
    """Customers' daily load for one run date onto the landing table of the day before."""
    spec = SPECS["customers"]
    raw = _source(spark, source_dir, spec.source)
    work = session.new_work_dir(spark, "ingest")
    landing_root, archive_root = f"{work}/landing", f"{work}/archive"
    before = ds - dt.timedelta(days=1)
    LD.commit(spark, _current_before(raw, spec.keys, before), landing_root, spec.landing, before)
    return IN.ingest_day(spark, raw, spec, ds, landing_root, archive_root).table


def _land(spark, source_dir, name, work_dir):
    """Catch-up of one change log: every run date before the last in one
    chunk, then the last run date as its own daily load, resuming from the
    landing table's merged-through date. Give the same ``work_dir`` to every
    run to keep the landing table; without one each run starts anew."""
    spec = SPECS[name]
    work = work_dir or session.new_work_dir(spark, "land")
    raw = _source(spark, source_dir, name)
    landing_root, archive_root = f"{work}/landing", f"{work}/archive"
    IN.catch_up(spark, raw, spec, LAST_RUN_DATE - dt.timedelta(days=1), landing_root, archive_root)
    result = IN.catch_up(spark, raw, spec, LAST_RUN_DATE, landing_root, archive_root, chunk_days=1)
    return result.table


def land_orders(spark, source_dir, work_dir=None):
    return _land(spark, source_dir, "order_headers", work_dir)


def land_order_items(spark, source_dir, work_dir=None):
    return _land(spark, source_dir, "order_items", work_dir)


def land_order_reviews(spark, source_dir, work_dir=None):
    return _land(spark, source_dir, "order_reviews", work_dir)


def land_products(spark, source_dir, work_dir=None):
    return _land(spark, source_dir, "products", work_dir)


def land_category_translation(spark, source_dir, work_dir=None):
    return _land(spark, source_dir, "product_category_name_translation", work_dir)


def land_customers(spark, source_dir, work_dir=None):
    return _land(spark, source_dir, "customers", work_dir)


def land_geolocation(spark, source_dir, work_dir=None):
    return _land(spark, source_dir, "geolocation", work_dir)


def land_leads_qualified(spark, source_dir, work_dir=None):
    return _land(spark, source_dir, "leads_qualified", work_dir)


def land_leads_closed(spark, source_dir, work_dir=None):
    return _land(spark, source_dir, "leads_closed", work_dir)


# ---------------------------------------------------------------- warehouse


#: The incremental refresh starts from the state of this run date and then
#: replays the following run dates in order.
REFRESH_START = dt.date(2025, 8, 20)
REFRESH_DAYS = [REFRESH_START + dt.timedelta(days=i) for i in range(1, 9)]


def warehouse_build(spark, source_dir):
    """Build and publish all 21 models; one row per model with its row count."""
    m = _models(spark, source_dir).stored()
    return WH.build_warehouse(spark, m, session.new_work_dir(spark, "warehouse"))


def _refreshed_fact(spark, source_dir, path):
    """Store the item fact at ``path`` as its daily refreshes leave it, and read it."""
    session.prepare(spark)
    logs = {name: read_source(spark, source_dir, name) for name in
            ("order_headers", "order_items", "order_reviews", "customers", "order_payments")}
    return WH.replay_item_fact(
        spark, lambda ds: Models.from_sources(spark, source_dir, as_of=ds), REFRESH_START, REFRESH_DAYS, path,
        logs=logs,
    )


def _fact_path(spark):
    return f"{session.new_work_dir(spark, 'fact')}/fact_order_items_sellers"


def incremental_fact_refresh(spark, source_dir):
    """The item fact after a full build on 2025-08-20 and eight daily refreshes."""
    return _refreshed_fact(spark, source_dir, _fact_path(spark))


def repair_item_fact(spark, source_dir, fact_path=None):
    """Mend the lines that the daily refreshes missed; returns what differed.

    Give ``fact_path`` to repair a stored fact; without one it is built and
    refreshed first. The refreshes follow changed orders, so a change to only a
    line, a review or a customer goes stale until it is repaired here."""
    session.prepare(spark)
    path = fact_path or _fact_path(spark)
    if fact_path is None:
        _refreshed_fact(spark, source_dir, path)
    full = Models.from_sources(spark, source_dir, as_of=REFRESH_DAYS[-1]).fact_order_items_sellers
    return WH.mend_item_fact(spark, path, full)


def check_composite_keys(spark, source_dir):
    """Whether each composite key of the models identifies one row; the item fact is
    checked as its daily refreshes leave it."""
    m = _models(spark, source_dir)
    return Q.check_composite_keys({
        "stg_order_items": (m.stg_order_items, ["order_id", "order_item_id"]),
        "stg_order_payments": (m.stg_order_payments, ["order_id", "payment_sequential"]),
        "fact_order_items_sellers": (incremental_fact_refresh(spark, source_dir), WH.FACT_KEYS),
    })


def publish_reports(spark, source_dir):
    """Store one build and publish the fifteen reports over it as views; returns
    the content of all views, one row per number."""
    path = PB.store_build(_models(spark, source_dir), session.new_work_dir(spark, "reports"))
    return PB.in_long_form(PB.publish_views(spark, path))


# ---------------------------------------------------------------- streaming


#: Extract files handed to each micro-batch, so a catch-up arrives in many batches.
STREAM_FILES_PER_TRIGGER = 64


def _archived(spark, source_dir, name, work_dir):
    """Archive every stamped row of a change log as dated extract files; returns the work folder.

    The files appear under their final name once all are written, so a run
    that resumes in the same folder finds all of them or writes them again.
    """
    spec = SPECS[name]
    work = work_dir or session.new_work_dir(spark, "stream")
    if not files.exists(spark, f"{work}/extracts"):
        raw = _source(spark, source_dir, name).select(*spec.columns).where(F.col(spec.ts).isNotNull())
        partial = f"{work}/extracts-{uuid.uuid4().hex}"
        files.make_folder(spark, partial)
        archive_by_run_date(spark, raw, partial, spec.landing)
        files.swap_in(spark, partial, f"{work}/extracts", None)
    return spec, work


def _stream_upsert(spark, source_dir, name, work_dir):
    """Merge the change log's dated extract files, as they arrive, into a
    landing table. A run with the ``work_dir`` of a stopped one resumes it."""
    spec, work = _archived(spark, source_dir, name, work_dir)
    stream = ST.read_extract_stream(spark, f"{work}/extracts", spec.landing, spec.schema, STREAM_FILES_PER_TRIGGER)
    return ST.stream_upsert(spark, stream, spec, f"{work}/landing", f"{work}/checkpoint")


def stream_upsert_orders(spark, source_dir, work_dir=None):
    return _stream_upsert(spark, source_dir, "order_headers", work_dir)


def stream_upsert_order_items(spark, source_dir, work_dir=None):
    return _stream_upsert(spark, source_dir, "order_items", work_dir)


def stream_upsert_reviews(spark, source_dir, work_dir=None):
    return _stream_upsert(spark, source_dir, "order_reviews", work_dir)


def _order_stream(spark, source_dir):
    session.prepare(spark)
    path = f"{source_dir.rstrip('/')}/order_headers.parquet"
    return ST.source_stream(spark, path, SPECS["order_headers"].schema, STREAM_FILES_PER_TRIGGER)


def stream_daily_purchases(spark, source_dir, work_dir=None):
    """Distinct orders and customers per purchase day over the order change stream."""
    work = work_dir or session.new_work_dir(spark, "stream")
    return ST.stream_daily_purchases(spark, _order_stream(spark, source_dir), f"{work}/result", f"{work}/checkpoint")


def stream_status_transitions(spark, source_dir, work_dir=None):
    """Order status transitions per day over the order change stream."""
    work = work_dir or session.new_work_dir(spark, "stream")
    return ST.stream_status_transitions(spark, _order_stream(spark, source_dir), f"{work}/result",
                                        f"{work}/checkpoint")


# ---------------------------------------------------------------- further analytics


def category_freight_share(spark, source_dir):
    m = _models(spark, source_dir)
    return A.category_freight_share(m.fact_order_items_sellers, m.dim_products)


def delivery_estimate_error(spark, source_dir):
    m = _models(spark, source_dir)
    return A.delivery_estimate_error(m.int_orders_consolidated_exact, m.dim_customers)


def repeat_purchase_interval(spark, source_dir):
    return A.repeat_purchase_interval(_models(spark, source_dir).fact_orders_exact)


def seller_landing_page_revenue(spark, source_dir):
    m = _models(spark, source_dir)
    return A.seller_landing_page_revenue(m.dim_leads, m.fact_order_items_sellers)


def seller_cohort_retention(spark, source_dir):
    return A.seller_cohort_retention(_models(spark, source_dir).fact_order_items_sellers)


def freight_by_distance(spark, source_dir):
    m = _models(spark, source_dir)
    return A.freight_by_distance(m.fact_order_items_sellers, m.dim_customers, m.dim_sellers, m.dim_products)


def state_shipping_flows(spark, source_dir):
    m = _models(spark, source_dir)
    return A.state_shipping_flows(m.fact_order_items_sellers, m.dim_customers, m.dim_sellers)


def customer_rfm_segments(spark, source_dir):
    return C.customer_rfm_segments(_models(spark, source_dir).fact_orders_exact)


def products_bought_together(spark, source_dir):
    return C.products_bought_together(_models(spark, source_dir).fact_order_items_sellers)


def city_name_directory(spark, source_dir):
    m = _models(spark, source_dir)
    return P.city_name_directory(m.stg_customers, m.stg_sellers, m.stg_geolocation)


def dim_customers_history(spark, source_dir):
    """Customer records with their periods of validity, written as a table."""
    return _published(spark, H.dim_customers_history(_source(spark, source_dir, "customers")), "dim_customers_history")


def order_backlog_daily(spark, source_dir):
    return H.order_backlog_daily(_source(spark, source_dir, "order_headers"))


def daily_warehouse_run(spark, source_dir, work_dir=None):
    """Every scheduled day of the whole warehouse, and how each model stands after it.

    Give the ``work_dir`` of a stopped run to go on with it; finished days of
    a store are not run again."""
    session.prepare(spark)
    root = work_dir or session.new_work_dir(spark, "daily")
    sources = {name: read_source(spark, source_dir, name) for name in SPECS}
    DY.start_store(spark, sources, root, SCHEDULE_FIRST - dt.timedelta(days=1))
    tests = {model: (unique, not_null) for model, unique, not_null in DECLARED_TESTS}
    for i in range((SCHEDULE_LAST - SCHEDULE_FIRST).days + 1):
        DY.run_day(spark, sources, root, SCHEDULE_FIRST + dt.timedelta(days=i), tests)
    return DY.read_runs(spark, root)


def low_review_risk(spark, source_dir, since: dt.date = dt.date(2025, 6, 1)):
    """Chance of a bad review for every order purchased from ``since`` on."""
    m = _models(spark, source_dir)
    return K.low_review_risk(m.fact_orders_exact, m.stg_orders, since)


def late_delivery_causes(spark, source_dir):
    m = _models(spark, source_dir)
    return DL.late_delivery_causes(m.fact_order_items_sellers, m.stg_order_items, m.stg_orders)


def delivery_promise(spark, source_dir, since: dt.date = dt.date(2025, 6, 1)):
    """Days within which each order purchased from ``since`` on should arrive."""
    m = _models(spark, source_dir)
    return DL.delivery_promise(m.stg_orders, m.stg_order_items, m.stg_customers, m.stg_sellers, since)


def category_sales_forecast(spark, source_dir, since: dt.date = dt.date(2025, 7, 28)):
    """Expected and actual lines per category in the four weeks from ``since``, a Monday."""
    m = _models(spark, source_dir)
    return DM.category_sales_forecast(m.fact_order_items_sellers, m.dim_products, since)


def complaint_words(spark, source_dir):
    m = _models(spark, source_dir)
    return CW.complaint_words(m.stg_order_reviews, m.fact_order_items_sellers, m.dim_products)


def erase_inactive_customers(spark, source_dir, work_dir=None, before: dt.date = dt.date(2025, 3, 1)):
    """Erase the personal data of persons who last ordered before a day; returns what changed per table.

    Give the ``work_dir`` of the stored landing tables and archives; without one
    they are loaded first."""
    session.prepare(spark)
    work = work_dir or session.new_work_dir(spark, "erasure")
    for name in E.CLEANED:
        _land(spark, source_dir, name, work)
    lines = SPECS["order_items"]
    placed = current_rows(read_source(spark, source_dir, lines.source), lines.keys, placed_by="order_id")
    others = ChainMap({lines.source: placed}, LandingFromSources(spark, source_dir))
    return E.erase_inactive_customers(spark, others, f"{work}/landing", f"{work}/archive", f"{work}/warehouse", before)
