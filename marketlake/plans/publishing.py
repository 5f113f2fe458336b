"""The business reports as views over one stored build, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.quality import union_all
from marketlake.plans import reports as R
from marketlake.plans.models import Models
from marketlake.plans.warehouse import FACT_CLUSTER, FACT_PARTITION, read_fact
from marketlake.sinks.tables import read_table, replace_table, write_partitioned_clustered

#: What the reports read, besides the item fact.
TABLES = ["fact_orders_exact", "dim_customers", "dim_products", "stg_order_payments"]
ITEM_FACT = "fact_order_items_sellers"


def store_build(models: Models, path: str) -> str:
    """Write the facts, dimensions and payments that the reports read below ``path``."""
    for name in TABLES:
        replace_table(getattr(models, name), f"{path}/{name}")
    write_partitioned_clustered(models.fact_order_items_sellers, f"{path}/{ITEM_FACT}", FACT_PARTITION, FACT_CLUSTER)
    return path


def publish_views(spark: SparkSession, path: str, top: int = 10) -> dict[str, DataFrame]:
    """Make each report a view of the session over the build stored at ``path``.

    Nothing is computed until a view is read, and all views show the same
    build. Another session, such as a dashboard's, calls this with the same path.
    """
    orders, customers, products, payments = (read_table(spark, f"{path}/{name}") for name in TABLES)
    items = read_fact(spark, f"{path}/{ITEM_FACT}")
    views = {
        "report_top_customers": R.report_top_customers(orders, top),
        "report_orders_per_customer": R.report_orders_per_customer(orders),
        "report_segment_lifetime_value": R.report_segment_lifetime_value(orders, customers),
        "report_top_products": R.report_top_products(items, top),
        "report_category_revenue": R.report_category_revenue(items, products),
        "report_category_delivery_time": R.report_category_delivery_time(items, products),
        "report_monthly_orders": R.report_monthly_orders(orders),
        "report_on_time_share": R.report_on_time_share(orders),
        "report_orders_by_region": R.report_orders_by_region(orders, customers),
        "report_payment_distribution": R.report_payment_distribution(payments),
        "report_payment_revenue": R.report_payment_revenue(payments),
        "report_monthly_revenue": R.report_monthly_revenue(orders),
        "report_top_sellers": R.report_top_sellers(items, top),
        "report_seller_rating": R.report_seller_rating(items),
        "report_category_review_score": R.report_category_review_score(items, products),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def in_long_form(views: dict[str, DataFrame]) -> DataFrame:
    """One row for each number of each view's rows: ``report, item, measure, value``.

    ``item`` is the text of the row's key, the column that is no number, or
    'all' for a view without one.
    """
    parts = []
    for name, view in views.items():
        numbers = [f.name for f in view.schema if isinstance(f.dataType, T.NumericType)]
        keys = [F.col(c).cast("string") for c in view.columns if c not in numbers]
        cells = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers]
        rows = view.select(F.lit(name).alias("report"), (keys or [F.lit("all")])[0].alias("item"), F.explode(F.array(*cells)).alias("cell"))
        parts.append(rows.select("report", "item", "cell.*"))
    return union_all(parts)
