"""Approximate aggregates: distinct counts by HyperLogLog++ and quantiles by
Spark's mergeable quantile summaries.

Both keep a fixed-size sketch per group that is merged across partitions, so
memory does not grow with a group's rows and a group holding a third of all
rows is combined map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import TOTAL, month_start
from marketlake.plans.reports import _line_categories

#: Binary logarithm of a distinct-count sketch's size: a standard error of 1.6% for many values, next to none for few.
SKETCH_BITS = 12
#: Quantile accuracy: rank error at most n / QUANTILE_ACCURACY (0.1%).
QUANTILE_ACCURACY = 1000


def _distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(SKETCH_BITS))).cast(T.DoubleType())


def approx_monthly_unique_customers(orders: DataFrame) -> DataFrame:
    return orders.groupBy(month_start("order_purchase_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        _distinct("customer_unique_id").alias("est_customers"),
    )


def approx_delivery_days_quantiles(items: DataFrame, products: DataFrame) -> DataFrame:
    delivered = items.where(F.col("delivery_days").isNotNull())
    q = F.percentile_approx("delivery_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _line_categories(delivered, products)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("delivered_lines"), q.alias("_q"))
        .select(
            "category",
            "delivered_lines",
            F.col("_q")[0].cast(T.LongType()).alias("p50_days"),
            F.col("_q")[1].cast(T.LongType()).alias("p90_days"),
        )
    )


def approx_seller_distinct_products(items: DataFrame) -> DataFrame:
    return items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _distinct("product_id").alias("est_products"),
    )


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    q = F.percentile_approx("total_payment_value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        orders.where(F.col("total_payment_value").isNotNull())
        .groupBy(month_start("order_purchase_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "month",
            "orders",
            F.col("_q")[0].cast(TOTAL).alias("q25"),
            F.col("_q")[1].cast(TOTAL).alias("q50"),
            F.col("_q")[2].cast(TOTAL).alias("q75"),
        )
    )
