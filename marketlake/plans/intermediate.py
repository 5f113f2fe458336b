"""Intermediate models: per-zip locations, enriched customers and products,
and the per-order consolidation of items, payments and reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import MONEY, TOTAL

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "updated_at_timestamp",
]


def int_geolocation_deduplicated(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix; each attribute is its own maximum over the zip.

    The maxima are independent, so a row may combine values of different
    inputs. Strings compare by bytes. Partial aggregation keeps a very common
    zip prefix from landing on one task.
    """
    return geolocation.groupBy("geolocation_zip_code_prefix").agg(
        F.max("latitude").alias("latitude"),
        F.max("longitude").alias("longitude"),
        F.max("city").alias("city"),
        F.max("state").alias("state"),
    )


def int_customer_geolocation(customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Staged customers with the location of their zip prefix (NULL when none)."""
    g = geo.select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
        "latitude",
        "longitude",
        "city",
        "state",
    )
    return customers.join(g, "customer_zip_code_prefix", "left").select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "latitude",
        "longitude",
        "city",
        "state",
        "updated_at_timestamp",
    )


def int_product_with_translation(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Staged products with the English category name, NULL when untranslated."""
    t = translation.select("product_category_name", "product_category_name_english")
    return products.join(t, "product_category_name", "left").select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "updated_at_timestamp",
    )


def _child_measures(items: DataFrame, payments: DataFrame, reviews: DataFrame):
    """Aggregate each child table by order_id before any join.

    Each child is reduced to one row per order (map-side combined), so the
    joins that follow are one-to-one and no order's rows are multiplied.
    """
    item_agg = items.groupBy("order_id").agg(
        F.sum("price").alias("_item_sum"),
        F.sum("freight_value").alias("_freight_sum"),
        F.count("order_item_id").alias("_item_count"),
        F.count_distinct("product_id").alias("_distinct_products"),
        F.count(F.lit(1)).alias("_item_rows"),
    )
    pay_agg = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("_pay_sum"),
        F.count("payment_sequential").alias("_pay_count"),
        F.max("payment_type").alias("_pay_type"),
        F.count(F.lit(1)).alias("_pay_rows"),
    )
    review_agg = reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("_review_avg"),
        F.count(F.lit(1)).alias("_review_rows"),
    )
    return item_agg, pay_agg, review_agg


def _rows_or_one(c: str) -> Column:
    return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1))


def _scaled_sum(sum_col: str, *rows: str) -> Column:
    """A decimal sum multiplied by row counts, kept at decimal(38, 9)."""
    factor = _rows_or_one(rows[0])
    for r in rows[1:]:
        factor = factor * _rows_or_one(r)
    return (F.col(sum_col).cast(MONEY) * factor.cast(T.DecimalType(9, 0))).cast(TOTAL)


def _scaled_count(count_col: str, *rows: str) -> Column:
    factor = _rows_or_one(rows[0])
    for r in rows[1:]:
        factor = factor * _rows_or_one(r)
    return (F.coalesce(F.col(count_col), F.lit(0)) * factor).cast(T.LongType())


def child_measures(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """The orders with both versions of each summed or counted measure.

    Columns ``exact_<measure>`` count each child row once. Columns
    ``fanout_<measure>`` are those of joining all three children to the
    order before grouping: item measures are multiplied by the order's
    payment and review row counts, payment measures by its item and review
    row counts (each count raised to 1 when 0). Both come from per-order
    pre-aggregates, so the cross product is never materialised. The child
    row counts stay available as ``_item_rows``, ``_pay_rows`` and
    ``_review_rows``.
    """
    item_agg, pay_agg, review_agg = _child_measures(items, payments, reviews)
    joined = (
        orders.join(item_agg, "order_id", "left")
        .join(pay_agg, "order_id", "left")
        .join(review_agg, "order_id", "left")
    )
    return joined.select(
        "*",
        F.col("_item_sum").cast(TOTAL).alias("exact_total_item_value"),
        F.col("_freight_sum").cast(TOTAL).alias("exact_total_freight_value"),
        F.coalesce(F.col("_item_count"), F.lit(0)).cast(T.LongType()).alias("exact_total_items"),
        F.col("_pay_sum").cast(TOTAL).alias("exact_total_payment_value"),
        F.coalesce(F.col("_pay_count"), F.lit(0)).cast(T.LongType()).alias("exact_total_payments"),
        _scaled_sum("_item_sum", "_pay_rows", "_review_rows").alias("fanout_total_item_value"),
        _scaled_sum("_freight_sum", "_pay_rows", "_review_rows").alias("fanout_total_freight_value"),
        _scaled_count("_item_count", "_pay_rows", "_review_rows").alias("fanout_total_items"),
        _scaled_sum("_pay_sum", "_item_rows", "_review_rows").alias("fanout_total_payment_value"),
        _scaled_count("_pay_count", "_item_rows", "_review_rows").alias("fanout_total_payments"),
    )


def int_orders_consolidated(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    fanout: bool,
) -> DataFrame:
    """One row per order: its nine columns and eight child measures.

    ``fanout=True`` reproduces totals inflated by joining every child to the
    order before grouping; ``fanout=False`` counts each child row once (see
    ``child_measures``). Distinct products, the payment type (the greatest
    in byte order) and the mean review score are the same in both.
    """
    version = "fanout" if fanout else "exact"
    both = child_measures(orders.select(*ORDER_COLUMNS), items, payments, reviews)
    return both.select(
        *ORDER_COLUMNS,
        F.col(f"{version}_total_item_value").alias("total_item_value"),
        F.col(f"{version}_total_freight_value").alias("total_freight_value"),
        F.col(f"{version}_total_items").alias("total_items"),
        F.coalesce(F.col("_distinct_products"), F.lit(0)).cast(T.LongType()).alias("distinct_products"),
        F.col(f"{version}_total_payment_value").alias("total_payment_value"),
        F.col(f"{version}_total_payments").alias("total_payments"),
        F.col("_pay_type").alias("primary_payment_type"),
        F.col("_review_avg").cast(T.DoubleType()).alias("average_review_score"),
    )
