"""Marts: the four dimensions and the two facts of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import delivery_days, delivery_status, to_date

FACT_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_unique_id",
    "order_status",
    "delivery_days",
    "delivery_status",
    "order_purchase_date",
    "order_purchase_timestamp",
    "total_item_value",
    "total_freight_value",
    "total_payment_value",
    "total_items",
    "distinct_products",
    "average_review_score",
    "updated_at_timestamp",
]

FACT_ITEM_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_id",
    "customer_unique_id",
    "seller_id",
    "product_id",
    "order_status",
    "order_purchase_date",
    "delivery_days",
    "delivery_status",
    "item_price",
    "item_freight_value",
    "item_total_revenue",
    "quantity_sold",
    "average_review_score",
    "updated_at_timestamp",
]


def dim_customers(customer_geo: DataFrame) -> DataFrame:
    return customer_geo.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "latitude",
        "longitude",
        "updated_at_timestamp",
    )


def dim_products(product_translation: DataFrame) -> DataFrame:
    return product_translation.select(*product_translation.columns)


def dim_sellers(sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Sellers with the location of their zip prefix, compared as integers."""
    g = geo.select(
        F.col("geolocation_zip_code_prefix").cast(T.LongType()).alias("seller_zip_code_prefix"),
        "latitude",
        "longitude",
    )
    s = sellers.withColumn("seller_zip_code_prefix", F.col("seller_zip_code_prefix").cast(T.LongType()))
    return s.join(g, "seller_zip_code_prefix", "left").select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "latitude", "longitude"
    )


def dim_leads(qualified: DataFrame, closed: DataFrame) -> DataFrame:
    """Every qualified lead with its closed deal, if any."""
    c = closed.select("mql_id", "seller_id", "won_date", "business_segment", "declared_monthly_revenue")
    return qualified.join(c, "mql_id", "left").select(
        "mql_id",
        "first_contact_date",
        "landing_page_id",
        "origin",
        "seller_id",
        "won_date",
        "business_segment",
        "declared_monthly_revenue",
        "updated_at_timestamp",
    )


def _customer_ids(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_unique_id")


def fact_orders(consolidated: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per paid order with delivery measures and the person's id."""
    paid = consolidated.where(F.col("total_payment_value").isNotNull())
    return paid.join(_customer_ids(customers), "customer_id", "left").select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_status",
        delivery_days("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
        delivery_status("order_delivered_customer_date", "order_estimated_delivery_date").alias(
            "delivery_status"
        ),
        to_date("order_purchase_timestamp").alias("order_purchase_date"),
        "order_purchase_timestamp",
        "total_item_value",
        "total_freight_value",
        "total_payment_value",
        "total_items",
        "distinct_products",
        "average_review_score",
        "updated_at_timestamp",
    )


def fact_order_items_sellers(consolidated: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per priced line of a known order.

    Only the order columns and the review average are read from the
    consolidated orders, so Catalyst prunes the item and payment aggregates
    out of the plan.
    """
    orders = consolidated.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "average_review_score",
        "updated_at_timestamp",
    ).join(_customer_ids(customers), "customer_id", "left")
    lines = items.where(F.col("price").isNotNull()).select(
        "order_id", "order_item_id", "seller_id", "product_id", "price", "freight_value"
    )
    return orders.join(lines, "order_id", "inner").select(
        "order_id",
        "order_item_id",
        "customer_id",
        "customer_unique_id",
        "seller_id",
        "product_id",
        "order_status",
        to_date("order_purchase_timestamp").alias("order_purchase_date"),
        delivery_days("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
        delivery_status("order_delivered_customer_date", "order_estimated_delivery_date").alias(
            "delivery_status"
        ),
        F.col("price").alias("item_price"),
        F.col("freight_value").alias("item_freight_value"),
        (F.col("price") + F.col("freight_value")).alias("item_total_revenue"),
        F.lit(1).cast(T.LongType()).alias("quantity_sold"),
        "average_review_score",
        "updated_at_timestamp",
    )
