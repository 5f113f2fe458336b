"""Staging models: select, rename and cast one landing table into a typed shape.

Each function maps a landing table to its staging view and keeps every row.
Timestamps stay UTC timestamps, dates are UTC calendar dates, money and
measures become ``decimal(28, 9)`` and integer codes become ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import to_date, to_int, to_money
from marketlake.schemas import STAMP


def stg_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        F.col("order_purchase_timestamp").cast("timestamp").alias("order_purchase_timestamp"),
        F.col("order_approved_at").cast("timestamp").alias("order_approved_at"),
        to_date("order_delivered_carrier_date").alias("order_delivered_carrier_date"),
        to_date("order_delivered_customer_date").alias("order_delivered_customer_date"),
        to_date("order_estimated_delivery_date").alias("order_estimated_delivery_date"),
        F.col(STAMP).cast("timestamp").alias(STAMP),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    return items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.col("shipping_limit_date").cast("timestamp").alias("shipping_limit_date"),
        to_money("price").alias("price"),
        to_money("freight_value").alias("freight_value"),
        F.col(STAMP).cast("timestamp").alias(STAMP),
    )


def stg_order_payments(payments: DataFrame) -> DataFrame:
    return payments.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        to_int("payment_installments").alias("payment_installments"),
        to_money("payment_value").alias("payment_value"),
    )


def stg_order_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "review_id",
        "order_id",
        to_int("review_score").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        F.col("review_creation_date").cast("timestamp").alias("review_creation_date"),
        F.col("review_answer_timestamp").cast("timestamp").alias("review_answer_timestamp"),
        F.col(STAMP).cast("timestamp").alias(STAMP),
    )


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        F.col(STAMP).cast("timestamp").alias(STAMP),
    )


def stg_geolocation(geolocation: DataFrame) -> DataFrame:
    return geolocation.select(
        "geolocation_zip_code_prefix",
        F.col("geolocation_lat").alias("latitude"),
        F.col("geolocation_lng").alias("longitude"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
        F.col(STAMP).cast("timestamp").alias(STAMP),
    )


def stg_products(products: DataFrame) -> DataFrame:
    # The source spells two columns "lenght"; the staged names fix it.
    return products.select(
        "product_id",
        "product_category_name",
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty",
        to_money("product_weight_g").alias("product_weight_g"),
        to_money("product_length_cm").alias("product_length_cm"),
        to_money("product_height_cm").alias("product_height_cm"),
        to_money("product_width_cm").alias("product_width_cm"),
        F.col(STAMP).cast("timestamp").alias(STAMP),
    )


def stg_category_translation(translation: DataFrame) -> DataFrame:
    return translation.select(
        "product_category_name",
        "product_category_name_english",
        F.col(STAMP).cast("timestamp").alias(STAMP),
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def stg_leads_qualified(qualified: DataFrame) -> DataFrame:
    # The stamp is emitted once: a view cannot carry the same column twice.
    return qualified.select(
        "mql_id",
        to_date("first_contact_date").alias("first_contact_date"),
        "landing_page_id",
        "origin",
        F.col(STAMP).cast("timestamp").alias(STAMP),
    )


def stg_leads_closed(closed: DataFrame) -> DataFrame:
    return closed.select(
        "mql_id",
        "seller_id",
        to_date("won_date").alias("won_date"),
        "business_segment",
        "lead_type",
        "declared_monthly_revenue",
        F.col(STAMP).cast("timestamp").alias(STAMP),
    )
