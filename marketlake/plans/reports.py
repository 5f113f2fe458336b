"""Business reports over the star schema.

Each report is a function of the facts and dimensions it reads. Order totals
come from the exact order fact (each child row counted once). Rankings take
the top ``n`` with ties broken by the key ascending; Spark plans an ordered
limit as a per-partition top-k followed by a merge, so no full sort runs.
Shares are computed against a total taken over the already grouped rows,
which are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import LATE, ON_TIME, TOTAL, category_label, month_start, or_unknown


def top_n(df: DataFrame, measure: str, key: str, n: int, columns: list[str]) -> DataFrame:
    """The ``n`` rows with the largest ``measure``, ties by ``key`` ascending, ranked 1..n."""
    order = [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()]
    best = df.orderBy(*order).limit(n)
    # The window runs over at most n rows.
    rank = F.row_number().over(Window.orderBy(*order)).cast(T.LongType())
    return best.select(rank.alias("rank"), *columns)


def _share_pct(count_col: str) -> Column:
    """100 * this row's count / the total over all (already grouped, few) rows."""
    total = F.sum(count_col).over(Window.partitionBy())
    return F.lit(100.0) * F.col(count_col) / total


def _person_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("customer_unique_id").isNotNull())


def _order_regions(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's state, 'unknown' when absent or NULL."""
    states = customers.select("customer_id", F.col("customer_state").alias("_state"))
    return orders.join(states, "customer_id", "left").withColumn("_region", or_unknown("_state"))


def _line_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each fact line with its reporting category."""
    cats = products.select(
        "product_id",
        category_label("product_category_name_english", "product_category_name").alias("_cat"),
    )
    return items.join(cats, "product_id", "left").withColumn("category", or_unknown("_cat"))


def report_top_customers(orders: DataFrame, n: int = 10) -> DataFrame:
    per_person = _person_orders(orders).groupBy("customer_unique_id").agg(
        F.sum("total_payment_value").cast(TOTAL).alias("total_order_value"),
        F.count(F.lit(1)).alias("orders"),
    )
    return top_n(per_person, "total_order_value", "customer_unique_id", n,
                 ["customer_unique_id", "total_order_value", "orders"])


def report_orders_per_customer(orders: DataFrame) -> DataFrame:
    return _person_orders(orders).agg(
        F.count_distinct("customer_unique_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
    ).select(
        "customers",
        "orders",
        F.when(F.col("customers") > 0, F.col("orders") / F.col("customers")).cast(T.DoubleType())
        .alias("avg_orders_per_customer"),
    )


def report_segment_lifetime_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per_person = (
        _order_regions(_person_orders(orders), customers)
        .groupBy("_region", "customer_unique_id")
        .agg(F.sum("total_payment_value").alias("_spend"))
    )
    return per_person.groupBy(F.col("_region").alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_spend").cast(TOTAL).alias("total_value"),
    ).select(
        "segment",
        "customers",
        "total_value",
        (F.col("total_value").cast(T.DoubleType()) / F.col("customers")).alias("avg_lifetime_value"),
    )


def report_top_products(items: DataFrame, n: int = 10) -> DataFrame:
    per_product = items.groupBy("product_id").agg(F.sum("quantity_sold").cast(T.LongType()).alias("units_sold"))
    return top_n(per_product, "units_sold", "product_id", n, ["product_id", "units_sold"])


def report_category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    return _line_categories(items, products).groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("item_total_revenue").cast(TOTAL).alias("revenue"),
    )


def report_category_delivery_time(items: DataFrame, products: DataFrame) -> DataFrame:
    delivered = items.where(F.col("delivery_days").isNotNull())
    return _line_categories(delivered, products).groupBy("category").agg(
        F.count(F.lit(1)).alias("delivered_lines"),
        F.avg("delivery_days").cast(T.DoubleType()).alias("avg_delivery_days"),
    )


def report_monthly_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy(month_start("order_purchase_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def report_on_time_share(orders: DataFrame) -> DataFrame:
    counted = (
        orders.where(F.col("delivery_status").isin(ON_TIME, LATE))
        .groupBy("delivery_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return counted.select("delivery_status", "orders", _share_pct("orders").alias("share_pct"))


def report_orders_by_region(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return _order_regions(orders, customers).groupBy(F.col("_region").alias("region")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def report_payment_distribution(payments: DataFrame) -> DataFrame:
    counted = payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("payments"))
    return counted.select("payment_type", "payments", _share_pct("payments").alias("share_pct"))


def report_payment_revenue(payments: DataFrame) -> DataFrame:
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast(TOTAL).alias("revenue"),
    )


def report_monthly_revenue(orders: DataFrame) -> DataFrame:
    return orders.groupBy(month_start("order_purchase_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_payment_value").cast(TOTAL).alias("revenue"),
    )


def report_top_sellers(items: DataFrame, n: int = 10) -> DataFrame:
    per_seller = items.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )
    return top_n(per_seller, "orders", "seller_id", n, ["seller_id", "orders", "lines"])


def _order_scores(lines: DataFrame, by: str) -> DataFrame:
    """One row per (group, order) with the order's review score.

    Distinct (group, order) pairs are formed by a grouped aggregate that is
    partially combined before the shuffle, so a seller or category that holds
    a large share of all lines does not ship its lines to one task.
    """
    return lines.groupBy(by, "order_id").agg(F.max("average_review_score").alias("_score"))


def report_seller_rating(items: DataFrame) -> DataFrame:
    return _order_scores(items, "seller_id").groupBy("seller_id").agg(
        F.count("_score").alias("rated_orders"),
        F.avg("_score").cast(T.DoubleType()).alias("avg_rating"),
    )


def report_category_review_score(items: DataFrame, products: DataFrame) -> DataFrame:
    return _order_scores(_line_categories(items, products), "category").groupBy("category").agg(
        F.count("_score").alias("rated_orders"),
        F.avg("_score").cast(T.DoubleType()).alias("avg_review_score"),
    )


# Report rows in presentation order: rankings by rank, trends by month, the
# rest largest first. Applied by the jobs, not inside the composable reports.
# Each entry is a list of (column, descending).
PRESENTATION_ORDER: dict[str, list[tuple[str, bool]]] = {
    "report_top_customers": [("rank", False)],
    "report_top_products": [("rank", False)],
    "report_top_sellers": [("rank", False)],
    "report_category_revenue": [("revenue", True), ("category", False)],
    "report_category_delivery_time": [("category", False)],
    "report_monthly_orders": [("month", False)],
    "report_monthly_revenue": [("month", False)],
    "report_on_time_share": [("delivery_status", False)],
    "report_orders_by_region": [("orders", True), ("region", False)],
    "report_payment_distribution": [("payments", True), ("payment_type", False)],
    "report_payment_revenue": [("revenue", True), ("payment_type", False)],
    "report_segment_lifetime_value": [("segment", False)],
    "report_category_review_score": [("category", False)],
}


def presentation_order(name: str) -> list[Column]:
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last()
            for c, desc in PRESENTATION_ORDER.get(name, [])]
