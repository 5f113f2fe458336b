"""Who buys what with what, and how valuable the buyers are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import TOTAL
from marketlake.operators.ranking import rows_below
from marketlake.session import materialize

#: Products of an order that are paired in one group; a larger order is split.
BASKET_PART = 200


def customer_rfm_segments(orders: DataFrame) -> DataFrame:
    """Persons rated from 1 to 5 by recency, frequency and value of their orders.

    A score is the fifth of all persons that a person's value falls in,
    counting those with a lower value; equal values score alike.
    """
    persons = orders.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.max("order_purchase_date").alias("last_purchase"),
        F.count("*").alias("orders"),
        F.sum("total_payment_value").cast(TOTAL).alias("total_spend"),
    )
    persons = materialize(persons, "rfm")
    total = persons.count()
    scored = persons
    for value, score in (("last_purchase", "recency_score"), ("orders", "frequency_score"), ("total_spend", "monetary_score")):
        fifth = F.expr(f"1 + (5 * below) DIV {max(total, 1)}").alias(score)
        ranks = rows_below(persons, value).select(F.col(value).alias("_value"), fifth)
        scored = scored.join(ranks, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")
    segment = F.concat(*[F.col(c).cast(T.StringType()) for c in ("recency_score", "frequency_score", "monetary_score")])
    return scored.withColumn("segment", segment)


def products_bought_together(items: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """Every pair of products that some order holds, with its lift over chance.

    An order's products are dealt to parts of about ``part``. Each pair of
    parts is a group of its own, so the pairs of one huge order are formed by
    many tasks.
    """
    baskets = items.select("order_id", "product_id").where("order_id IS NOT NULL AND product_id IS NOT NULL").distinct()
    baskets = materialize(baskets, "baskets")
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / part).cast("int").alias("parts")).where("parts > 1")
    dealt = baskets.join(sizes, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own, each = F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))

    def side(name: str, first: Column, second: Column) -> DataFrame:
        return dealt.select("order_id", F.col("product_id").alias(name), first.alias("_a"), second.alias("_b"))

    together = side("product_a", own, each).join(side("product_b", each, own), ["order_id", "_a", "_b"]).where("product_a < product_b")
    pairs = together.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    single = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    orders = items.agg(F.count_distinct("order_id")).first()[0]
    for product, count in (("product_a", "orders_a"), ("product_b", "orders_b")):
        pairs = pairs.join(single.select(F.col("product_id").alias(product), F.col("n").alias(count)), product)
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
