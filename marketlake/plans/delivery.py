"""Why orders arrive late, and how soon a new order can safely be promised."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import LATE, delivery_days, or_unknown, to_date
from marketlake.session import materialize

#: Share of promises to keep, and the deliveries that a route needs for a promise of its own.
KEPT, ROUTE_DELIVERIES = 0.9, 500
#: After this many days nearly every order has arrived. Younger orders are not
#: learnt from: only the fast ones among them would be known.
SETTLED_DAYS = 60
#: The promise while no delivery at all is known.
FIRST_PROMISE = 30


def late_delivery_causes(items: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each seller's late orders by whether the carrier got them in time.

    ``items`` is the item fact; the limit of a seller's part of an order is the
    earliest shipping limit of its lines. An order that was handed over on the
    limit's day was in time, so the transport took too long. Lines are reduced to
    one row per seller and order before a seller's orders are counted.
    """
    late = items.where(F.col("delivery_status") == LATE).select("order_id", "order_item_id", "seller_id")
    limits = order_items.select("order_id", "order_item_id", to_date("shipping_limit_date").alias("_limit"))
    parts = late.join(limits, ["order_id", "order_item_id"], "left").groupBy("seller_id", "order_id").agg(F.min("_limit").alias("_limit"))
    handed = orders.select("order_id", to_date("order_delivered_carrier_date").alias("_handover"))
    delay = F.datediff("_handover", "_limit")
    return parts.join(handed, "order_id", "left").groupBy("seller_id").agg(
        F.count("*").alias("late_orders"),
        F.count_if(delay > 0).alias("late_handover"),
        F.count_if(delay <= 0).alias("timely_handover"),
        F.count_if(delay.isNull()).alias("unknown_handover"),
        F.avg(F.when(delay > 0, delay)).alias("avg_handover_delay"),
    )


def _kept_within(deliveries: DataFrame, by: Sequence[str], name: str, least: int = 1) -> DataFrame:
    """Whole days within which the share ``KEPT`` of each group's deliveries arrived.

    The percentile is exact; its state is one count for each number of days."""
    days = F.expr(f"percentile_disc({KEPT}) WITHIN GROUP (ORDER BY delivery_days)").cast("long")
    return deliveries.groupBy(*by).agg(F.greatest(days, F.lit(0)).alias(name), F.count("*").alias("_n")).where(F.col("_n") >= least).drop("_n")


def delivery_promise(orders: DataFrame, order_items: DataFrame, customers: DataFrame, sellers: DataFrame, since: dt.date) -> DataFrame:
    """``promised_days`` for every order purchased from ``since`` on.

    A promise is the time within which nine of ten earlier orders arrived on the
    same route, from the seller's state to the customer's; rare routes take the
    time of all orders. An order from several states waits for the slowest.
    Only deliveries made before ``since`` count.
    """
    state = lambda c: or_unknown(F.upper(F.trim(c)))
    buyers = customers.select("customer_id", state("customer_state").alias("_to"))
    shops = sellers.select("seller_id", state("seller_state").alias("_from"))
    origins = order_items.select("order_id", "seller_id").distinct().join(shops, "seller_id", "left").select("order_id", or_unknown("_from").alias("_from")).distinct()
    routes = orders.select(
        "order_id", "customer_id", to_date("order_purchase_timestamp").alias("purchase_date"),
        F.col("order_delivered_customer_date").alias("_delivered"),
        delivery_days("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
    ).join(buyers, "customer_id", "left").join(origins, "order_id", "left")
    routes = materialize(routes.withColumns({"_to": or_unknown("_to"), "_from": or_unknown("_from")}), "promise")
    settled = F.col("purchase_date") < F.lit(since - dt.timedelta(days=SETTLED_DAYS))
    known = routes.where(settled & (F.col("_delivered") < F.lit(since)))
    usual = _kept_within(known.dropDuplicates(["order_id"]), [], "_usual").first()
    own = _kept_within(known, ["_from", "_to"], "_own", ROUTE_DELIVERIES)
    promise = F.coalesce("_own", F.lit(usual["_usual"] if usual else FIRST_PROMISE).cast("long"))
    served = routes.where(F.col("purchase_date") >= F.lit(since)).join(own, ["_from", "_to"], "left")
    return served.groupBy("order_id", "purchase_date", "delivery_days").agg(F.max(promise).alias("promised_days"))
