"""The chance of a bad review, learnt from orders that were reviewed earlier."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import LATE, NOT_DELIVERED
from marketlake.session import materialize

#: Highest average score of a bad review, and days beyond which a delay tells nothing more.
BAD, MOST_DAYS = 2, 60


def _signs() -> dict[str, Column]:
    """What is known of an order without its review, as numbers; unknown ones are 0."""
    known = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    days = lambda c: F.greatest(F.lit(0.0), F.least(known(c), F.lit(float(MOST_DAYS))))
    return {
        "late": (F.col("delivery_status") == LATE).cast("double"),
        "undelivered": (F.col("delivery_status") == NOT_DELIVERED).cast("double"),
        "canceled": F.col("order_status").isin("canceled", "unavailable").cast("double"),
        "days": days("delivery_days") / MOST_DAYS,
        "days_late": F.log1p(days("_days_late")),
        "items": F.log1p(known("total_items")),
        "products": F.log1p(known("distinct_products")),
        "value": F.log1p(F.greatest(F.lit(0.0), known("total_payment_value"))),
        "freight": F.log1p(F.greatest(F.lit(0.0), known("total_freight_value"))),
    }


def low_review_risk(facts: DataFrame, orders: DataFrame, since: dt.date) -> DataFrame:
    """``risk`` of a bad review (a score of 2 or less) for each order purchased from ``since`` on.

    A logistic regression learns from the reviewed orders before that day, so
    no later review counts. Its mean estimate equals the share of bad reviews
    that it learnt from; without both kinds of reviews every risk is that share,
    or 0 without any.
    """
    late_by = F.datediff("order_delivered_customer_date", "order_estimated_delivery_date").alias("_days_late")
    rows = facts.join(orders.select("order_id", late_by), "order_id", "left")
    bad = (F.col("average_review_score") <= BAD).alias("bad_review")
    signs = _signs()
    rows = materialize(rows.select("order_id", "order_purchase_date", bad, *[c.alias(name) for name, c in signs.items()]), "risk")
    vectors = VectorAssembler(inputCols=list(signs), outputCol="signs").transform(rows)
    earlier, later = (vectors.where(c) for c in (F.col("order_purchase_date") < since, F.col("order_purchase_date") >= since))
    learnt = earlier.where("bad_review IS NOT NULL").withColumn("label", F.col("bad_review").cast("double"))
    share = learnt.agg(F.avg("label"), F.count_distinct("label")).first()
    if share[1] < 2:
        risk, scored = F.lit(share[0] or 0.0), later
    else:
        model = LogisticRegression(featuresCol="signs", regParam=1e-4, maxIter=100).fit(learnt)
        risk, scored = vector_to_array("probability")[1], model.transform(later)
    return scored.select("order_id", "order_purchase_date", "bad_review", risk.alias("risk"))
