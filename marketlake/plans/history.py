"""States over time, derived from the successive versions in the change logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import to_date
from marketlake.operators.current import latest_per_key
from marketlake.schemas import STAMP

#: Order states that need no further work.
CLOSED = ("delivered", "canceled", "unavailable")


def dim_customers_history(customers: DataFrame) -> DataFrame:
    """Every version of a customer's record with its period of validity.

    A version starts with the first row that differs from the one before it
    and ends, exclusively, where the next one starts; the last has no end. Of
    different rows with one stamp the greatest counts; rows without a stamp do not.
    """
    stamped = customers.where(F.col(STAMP).isNotNull())
    rows = latest_per_key(stamped, ["customer_id", STAMP], ts=None)
    in_time = Window.partitionBy("customer_id").orderBy(STAMP)
    record = F.struct(*[c for c in customers.columns if c not in ("customer_id", STAMP)])
    starts = rows.withColumn("_same", record.eqNullSafe(F.lag(record).over(in_time))).where("NOT _same")
    until = F.lead(STAMP).over(in_time)
    return starts.select(
        *[c for c in customers.columns if c != STAMP],
        F.col(STAMP).alias("valid_from"),
        until.alias("valid_to"),
        until.isNull().alias("is_current"),
    )


def order_backlog_daily(orders: DataFrame) -> DataFrame:
    """Open orders, overdue ones and their mean age at the end of each day, per status.

    An order enters a status's backlog on the day of a version and leaves it
    on the day of the next. Only these events are summed up, so an order costs
    the same however long it stays open; days without events repeat the last sums.
    """
    stamped = orders.where(F.col(STAMP).isNotNull())
    day = to_date(STAMP)
    # The version that stands at the end of each day with a change.
    versions = latest_per_key(stamped.withColumn("_day", day), ["order_id", "_day"])
    until = F.lead("_day").over(Window.partitionBy("order_id").orderBy("_day"))
    purchased = F.unix_date(to_date("order_purchase_timestamp"))
    spells = versions.select("order_status", F.col("_day").alias("start"), until.alias("end"), purchased.alias("purchased"),
                             F.greatest("_day", F.date_add(to_date("order_estimated_delivery_date"), 1)).alias("late_from"),
                             F.col("order_estimated_delivery_date").isNotNull().alias("promised")).where(~F.col("order_status").isin(*CLOSED))

    def event(day: str, open_: int, overdue: int) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(open_).alias("open"), F.lit(overdue).alias("overdue"),
                        (F.col("purchased") * open_).alias("purchased"))

    late = F.col("promised") & (F.col("end").isNull() | (F.col("late_from") < F.col("end")))
    events = F.array(
        event("start", 1, 0), F.when(F.col("end").isNotNull(), event("end", -1, 0)),
        F.when(late, event("late_from", 0, 1)), F.when(late & F.col("end").isNotNull(), event("end", 0, -1)),
    )
    changes = spells.select("order_status", F.explode(events).alias("e")).where("e IS NOT NULL").groupBy("order_status", "e.day").agg(
        *[F.sum(f"e.{c}").alias(c) for c in ("open", "overdue", "purchased")]
    )
    last_day: dt.date | None = stamped.agg(F.max(day)).first()[0]
    so_far = Window.partitionBy("order_status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    next_day = F.lead("day").over(Window.partitionBy("order_status").orderBy("day"))
    last = F.lit(last_day).cast(T.DateType())
    sums = changes.select(
        "order_status", "day", F.least(F.coalesce(F.date_sub(next_day, 1), last), last).alias("through"),
        *[F.sum(c).over(so_far).alias(c) for c in ("open", "overdue", "purchased")],
    ).where("open > 0 AND day <= through")
    days = sums.withColumn("day", F.explode(F.sequence("day", "through")))
    return days.select(
        "day", "order_status", F.col("open").cast(T.LongType()).alias("open_orders"), F.col("overdue").cast(T.LongType()).alias("overdue_orders"),
        (F.unix_date("day") - F.col("purchased") / F.col("open")).cast(T.DoubleType()).alias("avg_age_days"),
    )
