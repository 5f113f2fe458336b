"""Expected sales per product category, so that sellers can stock up in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.plans.reports import _line_categories
from marketlake.session import materialize

#: Weeks that tell a category's share, weeks that tell how much is sold now, and weeks to look ahead.
SHARE_WEEKS, LEVEL_WEEKS, AHEAD = 12, 4, 4


def category_sales_forecast(items: DataFrame, products: DataFrame, since: dt.date) -> DataFrame:
    """Lines sold and expected for each category in the weeks from ``since``, a Monday.

    All categories together are expected to sell as much as in the last four
    weeks, and each its share of the last twelve: shares move slowly, and four
    weeks of one category are mostly chance. Every category that was ever sold
    before has a row for each week.
    """
    week = F.floor(F.datediff("order_purchase_date", F.lit(since)) / 7).cast("int")  # negative before ``since``
    sold = _line_categories(items, products).groupBy("category", week.alias("_week")).agg(F.count("*").alias("units"))
    sold = materialize(sold.where(F.col("_week") < AHEAD), "weekly-sales")
    units_of = lambda weeks: F.coalesce(F.sum(F.when(F.col("_week") >= -weeks, F.col("units"))), F.lit(0))
    earlier = sold.where("_week < 0")
    total = earlier.agg(units_of(SHARE_WEEKS).alias("share"), units_of(LEVEL_WEEKS).alias("level")).first()
    weekly = total["level"] / LEVEL_WEEKS / max(total["share"], 1)

    ahead = F.explode(F.sequence(F.lit(0), F.lit(AHEAD - 1))).alias("_week")
    rows = earlier.groupBy("category").agg((units_of(SHARE_WEEKS) * F.lit(weekly)).alias("forecast")).select("category", "forecast", ahead)
    return rows.join(sold, ["category", "_week"], "left").select(
        "category",
        F.date_add(F.lit(since), F.col("_week") * 7).alias("week"),
        F.coalesce("units", F.lit(0)).alias("units"),
        "forecast",
    )
