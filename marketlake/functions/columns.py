"""Column expressions shared by the models.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Exact money and measure type of the staging models: 19 integer digits and
#: 9 decimal places. Sums widen to decimal(38, 9) and a sum of two values to
#: decimal(29, 9).
MONEY = T.DecimalType(28, 9)
TOTAL = T.DecimalType(38, 9)

ON_TIME, LATE, NOT_DELIVERED = "On-time", "Late", "Not Delivered"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: str | Column) -> Column:
    """Cast to the exact decimal type, rounding to 9 decimal places."""
    return col_of(c).cast(MONEY)


def to_int(c: str | Column) -> Column:
    """Cast to a 64-bit integer; a fraction rounds half away from zero."""
    return F.round(col_of(c), 0).cast(T.LongType())


def to_date(c: str | Column) -> Column:
    """The calendar date of a timestamp in the session time zone (UTC)."""
    return F.to_date(col_of(c))


def delivery_days(delivered: str | Column, purchased: str | Column) -> Column:
    """Calendar days from purchase to delivery; NULL if either is NULL."""
    return F.datediff(to_date(delivered), to_date(purchased)).cast(T.LongType())


def delivery_status(delivered: str | Column, estimated: str | Column) -> Column:
    """'On-time' when delivered on or before the estimate, 'Late' after it,
    'Not Delivered' otherwise (no delivery, or no estimate to compare with)."""
    d, e = to_date(delivered), to_date(estimated)
    return (
        F.when(d.isNotNull() & (d <= e), F.lit(ON_TIME))
        .when(d.isNotNull() & (d > e), F.lit(LATE))
        .otherwise(F.lit(NOT_DELIVERED))
    )


def month_start(c: str | Column) -> Column:
    """First day of the UTC calendar month of a date or timestamp."""
    return F.trunc(to_date(c), "month")


def category_label(english: str | Column, original: str | Column) -> Column:
    """A product category for reporting: English name, else the original, else 'unknown'."""
    return F.coalesce(col_of(english), col_of(original), F.lit("unknown"))


def or_unknown(c: str | Column) -> Column:
    return F.coalesce(col_of(c), F.lit("unknown"))


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; NULL when the denominator is 0."""
    return F.when(denominator != 0, F.lit(100.0) * numerator / denominator)


def row_digest(columns: Sequence[str]) -> Column:
    """16 bytes that stand for a row's values; as text, timestamps keep their microseconds."""
    return F.unhex(F.md5(F.to_json(F.struct(*[F.col(c).cast("string") for c in columns]))))
