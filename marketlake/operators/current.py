"""Newest row per key of a change log.

A change log holds every exported version of a row. Its *current rows* are,
per key, the version with the latest stamp; a tie on the stamp goes to the
row greatest by the remaining columns in table order, NULL lowest, text by
UTF-8 bytes. Rows without a stamp never count.

The reduction is a grouped ``max`` over a struct whose first field is the
stamp and whose other fields are the remaining columns in table order. Struct
ordering compares field by field with NULL lowest and strings by bytes, which
is exactly the tie rule. Being an aggregate rather than a window, it is
combined map-side before the shuffle: a key that holds a third of all rows
reaches the reducer as one row per input partition, not as a third of the
data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import STAMP

_BEST = "__best"
_WORST = "__worst"
_ROWS = "__rows"


def _ordering_struct(df: DataFrame, keys: Sequence[str], ts: str | None) -> Column:
    rest = [c for c in df.columns if c not in keys and c != ts]
    fields = ([F.col(ts)] if ts else []) + [F.col(c) for c in rest]
    return F.struct(*fields)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ts: str | None = STAMP,
    drop_unstamped: bool = True,
) -> DataFrame:
    """Reduce ``df`` to its newest row per key, columns and order unchanged.

    ``ts=None`` orders by the remaining columns only (the greatest row wins),
    which is used where rows carry no stamp.
    """
    keys = list(keys)
    columns = df.columns
    if ts and drop_unstamped:
        df = df.where(F.col(ts).isNotNull())
    best = (
        df.groupBy(*keys)
        .agg(F.max(_ordering_struct(df, keys, ts)).alias(_BEST))
    )
    return best.select(*[F.col(k) for k in keys], f"{_BEST}.*").select(*columns)


def latest_with_repeats(
    df: DataFrame,
    keys: Sequence[str],
    ts: str | None = STAMP,
    group: Sequence[str] = (),
) -> DataFrame:
    """Newest row per key plus how many rows and distinct rows the key had.

    Returns the input's columns plus ``rows`` (rows with the key) and
    ``repeated`` (the key has two or more *different* rows; exact copies do
    not count). Both come from the same aggregate as the newest row, by
    comparing the greatest and the least ordering struct, so reporting
    repeats costs no extra shuffle. ``group`` adds grouping columns, such as
    the run day of a batch.
    """
    keys = list(keys)
    group = list(group)
    columns = [c for c in df.columns if c not in group]
    if ts:
        df = df.where(F.col(ts).isNotNull())
    order = _ordering_struct(df.drop(*group), keys, ts)
    agg = df.groupBy(*group, *keys).agg(
        F.max(order).alias(_BEST),
        F.min(order).alias(_WORST),
        F.count(F.lit(1)).alias(_ROWS),
    )
    return agg.select(
        *[F.col(g) for g in group],
        *[F.col(k) for k in keys],
        f"{_BEST}.*",
        F.col(_ROWS).alias("rows"),
        (~F.col(_BEST).eqNullSafe(F.col(_WORST))).alias("repeated"),
    ).select(*group, *columns, "rows", "repeated")


def current_rows(df: DataFrame, keys: Sequence[str], ts: str = STAMP, placed_by: str | None = None) -> DataFrame:
    """The landing table of a change log: its current row per key.

    With ``placed_by``, one of several keys, the log is shuffled by that key
    alone, so that a join on it finds the current rows in place."""
    return latest_per_key(df.repartition(placed_by) if placed_by else df, keys, ts)
