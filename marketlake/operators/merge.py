"""Upserts of a batch into a keyed table, and the daily extract window.

Spark has no ``MERGE INTO`` for plain parquet tables, so a merge is a plan:
the target rows whose key is not in the batch, plus the batch rows. Keys
match with ``=``, so a NULL key part never matches and such rows are
inserted again on every merge.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.current import latest_per_key
from marketlake.schemas import STAMP


def _day(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def window_bounds(ds: dt.date | str) -> tuple[Column, Column]:
    """The run date's extract window as timestamp literals: [ds - 1 day, ds), UTC."""
    ds = _day(ds)
    # Dates, cast in the session's zone (UTC): a naive datetime would be read in the zone of the machine.
    return tuple(F.lit(day).cast(T.TimestampType()) for day in (ds - dt.timedelta(days=1), ds))


def extract_daily_window(df: DataFrame, ds: dt.date | str, ts: str = STAMP) -> DataFrame:
    """Rows stamped in the day before the run date: ``ds - 1 day <= ts < ds``.

    The bare column is compared with timestamp literals, so the range reaches
    the parquet or JDBC scan as pushed filters. A NULL stamp never matches.
    """
    lo, hi = window_bounds(ds)
    return df.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def extract_range(df: DataFrame, first_ds: dt.date | str | None, last_ds: dt.date | str, ts: str = STAMP) -> DataFrame:
    """Rows of every daily window from ``first_ds`` to ``last_ds`` inclusive.

    ``first_ds=None`` starts at the beginning of the log.
    """
    _, hi = window_bounds(last_ds)
    cond = F.col(ts) < hi
    if first_ds is not None:
        lo, _ = window_bounds(first_ds)
        cond = cond & (F.col(ts) >= lo)
    return df.where(cond)


def run_date_of(ts: str = STAMP) -> Column:
    """The run date whose window holds a stamp: the stamp's UTC date plus one day."""
    return F.date_add(F.to_date(F.col(ts)), 1)


def _has_null_key(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``target`` by ``keys``.

    A matched key takes every batch value, NULLs included, whatever the
    stamps; unmatched batch rows are inserted; nothing is deleted. The batch
    must hold at most one row per non-NULL key. Columns follow the target.
    """
    keys = list(keys)
    batch = batch.select(*target.columns)
    kept = target.join(batch.select(*keys).where(~_has_null_key(keys)), keys, "left_anti")
    return kept.select(*target.columns).unionByName(batch)


def merge_only_if_newer(target: DataFrame, batch: DataFrame, keys: Sequence[str], ts: str = STAMP) -> DataFrame:
    """Upsert where a batch row replaces a target row only if it is newer.

    Per key the row with the later stamp wins, a tie going to the row
    greatest by the remaining columns (NULL lowest, text by bytes). The result
    does not depend on which side is the batch, and merging a batch twice
    changes nothing. Rows with a NULL key part pass through untouched.
    """
    keys = list(keys)
    both = target.select(*target.columns).unionByName(batch.select(*target.columns))
    null_keyed = both.where(_has_null_key(keys))
    keyed = both.where(~_has_null_key(keys))
    return latest_per_key(keyed, keys, ts, drop_unstamped=False).unionByName(null_keyed)


def conform_to_source_schema(batch: DataFrame, source_schema: T.StructType) -> DataFrame:
    """Project a batch onto a source table's columns, in the source's order.

    Names match regardless of case; extra batch columns drop out; values are
    cast to the source types. Fails on an empty source schema or on a source
    column with no counterpart in the batch, rather than returning rows.
    """
    if not source_schema.fields:
        raise ValueError("the source schema has no columns")
    by_lower: dict[str, str] = {}
    for name in batch.columns:
        by_lower.setdefault(name.lower(), name)
    missing = [f.name for f in source_schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"batch lacks source columns: {missing}")
    return batch.select(*[
        F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in source_schema.fields
    ])
