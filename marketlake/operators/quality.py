"""Data-quality checks: repeated keys, NULL counts and orphan references.

Each check returns its failures as rows, so a suite is a union of small
aggregates that runs as one job. Keys are checked by grouped counts (combined
map-side); NULL counts for all columns of a table come from one scan; orphan
checks first reduce the child to its distinct values, so the anti-join never
sees a hot value's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (no NULL part) found in two or more rows, with their counts."""
    keys = list(keys)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (
        df.where(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def key_text(keys: Sequence[str]) -> Column:
    """A key's text; a composite key joins its parts with '|'."""
    return F.concat_ws("|", *[F.col(k).cast(T.StringType()) for k in keys])


def check_unique(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Repeated key values per table: ``table_name, key_value, occurrences``."""
    parts = [
        repeated_keys(df, keys).select(
            F.lit(name).alias("table_name"),
            key_text(keys).alias("key_value"),
            F.col("occurrences").cast(T.LongType()).alias("occurrences"),
        )
        for name, (df, keys) in tables.items()
    ]
    return union_all(parts)


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column with its NULL rows and the table's rows, from one scan."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
            for i, c in enumerate(columns)
        ])
    ).alias("_c")
    return agg.select(F.col("_total"), stacked).select(
        F.lit(table_name).alias("table_name"),
        "_c.column_name",
        F.col("_c.null_rows").cast(T.LongType()).alias("null_rows"),
        F.col("_total").cast(T.LongType()).alias("total_rows"),
    )


def check_not_null(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    return union_all([null_counts(df, name, cols) for name, (df, cols) in tables.items()])


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row: child rows whose non-NULL value has no parent, and distinct such values."""
    values = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    parents = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    missing = values.join(parents, "_v", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast(T.LongType()).alias("orphan_rows"),
        F.count(F.lit(1)).cast(T.LongType()).alias("orphan_values"),
    )


def check_foreign_keys(relations: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Orphan counts per relation ``(label, child, child_col, parent, parent_col)``."""
    return union_all([
        orphans(child, ccol, parent, pcol).select(F.lit(label).alias("relation"), "orphan_rows", "orphan_values")
        for label, child, ccol, parent, pcol in relations
    ])


def check_composite_keys(models: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per model that tells whether its key identifies one row each.

    ``surplus_rows`` are those beyond the first of each key value. NULL is a
    value like any other, and a model without rows passes.
    """
    parts = []
    for name, (df, keys) in models.items():
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(T.LongType())
        counts = df.groupBy(*keys).agg(F.count("*").alias("_n")).agg(
            total("_n").alias("rows"),
            F.count_if(F.col("_n") > 1).alias("repeated_keys"),
            total(F.col("_n") - 1).alias("surplus_rows"),
        )
        parts.append(counts.select(
            F.lit(name).alias("model"), F.lit(", ".join(keys)).alias("key_columns"), "*", (F.col("repeated_keys") == 0).alias("passed")
        ))
    return union_all(parts)


def model_tests(model_name: str, df: DataFrame, unique: Sequence[str], not_null: Sequence[str]) -> list[DataFrame]:
    """Declared tests on one model: ``model, column, test, failures, passed``.

    ``unique`` columns get both a uniqueness and a not-NULL test; the
    not-NULL counts of all the model's columns come from one aggregate.
    """
    out = []
    nn_cols = list(unique) + [c for c in not_null if c not in unique]
    if nn_cols:
        counts = null_counts(df, model_name, nn_cols)
        out.append(counts.select(
            F.col("table_name").alias("model"),
            F.col("column_name").alias("column"),
            F.lit("not_null").alias("test"),
            F.col("null_rows").alias("failures"),
        ))
    for c in unique:
        dup = repeated_keys(df.select(c), [c]).agg(F.count(F.lit(1)).cast(T.LongType()).alias("failures"))
        out.append(dup.select(
            F.lit(model_name).alias("model"), F.lit(c).alias("column"), F.lit("unique").alias("test"), "failures"
        ))
    return [o.withColumn("passed", F.col("failures") == 0) for o in out]
