"""Null profiles: one aggregation pass, then an unpivot to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ref(name: str):
    """Column by exact name (spaces, dots and backticks in names are kept)."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_counts(df: DataFrame) -> DataFrame:
    """One row holding each column's NULL count (0 on empty input).

    Empty text and floating NaN are values, not NULL.
    """
    return df.agg(*[F.count_if(_ref(c).isNull()).alias(c) for c in df.columns])


def null_profile(df: DataFrame, name_col: str = "col_name", count_col: str = "null_count") -> DataFrame:
    """Rows ``(col_name, null_count)``, one per column, in column order."""
    counts = null_counts(df)
    return counts.unpivot([], [_ref(c) for c in counts.columns], name_col, count_col).select(
        name_col, F.col(count_col).cast("long").alias(count_col))


def table_null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows ``(table_name, col_name, null_count, rows)`` for one table, one pass."""
    aggs = [F.count_if(_ref(c).isNull()).alias(c) for c in df.columns]
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    long = counts.unpivot(["__rows"], [_ref(c) for c in df.columns], "col_name", "null_count")
    return long.select(F.lit(table_name).alias("table_name"), "col_name",
                       F.col("null_count").cast("long").alias("null_count"),
                       F.col("__rows").cast("long").alias("rows"))
