"""Row-level data-quality checks.

Each check returns rows of ``(check, table, severity, value, passed)``; the
checks on one table can be unioned, and Spark computes each from a single
aggregate (uniqueness needs one more, per key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row(stats: DataFrame, name: str, table: str, severity: str, value: Column, passed: Column) -> DataFrame:
    return stats.select(F.lit(name).alias("check"), F.lit(table).alias("table"), F.lit(severity).alias("severity"),
                        value.cast("long").alias("value"), passed.alias("passed"))


def check_row_count(df: DataFrame, table: str, min_rows: int = 1) -> DataFrame:
    """The table has at least ``min_rows`` rows (blocking)."""
    stats = df.agg(F.count(F.lit(1)).alias("n"))
    return _row(stats, "row_count", table, "block", F.col("n"), F.col("n") >= min_rows)


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is NULL; blank text passes (blocking)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    stats = df.agg(F.count_if(cond).alias("n"))
    return _row(stats, "not_null", table, "block", F.col("n"), F.col("n") == 0)


def check_unique(df: DataFrame, table: str, keys: Sequence[str], severity: str = "block") -> DataFrame:
    """Key groups (not rows) that occur more than once."""
    stats = df.groupBy(*keys).count().agg(F.count_if(F.col("count") > 1).alias("n"))
    return _row(stats, "unique", table, severity, F.col("n"), F.col("n") == 0 if severity == "block" else F.lit(True))


def check_range(df: DataFrame, table: str, col: str, lo: float | None, hi: float | None,
                where: Column | None = None) -> DataFrame:
    """Rows (optionally restricted by ``where``) with a non-NULL value outside
    [lo, hi]; NULL passes (blocking)."""
    v = F.col(col)
    out = F.lit(False)
    if lo is not None:
        out = out | (v < lo)
    if hi is not None:
        out = out | (v > hi)
    cond = v.isNotNull() & out
    if where is not None:
        cond = cond & where
    stats = df.agg(F.count_if(cond).alias("n"))
    return _row(stats, f"range_{col}", table, "block", F.col("n"), F.col("n") == 0)


def check_paired_nulls(df: DataFrame, table: str, a: str, b: str) -> DataFrame:
    """Rows where exactly one of two columns is NULL (blocking)."""
    stats = df.agg(F.count_if(F.col(a).isNull() != F.col(b).isNull()).alias("n"))
    return _row(stats, f"paired_nulls_{a}_{b}", table, "block", F.col("n"), F.col("n") == 0)


def check_sentinel_share(df: DataFrame, table: str, col: str, sentinel: str, max_share: float = 0.05) -> DataFrame:
    """Warns when the share of ``sentinel`` exceeds ``max_share``; the value
    is the number of sentinel rows."""
    stats = df.agg(F.count_if(F.col(col) == sentinel).alias("n"), F.count(F.lit(1)).alias("rows"))
    share = F.try_divide(F.col("n").cast("double"), F.col("rows"))
    return _row(stats, f"sentinel_{col}", table, "warn", F.col("n"), F.coalesce(share <= max_share, F.lit(True)))


def check_pattern(df: DataFrame, table: str, col: str, regex: str) -> DataFrame:
    """Warns about non-NULL values that do not match ``regex``."""
    stats = df.agg(F.count_if(F.col(col).isNotNull() & ~F.col(col).rlike(regex)).alias("n"))
    return _row(stats, f"pattern_{col}", table, "warn", F.col("n"), F.col("n") == 0)
