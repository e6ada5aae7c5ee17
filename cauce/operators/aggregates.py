"""Reusable aggregate building blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` where NULL counts as one more value."""
    return (F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))).cast("long")


def range_status(name_col: str, value_col: str, pattern: str, lo: float, hi: float) -> Column:
    """Traffic-light status of one parameter family inside a group.

    ``SIN_DATO`` when no parameter name contains ``pattern`` (any case);
    ``ALERTA`` when a matching non-NULL value lies outside [lo, hi]; else
    ``OK`` (also when every matching value is NULL). Two ``bool_or``
    aggregates, so it combines map-side.
    """
    matches = F.upper(F.col(name_col)).contains(pattern.upper())
    v = F.col(value_col)
    any_match = F.bool_or(matches)
    any_out = F.bool_or(matches & ((v < lo) | (v > hi)))
    return (F.when(~any_match, F.lit("SIN_DATO"))
            .when(F.coalesce(any_out, F.lit(False)), F.lit("ALERTA"))
            .otherwise(F.lit("OK")))


def distinct_counts(df: DataFrame, keys: Sequence[str], entity: str,
                    conditions: Sequence[tuple[str, Column]], total: str = "total") -> DataFrame:
    """Distinct ``entity`` per group, overall and under each condition.

    Two plain aggregates instead of several ``count(DISTINCT ...) FILTER``:
    first one row per (group, entity) with a ``bool_or`` per condition, then
    counts. The filtered-distinct form would plan an Expand that multiplies
    the rows by the number of conditions.
    """
    keys = list(keys)
    per_entity = df.groupBy(*keys, entity).agg(*[F.bool_or(cond).alias(f"_{name}") for name, cond in conditions])
    return per_entity.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total),
        *[F.count_if(F.col(f"_{name}")).alias(name) for name, _ in conditions],
    )
