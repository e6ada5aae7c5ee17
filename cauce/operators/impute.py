"""Imputation by group mode and group lower median.

Both work on a table that says how often each value occurs per group, so a
group that holds a large share of all rows is reduced in every input
partition. Such counts can be kept and changed as rows come and go, without
reading all rows again. The resulting fill values, one row per group, are
stored and read back: the planner then knows their size and leaves the large
table in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.functions.quantiles import lower_medians
from cauce.session import stored


def lower_median(c: str) -> Column:
    """Lower median of the non-NULL values: the ceil(n/2)-th smallest.

    ``percentile_disc`` keeps one counter per distinct value and merges
    partial counters map-side, so its memory follows the number of distinct
    values of a group, not its rows.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)")


def mode_of(c: str | Column) -> Column:
    """Most frequent non-NULL value; ties go to the smallest value."""
    return F.mode(c, True)


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How often each combination of the columns' values occurs, as ``n``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def changed_counts(counts: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Counts as of :func:`count_values` after some rows came and others went,
    given the counts of both."""
    columns = [c for c in counts.columns if c != "n"]
    changes = counts.unionByName(added).unionByName(removed.withColumn("n", -F.col("n")))
    return changes.groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0")


def modes_of_counts(counts: DataFrame, col: str, by: Sequence[str], name: str) -> DataFrame:
    """Most frequent non-NULL value of ``col`` per group as ``name``; ties go
    to the smallest value. Groups without a value are absent."""
    values = counts.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.sum("n").alias("_n"))
    return values.groupBy(*by).agg(F.min_by(col, F.struct(-F.col("_n"), F.col(col))).alias(name))


def medians_of_counts(counts: DataFrame, col: str, levels: Sequence[Sequence[str]], names: Sequence[str]) -> DataFrame:
    """Lower medians of ``col`` for every group of the first level, one column
    per level. Each level is computed over the values as filled by the levels
    before it."""
    finest = list(levels[0])
    filled = counts.groupBy(*finest, col).agg(F.sum("n").alias("n"))
    fills = filled.select(*finest).distinct()
    for level, name in zip(levels, names, strict=True):
        medians = lower_medians(filled, level, col, "n", name)
        fills = fills.join(medians, list(level), "left")
        filled = filled.join(medians, list(level), "left").withColumn(col, F.coalesce(col, name)).drop(name)
    return fills


def impute_mode(df: DataFrame, col: str, by: Sequence[str], default: str | None = None,
                blank_is_missing: bool = True, flag: str | None = None) -> DataFrame:
    """Fill NULL (and, optionally, blank) values of ``col`` with the most
    frequent non-blank value of the same ``by`` group (ties: smallest).

    Groups without any value keep NULL unless ``default`` is given. Present
    values never change. ``flag`` names an optional boolean column marking
    filled rows. ``df`` is read twice.
    """
    by = list(by)
    value = F.col(col)
    present = value.isNotNull() & (F.trim(value) != "") if blank_is_missing else value.isNotNull()
    joined = df.join(stored(modes_of_counts(count_values(df.where(present), [*by, col]), col, by, "_mode"), "modes"), by, "left")
    fill = F.col("_mode") if default is None else F.coalesce(F.col("_mode"), F.lit(default))
    filled = F.when(present, value).otherwise(fill)
    if flag:
        joined = joined.withColumn(flag, ~present & fill.isNotNull())
    return joined.withColumn(col, filled).drop("_mode").select(*df.columns, *([flag] if flag else []))


def impute_median(df: DataFrame, col: str, levels: Sequence[Sequence[str]], flag: str | None = None) -> DataFrame:
    """Fill NULLs of ``col`` with the lower median of successive group levels.

    ``levels`` go from fine to coarse, each holding the columns of the next.
    The first level fills what it can; each later level is computed over the
    values as filled by the earlier ones, so a NULL left by a fine level is
    filled from a coarser one. A group without values stays NULL. ``flag``
    names an optional int column: 0 for an original value, i for a value
    filled by level i (1-based), NULL when still missing. ``df`` is read
    twice: once for the counts, once to be filled.
    """
    finest = list(levels[0])
    names = [f"_median{i}" for i in range(1, len(levels) + 1)]
    counts = stored(count_values(df, [*finest, col]), "counts")
    # Null-safe, so that a row without its fine key still gets a coarser median.
    fills = stored(medians_of_counts(counts, col, levels, names), "fills").withColumnsRenamed({c: f"_of_{c}" for c in finest})
    out = df.join(fills, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in finest]), "left")
    if flag:
        origin = F.when(F.col(col).isNotNull(), F.lit(0))
        for i, name in enumerate(names, start=1):
            origin = origin.when(F.col(name).isNotNull(), F.lit(i))
        out = out.withColumn(flag, origin)
    return out.withColumn(col, F.coalesce(col, *names)).select(*df.columns, *([flag] if flag else []))
