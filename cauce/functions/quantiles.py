"""Exact quantiles per group, distributed.

``percentile`` keeps every distinct value of a group in one in-memory map in
the task that finishes the group. For the few, large groups of column
profiles (one group per column) this module brackets each wanted rank:

1. one scan builds a mergeable sketch per group, which gives two values with
   the wanted rank between them, a few ten-thousandths of the rows apart;
2. a second scan counts rows. Values between such bounds are counted one by
   one, all others only per gap between the bounds, so nearly nothing is
   shuffled;
3. running sums over these counts find the value at each rank.

The sketch only narrows the search; the result is exact. Should a rank lie
outside its bounds, the counts show it, and wider ones are taken.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauce.session import stored

#: The sketch finds a rank to within one ten-thousandth of the rows.
_ACCURACY = 10_000
#: How far bounds lie from the wanted rank, as shares of all rows; 1 is without bounds.
_WIDTHS = (3 / _ACCURACY, 0.01, 1.0)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    method: str = "linear", names: Sequence[str] | None = None,
                    widths: Sequence[float] = _WIDTHS) -> DataFrame:
    """Quantiles of ``value`` per ``keys`` group, NULLs ignored.

    ``method="linear"`` interpolates at position (n - 1) * q of the sorted
    values (0-based), as numpy and pandas do; ``method="lower"`` returns the
    ceil(q * n)-th smallest value. Returns the keys, ``n`` and one column per
    probability (named by ``names`` or ``q0``, ``q1``, ...). Groups without
    values are absent. ``df`` is read twice. ``widths`` are tried from the
    first on; the last must be 1.
    """
    if method not in ("linear", "lower"):
        raise ValueError(f"unknown method {method}")
    keys, names, v = list(keys), list(names or [f"q{i}" for i in range(len(probs))]), F.col(value)
    present = df.where(v.isNotNull()).select(*keys, value)
    bounds = stored(_bounds(present, keys, value, probs, widths), "bounds")
    ends = [(F.col(f"_low{i}"), F.col(f"_high{i}")) for i in range(len(probs))]
    inside = reduce(or_, [F.coalesce(v >= low, F.lit(True)) & F.coalesce(v <= high, F.lit(True)) for low, high in ends])
    # A value outside all bounds counts for the gap before the next lower bound; NULL is the gap after all of them.
    gap = reduce(lambda a, b: F.least(a, b), [F.when(low > v, low) for low, _ in ends], F.lit(None))
    counts = present.join(bounds, keys).groupBy(*keys, "_n", F.when(inside, v).otherwise(gap).alias("_v"), inside.alias("_inside")).agg(F.count(F.lit(1)).alias("_c"))
    order = Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_last(), "_inside")
    ranked = counts.withColumn("_upto", F.sum("_c").over(order))
    n, found, columns = F.col("_n"), [], []

    def at(position: Column, name: str) -> None:
        here = (F.col("_upto") - F.col("_c") <= position) & (position < F.col("_upto"))
        found.extend([F.max(F.when(here, F.col("_v"))).alias(name), F.bool_or(here & ~F.col("_inside")).alias(f"{name}_missed")])

    for q, name in zip(probs, names, strict=True):
        if method == "lower":
            at(F.greatest(F.ceil(F.lit(float(q)) * n) - 1, F.lit(0)), f"_{name}")
            columns.append(F.col(f"_{name}").alias(name))
        else:
            position = (n - 1) * F.lit(float(q))
            at(F.floor(position), f"_{name}_a")
            at(F.least(F.floor(position) + 1, n - 1), f"_{name}_b")
            a, b, part = F.col(f"_{name}_a"), F.col(f"_{name}_b"), position - F.floor(position)
            columns.append(F.when(part == 0, a).otherwise(a + (b - a) * part).alias(name))
    result = stored(ranked.groupBy(*keys, "_n").agg(*found), "quantiles")
    missed = reduce(or_, [F.col(c) for c in result.columns if c.endswith("_missed")])
    if result.where(missed).head():
        return exact_quantiles(df, keys, value, probs, method, names, widths[1:])
    return result.select(*keys, n.cast("long").alias("n"), *columns)


def _bounds(present: DataFrame, keys: list[str], value: str, probs: Sequence[float], widths: Sequence[float]) -> DataFrame:
    """Per group: ``_n`` rows and, for each wanted rank, ``_low<i>`` and
    ``_high<i>`` around it; NULL where nothing bounds it."""
    bounded = [x for x in widths if x < 1]
    cuts = sorted({min(1.0, max(0.0, q + side * x)) for q in probs for x in bounded for side in (-1, 1)})
    sketch = F.percentile_approx(value, cuts or [0.5], _ACCURACY).alias("_cuts")

    def end(q: float, side: int) -> Column:
        out = F.lit(None).cast(present.schema[value].dataType)
        for x in reversed(bounded):
            share = q + side * x
            cut = F.col("_cuts")[cuts.index(share)] if 0 < share < 1 else F.lit(None)
            # The sketch may be off by a ten-thousandth, and interpolation needs the next value too.
            out = F.when(F.col("_n") * (x - 2 / _ACCURACY) >= 2, cut).otherwise(out)
        return out

    ends = [end(q, side).alias(f"_{name}{i}") for i, q in enumerate(probs) for name, side in (("low", -1), ("high", 1))]
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), sketch).select(*keys, "_n", *ends)


def lower_medians(counts: DataFrame, keys: Sequence[str], value: str, count: str, name: str) -> DataFrame:
    """Lower median (the ceil(n/2)-th smallest value) per group, from a table
    of values and how often each occurs. NULLs are ignored; a group without
    values is absent. Returns the keys and the median as ``name``.

    Sorts each group's distinct values, of which measurements with a few
    decimals have thousands, however many readings there are.
    """
    keys = list(keys)
    values = counts.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum(count).alias("_c"))
    group = Window.partitionBy(*keys)
    running = values.select(*keys, F.col(value).alias(name), "_c", F.sum("_c").over(group.orderBy(value)).alias("_upto"),
                            F.ceil(F.sum("_c").over(group) / 2).alias("_rank"))
    return running.where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_c") < F.col("_rank"))).select(*keys, name)
