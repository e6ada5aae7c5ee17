"""De-duplication: keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row whose ``order_by`` tuple is smallest.

    NULL key parts compare equal. ``order_by`` must identify a row within a
    key (for example an input position) for the choice to be deterministic;
    pass expressions such as ``F.col("x").isNull()`` first to put NULLs last.

    Written as an aggregate rather than a window: ``min_by`` combines
    map-side, so a key holding a large share of the rows is reduced in every
    input partition before the shuffle instead of being sorted in one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order_by])
    if not others:
        return df.select(*keys).distinct()
    best = F.min_by(F.struct(*[F.col(c) for c in others]), order).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)


def duplicate_losers(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], id_cols: Sequence[str]) -> DataFrame:
    """The rows that :func:`dedupe_by_key` drops, identified by ``id_cols``."""
    keys = list(keys)
    order = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order_by])
    winners = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in id_cols]), order).alias("_w"))
    winners = winners.select(*[F.col(f"_w.{c}").alias(c) for c in id_cols])
    return df.join(winners, list(id_cols), "left_anti")


def evaluate_once(df: DataFrame) -> DataFrame:
    """Keep each row's computed columns from being recomputed by later filters.

    Catalyst pushes a filter below the projection that computes its columns
    by substituting their expressions, so an expensive parser referenced by a
    filter runs again for every reference. Passing the rows through a
    one-element ``inline`` makes the columns generator output, which filters
    cannot be pushed beneath; each expression then runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
