"""Warehouse loads on immutable files: upsert, insert-if-absent, id
assignment and foreign-key validation. Each returns the new state of the
target; the caller writes it as a new version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauce.session import materialize


class DuplicateKeyError(ValueError):
    pass


class OrphanKeyError(ValueError):
    pass


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Fail when a key occurs twice. Only the count of offending keys reaches
    the driver."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise DuplicateKeyError(f"duplicate keys {list(keys)} in {what}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
           check_source: bool = True) -> DataFrame:
    """Type-1 merge: matched rows take ``update_cols`` from the source, NULLs
    included, and keep their other columns; new keys are inserted with those
    other columns NULL; target rows without a source row stay as they are.
    Nothing is deleted. Duplicate source keys are an error.

    One full outer join on the key; the source side decides by the presence
    of its row, not by ``coalesce``, so a NULL in the source overwrites.
    """
    keys = list(keys)
    if check_source:
        assert_unique(source, keys)
    s = source.select(*keys, *update_cols, F.lit(True).alias("_s"))
    t = target.select(*[F.col(c).alias(c) for c in target.columns], F.lit(True).alias("_t"))
    j = t.alias("t").join(s.alias("s"), keys, "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("s._s").isNotNull(), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out)


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Idempotent append: source rows whose key the target lacks are added;
    existing rows never change. The source must hold one row per key."""
    keys = list(keys)
    new = source.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def find_orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows whose key is missing from the parent. A row with a NULL key
    part is exempt, as with a foreign-key constraint."""
    keys = list(keys)
    complete = child
    for k in keys:
        complete = complete.where(F.col(k).isNotNull())
    return complete.join(parent.select(*keys).distinct(), keys, "left_anti")


def assign_ids(df: DataFrame, order_by: Sequence[str], start_after: int, id_col: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Dense ids start_after + 1, + 2, ... in ``order_by`` order, without an
    unpartitioned window over the data.

    Rows are range-partitioned on the order and sorted inside each partition,
    where their place is their number; a per-partition offset (one small row
    per partition, broadcast) turns local numbers into global ones. The rows
    are shuffled once, into as many parts as their size asks for, unless
    ``partitions`` says how many. ``start_after`` is the previous maximum id (0
    for an empty table).
    """
    order_by = list(order_by)
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    # Partition number and place in it, in the upper 31 and the lower 33 bits. Range bounds are sampled, so two
    # evaluations could split the rows differently: the places are checkpointed once and read by both steps below.
    local = materialize(ranged.sortWithinPartitions(*order_by).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = local.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), part == F.col("_part"))
    place = F.col("_at").bitwiseAND((1 << 33) - 1)
    return out.withColumn(id_col, (F.lit(int(start_after)) + F.col("_offset") + place + 1).cast("long")).drop("_at", "_part", "_offset")


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest id of a table, 0 when it is empty (one number to the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
