"""Tables kept in hash buckets, so that an upsert rewrites only what it changes.

A row lies in the bucket that its key hashes to. A version of a table is a
manifest: the folder of every bucket, where most folders belong to earlier
versions. An upsert compares the new rows with the stored ones, writes the
buckets that differ to fresh folders and a manifest that refers to the others
where they are. Nothing already written changes, so old versions stay readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cauce.operators.merge import assert_unique

MANIFEST = "manifest"
_MANIFEST_SCHEMA = "buckets int, columns string, folders map<int, string>"
_BUCKET = "_bucket"


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, path: str) -> tuple[int, StructType, dict[int, str]]:
    row = spark.read.schema(_MANIFEST_SCHEMA).parquet(path).first()
    return row.buckets, StructType.fromDDL(row.columns), row.folders


def _write(rows: DataFrame, keys: Sequence[str], buckets: int, folder: str, unchanged: dict[int, str]) -> str:
    """Write some buckets, and the manifest that has the ``unchanged`` ones too."""
    spark, placed = rows.sparkSession, rows.withColumn(_BUCKET, _bucket(keys, buckets))
    placed.repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{folder}/rows")
    written = spark.read.schema(placed.schema).parquet(f"{folder}/rows").select(_BUCKET).distinct().collect()
    folders = unchanged | {r[0]: f"{folder}/rows/{_BUCKET}={r[0]}" for r in written}
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.createDataFrame([(buckets, columns, folders)], _MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{folder}/{MANIFEST}")
    return f"{folder}/{MANIFEST}"


def write_buckets(rows: DataFrame, keys: Sequence[str], buckets: int, folder: str) -> str:
    """Store a whole table in ``folder``, which must be new; returns the path of its manifest.

    The number of buckets stays with the table: choose it so that a bucket
    makes a file of some hundred megabytes."""
    return _write(rows, keys, buckets, folder, {})


def read_buckets(spark: SparkSession, manifest: str, only: Sequence[int] | None = None) -> DataFrame:
    """The table of a manifest, or some of its buckets."""
    _, schema, folders = _manifest(spark, manifest)
    paths = [path for bucket, path in sorted(folders.items()) if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert_buckets(manifest: str, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str], folder: str) -> str:
    """Upsert ``source`` into the table of ``manifest``; returns the new manifest, in the new ``folder``.

    Matched rows take ``update_cols`` from the source, NULLs included, and keep
    their other columns; new keys are inserted with those NULL; other rows stay.
    NULL key parts are equal to each other. Two source rows with one key are an
    error. ``source`` is read three times: store it if it is costly.

    Only the numbers of the changed buckets reach the driver.
    """
    spark, keys = source.sparkSession, list(keys)
    buckets, schema, folders = _manifest(spark, manifest)
    assert_unique(source, keys)
    rows = source.select(*[F.col(c).cast(schema[c].dataType).alias(c) for c in [*keys, *update_cols]], F.lit(True).alias("_given"))

    def matched(stored: DataFrame, given: DataFrame, how: str) -> DataFrame:
        same_key = F.lit(True)
        for k in keys:
            same_key &= F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}"))
        return stored.withColumn("_stored", F.lit(True)).alias("t").join(given.alias("s"), same_key, how)

    differs = F.col("t._stored").isNull()
    for c in update_cols:
        differs |= ~F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    current = read_buckets(spark, manifest).select(*keys, *update_cols)
    changed = matched(current, rows, "right").where(differs).select(_bucket([f"s.{k}" for k in keys], buckets)).distinct()
    changed = [r[0] for r in changed.collect()]

    given = F.col("s._given").isNotNull()
    merged = matched(read_buckets(spark, manifest, changed), rows.where(_bucket(keys, buckets).isin(changed)), "full_outer").select(*[
        F.when(given, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) if c in keys or c in update_cols else F.col(f"t.{c}").alias(c)
        for c in schema.names])
    return _write(merged, keys, buckets, folder, {b: path for b, path in folders.items() if b not in changed})
