"""Nearest neighbours by the order in which vectors see a set of pivots.

Close vectors have the same pivots nearby, in about the same order. Every
vector is posted in the inverted files of its nearest pivots with its place
in that order. A query adds up, over its own pivots' files, how far places
differ (the footrule distance), and the vectors with the smallest sums are
ranked by their true distance.

The index is built and searched a block of vectors at a time. Queries lie in
files in the shared folder, which each task reads one after the other, so
neither side has to fit anywhere as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauce.llm.files import read
from cauce.session import run_folder

_BLOCK = 1 << 14  # vectors in a block
_QUERIES = 1 << 10  # read at a time


def _distances(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(((others - one) ** 2).sum(1))


def _orders(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` nearest pivots of each vector, nearest first."""
    far = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :depth]


class Block:
    """Inverted files of some vectors, in ascending order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, depth: int):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.depth = ids[order], vectors[order], depth
        seen = _orders(self.vectors, pivots, depth)
        by_pivot = np.argsort(seen.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(seen.ravel(), minlength=len(pivots)))[:-1]
        self.rows, self.places = np.split(by_pivot // depth, ends), np.split(by_pivot % depth, ends)

    def nearest(self, query: int, vector: np.ndarray, seen: np.ndarray, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest found and their distances. ``share``: of the block's vectors, so many are ranked by distance."""
        # A pivot in one order only counts as just behind the other's end; what both orders would then add is taken off.
        footrule = np.zeros(len(self.ids), np.int64)
        for place, pivot in enumerate(seen):
            places = self.places[pivot]
            footrule[self.rows[pivot]] += abs(places - place) - (2 * self.depth - places - place)
        most = max(20 * k, int(share * len(footrule)))
        near = np.flatnonzero(footrule <= np.partition(footrule, most)[most]) if most < len(footrule) else np.arange(len(footrule))
        near = near[self.ids[near] != query]
        far = _distances(vector, self.vectors[near])
        best = np.argsort(far, kind="stable")[:k]
        return self.ids[near[best]], far[best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = 256, depth: int = 64, share: float = 0.08,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean
    distance in double precision) of the nearest vectors found for each query.

    ``is_query`` says which rows are queries; all rows but those with the
    query's id are candidates. Ties go to the smaller id. With the defaults
    about 95 of 100 true neighbours are found even among nearly unrelated
    vectors; ``share`` is the part of all vectors whose distance is computed.
    Vectors that are NULL, zero, or hold a NULL or a value that is not finite
    take no part, nor do those of another length than most; rows with a NULL id
    neither. Repeated ids are candidates of their own. A table without queries
    or with one vector gives no rows. Other columns are ignored.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "neighbours")
    values = F.col(vector).cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~odd & F.exists(values, lambda x: x != 0))
    rows = usable.select(F.col(key).cast("long").alias("id"), values.alias("v"), is_query.alias("asks"))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    width = common["n"]
    rows = rows.where(F.size("v") == width)
    # Distinct vectors in the order of a hash: as good as random, and the same each time.
    chosen = rows.select("v", F.xxhash64("v").alias("h")).distinct().orderBy("h", "v").limit(pivots).collect()
    shared = spark.sparkContext.broadcast(np.array([x["v"] for x in chosen]))
    rows.where("asks").select("id", "v").write.parquet(f"{folder}/queries")
    files = spark.read.schema("id long, v array<double>").parquet(f"{folder}/queries").inputFiles()

    def vectors_of(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def answers() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            size = min(depth, len(shared.value))
            block = Block(table["id"].to_numpy(), vectors_of(table["v"].combine_chunks()), shared.value, size)
            for path in files:
                with read(path) as stream:
                    queries = pq.ParquetFile(pa.BufferReader(stream.read()))
                for some in queries.iter_batches(_QUERIES):
                    asked, asking = some["id"].to_numpy(), vectors_of(some["v"])
                    found = [block.nearest(q, v, seen, k, share) for q, v, seen in zip(asked, asking, _orders(asking, shared.value, size), strict=True)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(asked, [len(x) for x, _ in found])), pa.array(np.concatenate([x for x, _ in found])),
                                                          pa.array(np.concatenate([x for _, x in found]))], ["query_id", "vec_id", "score"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= _BLOCK:
                yield from answers()
                held = []
        if sum(map(len, held)):
            yield from answers()

    found = rows.select("id", "v").mapInArrow(search, "query_id long, vec_id long, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
