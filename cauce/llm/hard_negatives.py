"""Hard negatives for contrastive training by Fagin's threshold algorithm.

Vectors are stored in blocks, and each block lists its rows once per
dimension, in the order of that dimension's values. A search reads all lists
at once from the end that suits the sign of the anchor's value, and computes
the full score of every row that it meets. A row not met so far lies further
down in every list, so the values at the current depth bound its score. The
search of a block ends once that bound is below the worst score that could
still enter a result.

A task answers some anchors and reads one block after the other, with the
results so far in hand: later blocks end sooner, and every anchor gives a few
rows, however many blocks there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.llm.files import read
from cauce.session import run_folder

_BLOCK = 1 << 14  # vectors in a block
_ANCHORS = 1 << 10  # answered together by a task
_STEP = 64  # places read in every list at first; each further step doubles the depth


@dataclass(frozen=True)
class Mining:
    """Each of an anchor's best ``positives`` rows of its label gets ``negatives``
    rows of other labels that score from ``low`` to ``high`` percent of it."""

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95


@dataclass
class Window:
    """The ``k`` best rows found with ``low <= score <= high``: highest score first, then smallest id."""

    k: int
    low: int = -(1 << 63)
    high: int = (1 << 63) - 1
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def floor(self) -> int:
        """No row with a lower score can enter any more."""
        return int(self.scores[-1]) if len(self.scores) == self.k else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.floor) & (scores <= self.high)
        if fits.any():
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            best = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[best], ids[best]


class Block:
    """Some vectors, one a row, and per dimension (column) the rows in ascending order of their values."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, lists: np.ndarray | None = None):
        self.ids, self.labels, self.values = ids, labels, values
        self.lists = np.argsort(values, axis=0, kind="stable").astype(np.int32) if lists is None else lists

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[Window]) -> int:
        """Offer rows to the windows until no other allowed row can enter one. Returns the depth that was read."""
        count, up, unmet, depth = len(self.ids), anchor >= 0, allowed.copy(), 0
        dimensions = np.arange(len(anchor))
        while depth < count:
            next_rows = self.lists[np.where(up, count - 1 - depth, depth), dimensions]
            bound = int(self.values[next_rows, dimensions] @ anchor)
            if all(bound < x.floor for x in windows):
                break
            until = min(count, max(_STEP, 2 * depth))
            met = np.zeros(count, bool)
            met[self.lists[count - until : count - depth, up]] = True
            met[self.lists[depth:until, ~up]] = True
            rows = np.flatnonzero(met & unmet)
            unmet[rows] = False
            scores = self.values[rows] @ anchor
            for window in windows:
                window.offer(scores, self.ids[rows])
            depth = until
        return depth


def _stored_blocks(rows: DataFrame, width: int, path: str) -> list[tuple[str, int, int]]:
    """Write all blocks, each to a file of its own; their files, smallest and largest labels."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            made = Block(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["v"].combine_chunks(), width))
            parts = [x.tobytes() for x in (made.ids, made.labels, made.values, made.lists)]
            return pa.RecordBatch.from_pydict({"first": [int(made.labels.min())], "last": [int(made.labels.max())], "parts": [parts]},
                                              pa.schema([("first", pa.int64()), ("last", pa.int64()), ("parts", pa.list_(pa.binary()))]))

        for whole in batches:
            for start in range(0, len(whole), _BLOCK):
                held.append(whole.slice(start, _BLOCK))
                if sum(map(len, held)) >= _BLOCK:
                    yield block()
                    held = []
        if held:
            yield block()

    # By label, so that most blocks have one; the hash splits large labels.
    dealt = rows.repartitionByRange("label", F.xxhash64("id")).sortWithinPartitions("label", "id")
    dealt.mapInArrow(build, "first long, last long, parts array<binary>").write.option("maxRecordsPerFile", 1).parquet(path)
    stored = rows.sparkSession.read.schema("first long, last long").parquet(path)
    return [tuple(x) for x in stored.select(F.input_file_name(), "first", "last").collect()]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _read_block(path: str, width: int) -> Block:
    with read(path) as stream:
        ids, labels, values, lists = pq.read_table(pa.BufferReader(stream.read()), columns=["parts"])["parts"][0].as_py()
    return Block(np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64), np.frombuffer(values, np.int64).reshape(-1, width),
                 np.frombuffer(lists, np.int32).reshape(-1, width))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, rule: Mining = Mining(), scale: int = 256,
                        key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score`` for each anchor and positive.

    ``is_anchor`` says which rows are anchors; all rows are candidates. Scores
    are inner products of the components times ``scale``, rounded down to
    integers, and must fit in 64 bits. Higher scores come first, ties go to
    the smaller id. Rows whose id, label or vector is NULL, or whose vector
    holds a NULL or a value that is not finite, take no part, nor do vectors of
    another length than most. A row with the anchor's id is never its positive
    or negative; other repeated ids are candidates of their own. Positives
    without a fitting negative, such as those with a negative score, give no
    rows, nor does a table without anchors. Other columns are ignored.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "hard-negatives")
    values = F.col(vector).cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~odd & (F.size(vector) > 0))
    rows = usable.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                         F.transform(values, lambda x: F.floor(x * F.lit(float(scale)))).alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], schema)
    width = common["n"]
    rows = rows.where(F.size("v") == width)
    blocks = spark.sparkContext.broadcast(_stored_blocks(rows.drop("asks"), width, f"{folder}/blocks"))

    def answers(ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray) -> Iterator[tuple]:
        positives = [Window(rule.positives) for _ in ids]
        for path, first, last in blocks.value:
            asking = np.flatnonzero((labels >= first) & (labels <= last))
            if len(asking):
                block = _read_block(path, width)
                for k in asking:
                    block.search(anchors[k], (block.labels == labels[k]) & (block.ids != ids[k]), [positives[k]])
        windows = [[Window(rule.negatives, -(-rule.low * x // 100), rule.high * x // 100) for x in found.scores.tolist()] for found in positives]
        open_windows = [[x for x in some if x.low <= x.high] for some in windows]
        for path, first, last in blocks.value:
            asking = [k for k in range(len(ids)) if open_windows[k] and not first == last == labels[k]]
            if asking:
                block = _read_block(path, width)
                for k in asking:
                    block.search(anchors[k], (block.labels != labels[k]) & (block.ids != ids[k]), open_windows[k])
        for anchor, found, some in zip(ids.tolist(), positives, windows, strict=True):
            for positive, score, window in zip(found.ids.tolist(), found.scores.tolist(), some, strict=True):
                for rank, (negative, reached) in enumerate(zip(window.ids.tolist(), window.scores.tolist(), strict=True), 1):
                    yield anchor, positive, rank, negative, score, reached

    def mine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        for whole in batches:
            for start in range(0, len(whole), _ANCHORS):
                batch = whole.slice(start, _ANCHORS)
                found = list(answers(batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["v"], width)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found, strict=True), kinds, strict=True)],
                                                     ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    anchors = rows.where("asks").drop("asks")
    tasks = max(spark.sparkContext.defaultParallelism, -(-anchors.count() // _ANCHORS))
    return anchors.repartition(tasks).mapInArrow(mine, schema)
