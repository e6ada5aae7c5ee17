"""Text quality by gradient-boosted trees over statistics of each document.

Trees are grown level by level on histograms of binned statistics and kept as
flat arrays, one entry a node, so that a batch of documents walks down all of
them with a few numpy steps a level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.llm.memory import free
from cauce.session import run_folder

_MARKS = (b"!", b"?", b".", b",", b"|", b"#$%&*", b"<>{}[]=", b"/\\:@", b"-_", b"\"'")


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text; all zero for one that is NULL or empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    if not raw:
        return [0.0] * (22 + len(_MARKS))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines, size = raw.lower().split(), raw.split(b"\n"), len(raw)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    share = counts[counts > 0] / size
    lengths = np.array([len(x) for x in words] or [0])
    ends = np.array([len(x) for x in lines])
    pairs = set(zip(words, words[1:], strict=False))
    return [
        np.log1p(size), np.log1p(len(words)), np.log1p(len(lines)), upper / size, lower / size, digits / size, counts[128:].sum() / size,
        counts[:32].sum() / size, counts[32] / size, upper / max(1, upper + lower), -(share * np.log2(share)).sum(), share.max(),
        lengths.mean(), lengths.std(), lengths.max(), len(set(words)) / max(1, len(words)), len(pairs) / max(1, len(words) - 1),
        sum(x.isalpha() for x in words) / max(1, len(words)), np.log1p(ends.mean()), np.log1p(ends.max()), len(set(lines)) / len(lines),
        (ends == 0).mean(), *(counts[list(x)].sum() / size for x in _MARKS),
    ]


@dataclass(frozen=True)
class Trees:
    """A boosted model. A node's children are at ``child`` and ``child + 1``; a leaf is its own child."""

    start: float
    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Of label 1, for each row of statistics."""
        at, rows = np.tile(self.roots, (len(x), 1)), np.arange(len(x))[:, None]
        for _ in range(self.depth):
            right = x[rows, self.feature[at]] > self.limit[at]
            at = np.where(self.child[at] == at, at, self.child[at] + right)
        return 1 / (1 + np.exp(-(self.start + self.value[at].sum(1))))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: float = 5.0, ridge: float = 1.0) -> Trees:
    """Learn labels 0 and 1 by logistic loss. ``least``: rows on either side of a split; without rows every score is 0.5."""
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) if len(column) else np.zeros(1) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1) if len(x) else np.zeros(x.shape, np.int64)
    wide, columns = binned + np.arange(x.shape[1]) * bins, x.shape[1]
    roots, feature, limit, child, value = [], [], [], [], []
    raw = np.full(len(y), start)

    def leaf() -> int:
        feature.append(0)
        limit.append(0.0)
        child.append(len(child))
        value.append(0.0)
        return len(child) - 1

    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-raw))
        slope, bend = y - p, p * (1 - p)
        roots.append(leaf())
        at = np.full(len(y), roots[-1])
        level = [roots[-1]]
        for deep in range(depth + 1):
            following = []
            for node in level:
                rows = np.flatnonzero(at == node)
                g, h = slope[rows].sum(), bend[rows].sum()
                value[node] = rate * g / (h + ridge)
                if deep == depth or len(rows) < 2 * least:
                    continue
                flat = wide[rows].ravel()
                left_g, left_h, left_n = (np.bincount(flat, None if w is None else np.repeat(w, columns), columns * bins).reshape(columns, bins).cumsum(1)
                                          for w in (slope[rows], bend[rows], None))
                gain = left_g**2 / (left_h + ridge) + (g - left_g) ** 2 / (h - left_h + ridge) - g**2 / (h + ridge)
                gain[(left_n < least) | (len(rows) - left_n < least)] = 0
                best = int(gain.argmax())
                if gain.flat[best] <= 1e-6:
                    continue
                f, cut = divmod(best, bins)
                feature[node], limit[node], value[node] = f, float(cuts[f][cut]), 0.0
                child[node] = leaf()
                leaf()
                at[rows] = child[node] + (binned[rows, f] > cut)
                following += [child[node], child[node] + 1]
            level = following
        raw += np.array(value)[at]
    return Trees(start, np.array(roots, np.int64), np.array(feature, np.int64), np.array(limit), np.array(child, np.int64), np.array(value), depth)


def score_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, folds: int = 3, held_out: int = 1, key: str = "doc_id",
                  text: str = "text", label: str = "quality") -> DataFrame:
    """``doc_id`` (the key), ``held_out``, ``score`` (0 to 1, higher for better
    texts) and ``predicted`` (1 from 0.5 on) of every row.

    The model learns from labelled documents outside the fold ``held_out``
    (checksum of the key modulo ``folds``); of more than ``most_rows`` it takes
    those with the smallest hash of the key. Only the text's statistics are its
    inputs. Labels other than 0 and 1 and rows with a NULL key teach nothing;
    with one kind of label left, or none, all scores are the same. NULL and
    empty texts are scored like any others. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "quality")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([statistics(x) for x in batch["text"].to_pylist()], pa.list_(pa.float64()))], ["doc_id", "x"])

    kind = docs.schema[key].dataType.simpleString()
    docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(measure, f"doc_id {kind}, x array<double>").write.parquet(folder)
    measured = spark.read.parquet(folder).withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out, F.lit(False)))
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("doc_id"), F.col(label).cast("int").alias("y"))
    learnable = measured.where(~F.col("held_out")).join(known, "doc_id").withColumn("hash", F.xxhash64("doc_id"))
    # Counts per range of hashes tell where the smallest ones end; without that limit every partition would send most_rows rows.
    part = F.shiftright("hash", 48)
    sizes = learnable.groupBy(part.alias("part")).count().orderBy("part").collect()
    end = int(np.searchsorted(np.cumsum([row["count"] for row in sizes]), most_rows))
    near = learnable.where(part <= sizes[end]["part"]) if end < len(sizes) else learnable
    sample = near.orderBy("hash", "doc_id", "y").limit(most_rows).select("x", "y").collect()
    x = np.array([row["x"] for row in sample]).reshape(-1, len(statistics(None)))
    model = spark.sparkContext.broadcast(fit(x, np.array([row["y"] for row in sample], float)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.value.probability(batch["x"].flatten().to_numpy().reshape(len(batch), -1)) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             ["doc_id", "held_out", "score", "predicted"])

    return measured.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double, predicted int")
