"""Documents that hold items of a benchmark.

The benchmark's items form an inverted index with BM25 weights, which goes to
every task in shards of bounded size. Spark computes the weights over the whole
benchmark, so they are the same in any shard. Each document is read in
overlapping passages, and each passage is a query. As in block-max WAND, the
index keeps the largest weight of a word in each block of items; a passage only
looks into the blocks whose sum of these could reach the threshold, so it finds
every item above it. An item's commonest words have no part in that sum: all of
them count as present. Words of an item that are found are then held against the
passage in their order, for the question and for the answer.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.session import stored

_WORDS = re.compile(r"\w+")
_BLOCK = 8  # items in a block
_SHARD_BYTES = 64 << 20  # of an index that is sent to the tasks
_TERM_BYTES, _WORD_BYTES = 160, 24  # that an index takes for a new word, and for each word of an item
_CELLS = 1 << 19  # words of passages that are looked up together
_SUMS = 1 << 20  # block maxima that are added up together


def _words(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


@dataclass(frozen=True)
class Overlap:
    """An item is found where a passage has the share ``score`` of the item's own BM25
    score and the share ``shingles`` of the ``words``-word shingles of its question and
    of its answer. An item without a separate answer ends in it: its last quarter."""

    score: float = 0.5
    words: int = 5
    shingles: float = 0.8


def _shingles(words: list[int], size: int) -> set[tuple[int, ...]]:
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


class Index:
    """Posting lists of items. Weights are shares of the score that an item has as its own query."""

    def __init__(self, rule: Overlap, longest: int):
        self.rule, self.longest, self.bytes = rule, longest, 0
        self.ids: list[object] = []
        self.terms: dict[str, int] = {}
        self.words, self.word_ends = array("i"), array("q", [0])  # of each item, in their order
        self.entries, self.weights, self.entry_ends = array("i"), array("f"), array("q", [0])  # of each item, every word once
        self.common = array("f")  # weight of an item's commonest words, which have no postings
        self.posted = array("b")

    def add(self, item: object, words: list[str], entries: list[str], weights: list[float]) -> None:
        """``entries``: the item's different words, the commonest first."""
        known = len(self.terms)
        self.ids.append(item)
        self.words.extend(self.terms.setdefault(word, len(self.terms)) for word in words)
        self.entries.extend(self.terms[word] for word in entries)
        shares = np.array(weights) / sum(weights)
        posted = np.cumsum(shares) > self.rule.score / 2
        self.weights.extend(shares.tolist())
        self.posted.extend(posted.tolist())
        self.common.append(float(shares[~posted].sum()))
        self.word_ends.append(len(self.words))
        self.entry_ends.append(len(self.entries))
        self.bytes += _TERM_BYTES * (len(self.terms) - known) + _WORD_BYTES * len(words)

    def close(self) -> Index:
        """Make the posting lists, after the last item."""
        for name in ("words", "word_ends", "entries", "weights", "entry_ends", "common"):
            setattr(self, name, np.array(getattr(self, name)))
        self.blocks = -(-len(self.ids) // _BLOCK)
        self.rest = np.maximum.reduceat(self.common, np.arange(0, len(self.ids), _BLOCK))
        self.owners = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.entry_ends))
        posted = np.array(self.posted, bool)
        place = self.entries[posted].astype(np.int64) * self.blocks + self.owners[posted] // _BLOCK
        order = np.argsort(place, kind="stable")
        place, first = np.unique(place[order], return_index=True)
        self.highest = np.maximum.reduceat(self.weights[posted][order], first)
        self.in_block = (place % self.blocks).astype(np.int32)
        self.lists = np.searchsorted(place // self.blocks, np.arange(len(self.terms) + 2))
        del self.posted, self.common
        return self

    def _candidates(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Rows of ``query`` and the blocks in which they could reach the threshold."""
        lengths = self.lists[query + 1] - self.lists[query]
        groups = np.cumsum(lengths.sum(1) + self.blocks) // _SUMS
        for rows in np.split(np.arange(len(query)), np.flatnonzero(np.diff(groups)) + 1):
            n, begin = lengths[rows].ravel(), self.lists[query[rows]].ravel()
            at = np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)
            cells = np.repeat(np.arange(len(rows)), lengths[rows].sum(1)) * self.blocks + self.in_block[at]
            bound = np.bincount(cells, self.highest[at], len(rows) * self.blocks).reshape(len(rows), -1) + self.rest
            for row, block in zip(*np.nonzero(bound >= self.rule.score - 1e-5), strict=True):
                yield int(rows[row]), int(block)

    def search(self, texts: list[str | None]) -> list[tuple[int, object, float]]:
        """For each item found in a text: the text's place in the list, the item and its best score."""
        best: dict[tuple[int, int], float] = {}
        half, rest, other = self.longest, np.arange(2 * self.longest), len(self.terms)
        words = [_words(x) for x in texts]
        places = [(i, start) for i, x in enumerate(words) for start in range(0, max(1, len(x) - half), half) if x]
        offsets = np.cumsum([0, *(len(x) for x in words)])
        ids = np.fromiter((self.terms.get(word, other) for x in words for word in x), np.int64, offsets[-1])
        present, together = np.zeros(other + 1, bool), max(1, _CELLS // len(rest))
        for first in range(0, len(places), together):
            some = places[first : first + together]
            start = np.array([offsets[i] + at for i, at in some])[:, None] + rest
            inside = start < np.array([offsets[i + 1] for i, _ in some])[:, None]
            query = np.sort(np.where(inside, ids[np.minimum(start, len(ids) - 1)], other), axis=1)
            query[:, 1:][query[:, 1:] == query[:, :-1]] = other  # a word counts once
            for row, block in self._candidates(query):
                low, high = block * _BLOCK, min(len(self.ids), (block + 1) * _BLOCK)
                own = slice(self.entry_ends[low], self.entry_ends[high])
                present[query[row]] = True
                present[other] = False
                scores = np.bincount(self.owners[own] - low, self.weights[own] * present[self.entries[own]])
                present[query[row]] = False
                for item in (np.flatnonzero(scores >= self.rule.score) + low).tolist():
                    i, at = some[row]
                    score = float(scores[item - low])
                    if score > best.get((i, item), 0) and self._overlaps(ids[offsets[i] + at : min(offsets[i] + at + 2 * half, offsets[i + 1])].tolist(), item):
                        best[i, item] = score
        return [(i, self.ids[item], score) for (i, item), score in best.items()]

    def _overlaps(self, passage: list[int], item: int) -> bool:
        words = self.words[self.word_ends[item] : self.word_ends[item + 1]].tolist()
        cut = len(words) - max(1, len(words) // 4)
        by_size: dict[int, set] = {}
        for part in (_shingles(words[:cut], self.rule.words), _shingles(words[cut:], self.rule.words)):
            size = len(next(iter(part), ()))
            own = by_size.setdefault(size, _shingles(passage, size))
            if len(part & own) < self.rule.shingles * len(part):
                return False
        return True


def _shards(items: DataFrame, rule: Overlap, k1: float = 1.2, b: float = 0.75) -> Iterator[Index]:
    """Indexes of bounded size that hold all items together. ``items``: ``item, text``."""
    split = items.select("item", F.udf(_words, "array<string>", useArrow=False)("text").alias("words"), F.monotonically_increasing_id().alias("row"))
    split = stored(split.where(F.size("words") > 0), "benchmark")
    total = split.agg(F.count(F.lit(1)).alias("items"), F.avg(F.size("words")).alias("mean"), F.max(F.size("words")).alias("longest")).first()
    if not total["items"]:
        return
    counts = split.select("row", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy("row", "length", "word").agg(F.count(F.lit(1)).alias("n"))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (total["items"] - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    weight = rarity * F.col("n") * (k1 + 1) / (F.col("n") + k1 * (1 - b + b * F.col("length") / total["mean"]))
    entries = counts.join(holding, "word").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("holding")).alias("order"), "word", weight.alias("weight")))).alias("entries"))
    index = Index(rule, total["longest"])
    for row in split.join(entries, "row").select("item", "words", "entries.word", "entries.weight").toLocalIterator():
        index.add(*row)
        if index.bytes >= _SHARD_BYTES:
            yield index.close()
            index = Index(rule, total["longest"])
    if index.ids:
        yield index.close()


def find_leaks(docs: DataFrame, items: DataFrame, rule: Overlap = Overlap(), key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id`` (the key), ``item_id`` and ``score`` of every item found in a document.

    Each document and item is listed once for each row of the documents. Items
    and documents that are NULL, empty or without words are never found. A
    benchmark of any size is indexed in shards, of which each reads the
    documents once. Other columns are ignored; an empty table gives no rows.
    """
    spark, found = docs.sparkSession, None
    kinds = docs.schema[key].dataType.simpleString(), items.schema[item].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double"
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    for shard in _shards(items.select(F.col(item).alias("item"), F.col(item_text).alias("text")), rule):
        index = spark.sparkContext.broadcast(shard)

        def search(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, len(whole), 500):
                    batch = whole.slice(start, 500)
                    hits = index.value.search(batch["text"].to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array([x[0] for x in hits], pa.int64())),
                         pa.array([x[1] for x in hits], pa.from_numpy_dtype(np.int64) if kinds[1] == "bigint" else None), pa.array([x[2] for x in hits], pa.float64())],
                        ["doc_id", "item_id", "score"])

        part = texts.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], schema) if found is None else found


def drop_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", **names) -> DataFrame:
    """The documents in which no item is found, with all columns; rows with a NULL key stay."""
    leaks = find_leaks(docs, items, key=key, **names).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs[key] == leaks["_leak"], "left_anti")
