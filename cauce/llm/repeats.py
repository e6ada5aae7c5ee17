"""Removal of long strings that occur more than once, by blockwise suffix sorting.

Two equal strings of ``length`` bytes are neighbours in a suffix array. Sorting
every suffix of a corpus would move many times its size, so the work is split
by a cover sample, as in difference-cover construction (Burkhardt and
Kärkkäinen 2003). The cover is content-defined (a string synchronizing set,
Kempa and Kociumaka 2019): of all 50-byte strings in a window of ``length``
bytes the one with the smallest hash is sampled. Equal windows thus have a
sampled position at the same distance from their starts, and one byte in about
75 is sampled instead of one in eleven.

1. Windows that share a sampled position form one run. The string it spans and
   the sampled string name the run; names are counted over the corpus.
2. A run whose name occurs again repeats as a whole. These ranks settle the
   long ties, such as copies of documents, without a look at their bytes.
3. The sampled string is also the run's suffix bucket. Where a bucket has
   different runs, one of each is sent there, and the suffixes of some buckets
   at a time are sorted to depth ``length`` by prefix doubling.
4. What repeats is joined back to all runs, and each document drops the bytes.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.session import run_folder

_SAMPLED = 50  # bytes of a sampled string
_PIECE = 1 << 20  # windows of a text that are looked at together
_BLOCK = 1 << 21  # bytes of runs whose suffixes are sorted together
#: Different runs in a bucket beyond which its suffixes are counted one by one instead.
_CROWD = 20_000
_HIGH = np.uint64(0xFFFFFFFF00000000)


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 to the 64."""
    base = 0x9E3779B97F4A7C15
    out = []
    for x in (base, pow(base, -1, 1 << 64)):
        values = np.full(size, x, np.uint64)
        values[0] = 1
        out.append(np.multiply.accumulate(values))
    return out[0], out[1]


def runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first window of each run, and the hash of the string sampled in it."""
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    up, down = _powers(_PIECE + length)
    starts, buckets = [], []
    for begin in range(0, len(text) - length + 1, _PIECE):
        piece = np.frombuffer(text, np.uint8)[begin : begin + _PIECE + length - 1].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece * up[: len(piece)])])
        hashes = (sums[_SAMPLED:] - sums[:-_SAMPLED]) * down[: len(piece) - _SAMPLED + 1]
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        # The smallest hash in each window, the first of equal ones: minima over spans that double.
        least, span, width = hashes & _HIGH | np.arange(len(hashes), dtype=np.uint64), 1, length - _SAMPLED + 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        count = len(piece) - length + 1
        least = np.minimum(least[:count], least[width - span : width - span + count])
        sampled = (least & ~_HIGH).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(sampled)) + 1])
        starts.append(first + begin)
        buckets.append(hashes[sampled[first]].view(np.int64))
    return np.concatenate(starts), np.concatenate(buckets)


def repeated_suffixes(strings: list[bytes], length: int) -> np.ndarray:
    """Of every suffix with ``length`` bytes or more, in order: does another one start with the same ``length`` bytes?"""
    text = np.frombuffer(b"".join(strings) + bytes(length), np.uint8)
    rank, depth = text[:-7].astype(np.uint64), 8
    for k in range(1, 8):
        rank = rank << np.uint64(8) | text[k : len(text) - 7 + k]
    rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    while depth < length:
        step = min(depth, length - depth)
        rank = np.unique(rank[:-step] << np.uint64(32) | rank[step:], return_inverse=True)[1].astype(np.uint64)
        depth += step
    sizes = np.array([len(x) for x in strings])
    ends = np.repeat(np.cumsum(sizes), sizes)
    inside = rank[: len(ends)][np.arange(len(ends)) + length <= ends].astype(np.int64)
    return np.bincount(inside)[inside] > 1


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - 1


def _sort_buckets(rows: DataFrame, length: int) -> DataFrame:
    """The repeated windows of runs. ``rows``: ``bucket, name, string``, with a bucket's rows next to each other."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def settle() -> pa.RecordBatch:
            flags = repeated_suffixes([x[2] for x in held], length)
            ends = np.cumsum([len(x[2]) - length + 1 for x in held])
            found = [(x[0], x[1], *(y.tolist() for y in _spans(part))) for x, part in zip(held, np.split(flags, ends[:-1]), strict=True) if part.any()]
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], kind) for k, kind in enumerate(
                (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))], ["bucket", "name", "low", "high"])

        for batch in batches:
            for row in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if size >= _BLOCK and row[0] != held[-1][0]:
                    yield settle()
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield settle()

    return rows.select("bucket", "name", "string").mapInArrow(run, "bucket long, name long, low array<int>, high array<int>")


def _count_suffixes(rows: DataFrame, length: int) -> DataFrame:
    """As ``_sort_buckets``, for buckets of any size: equal windows are counted by their digests."""
    windows = rows.select("bucket", "name", "string", F.explode(F.sequence(F.lit(0), F.octet_length("string") - length)).alias("at")).select(
        "bucket", "name", "at", F.unhex(F.sha2(F.substring("string", F.col("at") + 1, F.lit(length)), 256)).alias("digest"))
    again = windows.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    at = F.sort_array(F.collect_list("at"))
    return windows.join(again, "digest").groupBy("bucket", "name").agg(at.alias("low"), at.alias("high"))


def remove_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Returns of every row ``doc_id`` (the key), ``n_bytes``, ``n_removed``,
    ``n_spans`` (stretches removed), ``kept`` (the bytes that are left, NULL
    where nothing was removed) and ``kept_sha256``. Strings don't cross texts
    but may repeat in one, also with overlap, and are judged on the input. A
    removal may cut a character, so ``kept`` is binary. NULL and shorter
    texts lose nothing. Repeated rows repeat each
    other; NULL keys are kept; an empty table gives no rows. Other columns are
    ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeats")
    content = F.encode(F.coalesce(text, F.lit("")), "utf-8")
    texts = docs.select(F.col(key).alias("doc_id"), content.alias("content")).withColumn("digest", F.unhex(F.sha2("content", 256)))

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            found = []
            for digest, content in zip(batch["digest"].to_pylist(), batch["content"].to_pylist(), strict=True):
                starts, buckets = runs(content, length)
                ends = np.append(starts[1:], len(content) - length + 1)
                names = [xxhash.xxh3_64_intdigest(content[a : b + length - 1]) - (1 << 63) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                found.append((number, digest, starts.astype(np.int32), (ends - starts).astype(np.int32), buckets, np.array(names, np.int64)))
                number += 1
            lists = [pa.ListArray.from_arrays(np.cumsum([0, *(len(x[2]) for x in found)]).astype(np.int32), pa.array(np.concatenate([x[k] for x in found]))) for k in range(2, 6)]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.binary()), *lists],
                                             ["text_id", "digest", "start", "windows", "bucket", "name"])

    long = texts.where(F.octet_length("content") >= length)
    sampled = stored("runs", long.select("digest", "content").mapInArrow(
        find, "text_id long, digest binary, start array<int>, windows array<int>, bucket array<long>, name array<long>"))
    each = sampled.select("text_id", F.inline(F.arrays_zip("start", "windows", "bucket", "name")))

    names = each.groupBy("bucket", "name").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("text_id", "start", "windows")).alias("one"))
    names = stored("names", names)
    shared = names.groupBy("bucket").agg(F.count(F.lit(1)).alias("different")).where("different > 1")
    unsettled = names.join(shared, "bucket").select("bucket", "name", "different", "one.*")
    wanted = unsettled.groupBy("text_id").agg(F.collect_list(F.struct("bucket", "name", "different", "start", "windows")).alias("wanted")).join(
        sampled.select("text_id", "digest"), "text_id").groupBy("digest").agg(F.flatten(F.collect_list("wanted")).alias("wanted"))
    # One text of each digest; grouping combines copies before they are moved.
    distinct = long.groupBy("digest").agg(F.first("content").alias("content"))
    strings = stored("strings", distinct.join(wanted, "digest").select("content", F.explode("wanted").alias("w")).select(
        "w.bucket", "w.name", "w.different", F.substring("content", F.col("w.start") + 1, F.col("w.windows") + length - 1).alias("string")))

    ordered = strings.where(F.col("different") <= _CROWD).repartition("bucket").sortWithinPartitions("bucket")
    partly = _sort_buckets(ordered, length).unionByName(_count_suffixes(strings.where(F.col("different") > _CROWD), length))
    whole = names.where("n > 1").select("bucket", "name")
    repeats = stored("repeats", whole.select("*", F.lit(None).cast("array<int>").alias("low"), F.lit(None).cast("array<int>").alias("high")).unionByName(
        partly.join(whole, ["bucket", "name"], "left_anti")))

    # Windows of each text that repeat, as (first, last); a whole run where no part is named.
    parts = F.when(F.col("low").isNull(), F.array(F.struct(F.col("start").alias("a"), (F.col("start") + F.col("windows") - 1).alias("b")))).otherwise(
        F.transform(F.arrays_zip("low", "high"), lambda x: F.struct((F.col("start") + x["low"]).alias("a"), (F.col("start") + x["high"]).alias("b"))))
    marked = each.join(repeats, ["bucket", "name"]).select("text_id", parts.alias("parts")).groupBy("text_id").agg(
        F.array_sort(F.flatten(F.collect_list("parts"))).alias("parts"))
    spans = marked.join(sampled.select("text_id", "digest"), "text_id").groupBy("digest").agg(F.first("parts").alias("parts"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for digest, content, parts in zip(batch["digest"].to_pylist(), batch["content"].to_pylist(), batch["parts"].to_pylist(), strict=True):
                kept, end, removed, n = [], 0, 0, 0
                for part in parts:
                    if part["a"] > end or not n:
                        kept.append(content[end : part["a"]])
                        n, end = n + 1, part["a"]
                    removed += max(0, part["b"] + length - end)
                    end = max(end, part["b"] + length)
                rest = b"".join([*kept, content[end:]])
                rows.append({"digest": digest, "n_removed": removed, "n_spans": n, "kept": rest, "kept_sha256": hashlib.sha256(rest).hexdigest()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("digest", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())]))

    results = stored("results", distinct.join(spans, "digest").select("digest", "content", "parts").mapInArrow(
        cut, "digest binary, n_removed long, n_spans long, kept binary, kept_sha256 string"))
    return texts.select("doc_id", "digest", F.octet_length("content").cast("long").alias("n_bytes")).join(results, "digest", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        "kept", F.coalesce("kept_sha256", F.lower(F.hex("digest"))).alias("kept_sha256"))
