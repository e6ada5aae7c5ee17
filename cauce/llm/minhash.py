"""Near-duplicate groups of documents by b-bit MinHash.

1. Each text becomes a set of word shingles, of which a task keeps a sketch:
   band keys, and the low bits of every minimum packed into one signature.
2. Documents with equal sets are one class with one representative.
3. Representatives that share a band key may be linked. Chains of such
   candidates split the corpus into small candidate groups; whatever is truly
   linked lies in one group.
4. Within a group, bit counts of the signatures estimate each similarity, and
   pairs that may reach the threshold are confirmed on their full sets. The
   search walks from linked document to linked document and leaves out pairs
   that are already connected, so a group of thousands of copies needs about
   one comparison a member.
5. Confirmed links chain to the final components.

A group that is too large for one task is dealt into blocks. One member
visits all blocks and connects nearly everything; then each member outside the
group's largest component visits all blocks too. No link can be missed by
this, as two members of one component need no link of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.llm.memory import free
from cauce.operators.components import component_labels
from cauce.session import run_folder

_BITS = 4  # kept of each minimum
_FOLD = np.uint64(0x1111111111111111)
#: Shingles of the members that one task compares at a time.
_BLOCK_SHINGLES = 2_000_000


@dataclass(frozen=True)
class NearCopies:
    """What counts as a near copy: ``100 * common >= percent * all`` distinct
    shingles of ``words`` words. 25 bands of 5 minima miss a pair at 85 percent
    with a chance below one in a million, at 80 percent one in twenty thousand."""

    words: int = 5
    percent: int = 80
    bands: int = 25
    rows: int = 5


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Distinct 64-bit hashes of a text's shingles, sorted.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer words is one shingle; one without words has none."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    if not size:
        return hashes
    value = np.full(len(found) - size + 1, size, np.uint64)
    for k in range(size):
        value = (value ^ hashes[k : len(found) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return np.unique(value)


def _sketches(docs: DataFrame, rule: NearCopies) -> DataFrame:
    """``id, n_shingles, equal`` (digest of the set), ``bands`` and ``signature`` of every document."""
    minima = rule.bands * rule.rows
    random = np.random.default_rng(20)
    flips = random.integers(0, 1 << 63, minima, np.uint64)
    factors = random.integers(0, 1 << 63, minima, np.uint64) | np.uint64(1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free()
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                sets = [shingle_set(x, rule.words) for x in batch["text"].to_pylist()]
                sizes = np.array([len(x) for x in sets])
                full = np.flatnonzero(sizes)
                least = np.zeros((len(sets), minima), np.uint64)
                if len(full):
                    together, starts = np.concatenate([sets[i] for i in full]), np.cumsum(sizes[full]) - sizes[full]
                    for k in range(minima):
                        least[full, k] = np.minimum.reduceat((together ^ flips[k]) * factors[k], starts)
                bands = [[xxhash.xxh3_64_intdigest(row[b * rule.rows : (b + 1) * rule.rows].tobytes(), b) - (1 << 63) for b in range(rule.bands)] if n else []
                         for row, n in zip(least, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(sizes.astype(np.int64)), pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array([x.tobytes() for x in _packed(least)], pa.binary())],
                    ["id", "n_shingles", "equal", "bands", "signature"])

    return docs.mapInArrow(run, "id long, n_shingles long, equal binary, bands array<long>, signature binary")


def _candidates(ones: DataFrame) -> DataFrame:
    """Pairs ``a, b``: each document and the smallest one that shares a band key with it.

    The planner guesses the size of exploded arrays from the file's, many times
    too low. The hint keeps it from collecting all band keys for a broadcast."""
    keyed = ones.select("id", F.explode("bands").alias("band"))
    hubs = keyed.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.join(hubs.hint("merge"), "band").select(F.col("id").alias("a"), F.col("hub").alias("b"))


def _packed(least: np.ndarray) -> np.ndarray:
    """The low bits of each row's minima in 64-bit words; unused places hold zeros in every row."""
    per_word = 64 // _BITS
    wide = np.zeros((len(least), -(-least.shape[1] // per_word), per_word), np.uint64)
    wide.reshape(len(least), -1)[:, : least.shape[1]] = (least >> np.uint64(24)) & np.uint64((1 << _BITS) - 1)
    return np.bitwise_or.reduce(wide << (np.arange(per_word, dtype=np.uint64) * np.uint64(_BITS)), axis=2)


def similarity(one: np.ndarray, others: np.ndarray, minima: int) -> np.ndarray:
    """Estimated Jaccard similarity of a signature to others, from the places
    whose bits all agree, less what agrees by chance."""
    differ = one ^ others
    differ |= differ >> np.uint64(1)
    differ |= differ >> np.uint64(2)
    agree = 1 - np.bitwise_count(differ & _FOLD).sum(1) / minima
    chance = 0.5**_BITS
    return (agree - chance) / (1 - chance)


def confirmed_links(sets: list[np.ndarray], signatures: np.ndarray, visitor: np.ndarray, only_visitors: bool, rule: NearCopies) -> list[tuple[int, int]]:
    """Links that connect whatever is connected among these documents.

    ``only_visitors``: leave out pairs without a visitor. Pairs whose estimate
    lies five standard deviations below the threshold are not looked at."""
    minima = rule.bands * rule.rows
    share = rule.percent / 100
    floor = share - 5 * (share * (1 - share) / minima) ** 0.5 / (1 - 0.5**_BITS)
    known = np.concatenate(sets)
    known.sort()
    known = known[np.append(True, known[1:] != known[:-1])]
    sizes = np.array([len(x) for x in sets])
    parts = [np.searchsorted(known, x).astype(np.int32) for x in sets]
    mark = np.zeros(len(known), bool)
    waiting, links = np.ones(len(sets), bool), []
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first], queue = False, [first]
        while queue:
            one = queue.pop()
            near = np.flatnonzero(waiting & (visitor | visitor[one] | (not only_visitors)))
            near = near[similarity(signatures[one], signatures[near], minima) >= floor]
            if not len(near):
                continue
            mark[parts[one]] = True
            common = np.fromiter((np.count_nonzero(mark[parts[k]]) for k in near), np.int64, len(near))
            mark[parts[one]] = False
            linked = near[100 * common >= rule.percent * (sizes[one] + sizes[near] - common)]
            links += [(one, int(k)) for k in linked]
            waiting[linked] = False
            queue += linked.tolist()
    return links


def _links(rows: DataFrame, rule: NearCopies, only_visitors: bool) -> DataFrame:
    """Confirmed links ``a, b`` of every block. ``rows``: ``label, block, guests, visitor, id, text, signature``."""

    def run(table: pa.Table) -> pa.Table:
        free()
        ids = table["id"].to_numpy()
        words = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(len(ids), -1)
        links = confirmed_links([shingle_set(x.as_py(), rule.words) for x in table["text"]], words, table["visitor"].to_numpy(), only_visitors, rule)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})

    return rows.groupBy("label", "block", "guests").applyInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, rule: NearCopies = NearCopies(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` (the key), ``n_shingles``, ``component_id`` (smallest key that
    can be reached over links) and ``kept`` (it is the document's own) of every row.

    Texts without words (NULL ones too) are linked with nothing. The key is an
    integer; rows that share one are one document whose texts may each be
    linked, and each row is returned. Rows with a NULL key are linked with
    nothing, have a NULL component and are kept. An empty table gives no rows.
    Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-copies")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored("sketches", _sketches(texts, rule))
    linkable = sketches.where("n_shingles > 0 and id is not null")
    first = F.min_by(F.struct("id", "n_shingles", "bands", "signature"), "id").alias("first")
    ones = stored("representatives", linkable.groupBy("equal").agg(first).select("equal", "first.*"))
    same = linkable.select("id", "equal").join(ones.select("equal", F.col("id").alias("b")), "equal").where("id <> b").select(F.col("id").alias("a"), "b")

    candidates = component_labels(_candidates(ones))
    members = candidates.unionByName(candidates.select(F.col("label").alias("node"), "label").distinct()).withColumnRenamed("node", "id")
    sized = ones.select("id", "n_shingles", "signature").join(members, "id")
    groups = sized.groupBy("label").agg(F.ceil(F.sum("n_shingles") / _BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = stored("members", sized.join(groups, "label").join(texts, "id").select(
        "label", "id", "text", "signature", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("home")))

    # The group's smallest member visits every block.
    visits = F.when(F.col("id") == F.col("label"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("home"))
    links = stored("links", _links(placed.select("*", F.explode(visits).alias("block"), F.lit(0).alias("guests"), (F.col("id") == F.col("label")).alias("visitor")), rule, False))
    if placed.where("blocks > 1").head():
        links = links.unionByName(stored("more-links", _links(_second_visits(placed.where("blocks > 1"), links), rule, True)))
    labels = component_labels(links.unionByName(same)).withColumnRenamed("node", "id")
    return sketches.join(labels, "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("label", "id").alias("component_id"), F.coalesce(F.col("label") == F.col("id"), F.lit(True)).alias("kept"))


def _second_visits(placed: DataFrame, links: DataFrame) -> DataFrame:
    """Members outside their group's largest component, as visitors to all
    other blocks; those of one home block travel together."""
    found = placed.join(component_labels(links).withColumnRenamed("label", "part").withColumnRenamed("node", "id"), "id", "left").withColumn("part", F.coalesce("part", "id"))
    largest = found.groupBy("label", "part").count().groupBy("label").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    visitors = found.join(largest, "label").where("part <> largest").drop("part", "largest").withColumn("guests", F.col("home"))
    calls = visitors.select("label", "guests").distinct()
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    coming = visitors.withColumn("block", every).where("block <> home").withColumn("visitor", F.lit(True))
    residents = placed.join(calls, "label").where("guests <> home").withColumn("block", F.col("home")).withColumn("visitor", F.lit(False))
    return coming.unionByName(residents)
