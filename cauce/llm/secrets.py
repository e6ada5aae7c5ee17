"""Secrets in texts: credential patterns, and random strings told from identifiers by Markov models.

Three patterns find secrets that say what they are. They also label samples:
what they find is random, all other long strings of the corpus are ordinary.
Two character models, one of each kind, are counted over all samples. A string
that the patterns missed is a secret if its characters follow one another far
more as in random strings than as in ordinary ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.llm.batches import by_text_size

#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(rb"[0-9a-f]{16,}")
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_LEAST_ASSIGNED = 12

#: Characters of keys and identifiers; every other one ends a string.
_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SIZE = len(_ALPHABET)
_LETTERS = 52  # at the front of the alphabet
_FOREIGN, _BREAK = _SIZE, _SIZE + 1  # part of a letter outside ASCII; anything else
_CODES = np.full(256, _BREAK, np.uint8)
_CODES[128:] = _FOREIGN
_CODES[list(_ALPHABET)] = np.arange(_SIZE)


def pattern_spans(raw: bytes) -> list[tuple[int, int, int]]:
    """Kind (place in ``KINDS``), start and end in bytes of whatever the three patterns find."""
    lower = raw.lower()
    named = any(x in lower for x in _NAMES)  # far quicker than the pattern, and most texts have no name
    assigned = [(0, *m.span()) for m in _ASSIGN.finditer(raw) if len(m[2]) >= _LEAST_ASSIGNED] if named else []
    return assigned + [(kind, *m.span()) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(raw)]


def strings(raw: bytes, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of a text's bytes, and starts and ends of its strings: longest runs
    of ``least`` or more characters of the alphabet with a letter among them.
    Words that go on with a letter outside ASCII are none."""
    codes = _CODES[np.frombuffer(raw, np.uint8)]
    edges = np.flatnonzero(np.diff(codes == _BREAK, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    starts, ends = starts[long], ends[long]
    good = [bool((x := codes[a:b]).max() < _FOREIGN and x.min() < _LETTERS) for a, b in zip(starts, ends, strict=True)]
    return codes, starts[good], ends[good]


def _pairs(codes: np.ndarray) -> np.ndarray:
    return codes[:-1].astype(np.int64) * _SIZE + codes[1:]


@dataclass(frozen=True)
class CharacterModels:
    """``ratio[a * size + b]``: log-likelihood ratio of character ``b`` after ``a``, random against ordinary."""

    ratio: np.ndarray

    def score(self, codes: np.ndarray) -> float:
        return float(self.ratio[_pairs(codes)].sum())


def train(samples: DataFrame, text: str = "text", label: str = "random") -> CharacterModels:
    """Models of labelled strings: ``random`` (boolean) and ``text``.

    Each task counts pairs of characters, so that a few thousand sums reach the
    driver whatever the number of samples. What rarely or never follows a
    character is as likely as it is anywhere in samples of the kind; without
    samples of a kind its model finds all characters equally likely. Samples with a NULL take no part."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, _SIZE * _SIZE), np.int64)
        for batch in batches:
            for value, kind in zip(batch["text"].to_pylist(), batch["random"].to_pylist(), strict=True):
                codes = _CODES[np.frombuffer(value.encode(), np.uint8)]
                if len(codes) > 1 and codes.max() < _SIZE:
                    np.add.at(sums[int(kind)], _pairs(codes), 1)
        kinds, pairs = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(pairs), pa.array(sums[kinds, pairs])], ["kind", "pair", "n"])

    rows = samples.select(F.col(text).alias("text"), F.col(label).alias("random")).dropna()
    found = rows.mapInArrow(count, "kind long, pair long, n long").groupBy("kind", "pair").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros((2, _SIZE, _SIZE))
    for row in found:
        counts[row["kind"]].flat[row["pair"]] = row["n"]
    single = counts.sum(1, keepdims=True) + 1
    single /= single.sum(2, keepdims=True)
    chances = np.log((counts + _SIZE * single) / (counts.sum(2, keepdims=True) + _SIZE))
    return CharacterModels((chances[1] - chances[0]).ravel())


def labelled_strings(docs: DataFrame, text: str = "text", least: int = 12) -> DataFrame:
    """Every string of at least ``least`` characters in every text: ``text`` and
    ``random``, which says that the patterns found it or part of it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            values, labels = [], []
            for value in batch["text"].to_pylist():
                raw = (value or "").encode()
                _, starts, ends = strings(raw, least)
                if len(starts):
                    labels += _touched(starts, ends, pattern_spans(raw)).tolist()
                    values += [raw[a:b].decode() for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array(labels, pa.bool_())], ["text", "random"])

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "text string, random boolean")


def _touched(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of the strings share a byte with a span."""
    touched = np.zeros(len(starts), bool)
    for _, start, end in spans:
        touched[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end, "left")] = True
    return touched


def find_secrets(docs: DataFrame, models: CharacterModels, least: int = 12, odds: float = 12.0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` (the key) and ``spans`` of every row: an array of ``kind``,
    ``start`` and ``end`` in characters, by start and then in the order of ``KINDS``.

    The patterns' spans cover the whole match, name and value. ``random`` spans
    are strings of ``least`` or more characters that share none with those, and
    whose log-likelihood ratio is over ``odds``: e^12 outweighs one secret
    among 160,000 strings. NULL and empty texts have no spans; a NULL key stays
    NULL. An empty table gives no rows. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def spans_of(value: str) -> list[dict]:
        raw = value.encode()
        spans = pattern_spans(raw)
        codes, starts, ends = strings(raw, least)
        for a, b, known in zip(starts.tolist(), ends.tolist(), _touched(starts, ends, spans), strict=True):
            if not known and shared.value.score(codes[a:b]) > odds:
                spans.append((3, a, b))
        if spans and not raw.isascii():
            # A character begins at every byte that doesn't continue one.
            before = np.append(0, np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80))
            spans = [(kind, int(before[a]), int(before[b])) for kind, a, b in spans]
        return [{"kind": KINDS[kind], "start": a, "end": b} for kind, a, b in sorted(spans, key=lambda x: (x[1], x[0], x[2]))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in by_text_size(batches):
            found = [spans_of(x or "") for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, spans array<struct<kind string, start long, end long>>")
