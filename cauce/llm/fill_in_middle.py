"""Fill-in-the-middle training texts by rotating parts of a text in place.

A text is cut into prefix, middle and suffix, each behind a sentinel of its
own. Exchanging neighbouring parts moves the middle to the end, where a model
learns to write it from both sides. Two parts change places by three
reversals: each part by itself, then both together. The same exchange, found
again from the sentinels, leads back to the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cauce.llm.batches import by_text_size


@dataclass(frozen=True)
class FillInMiddle:
    """``percent`` of the texts are rearranged, of those ``suffix_first`` percent
    as suffix, prefix, middle (``spm``), the rest as prefix, suffix, middle
    (``psm``). Choices and cuts follow from ``seed`` and the document's key."""

    seed: int = 1
    percent: int = 90
    suffix_first: int = 20
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = (self.prefix, self.suffix, self.middle)
        overlap = any(a.endswith(b[:k]) for a, b in product(marks, marks) for k in range(1, len(b)))
        if not all(marks) or overlap or sum(a in b for a, b in product(marks, marks)) > len(marks):
            raise ValueError("sentinels must not be empty, overlap or hold one another")


def exchange(data: bytearray, start: int, cut: int, end: int) -> None:
    """Let ``data[start:cut]`` and ``data[cut:end]`` change places."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def rearrange(text: str, key: int | None, rule: FillInMiddle = FillInMiddle()) -> tuple[bytes, str, int | None, int | None]:
    """The training text in UTF-8, its form, and the characters of prefix and middle.

    A text that is empty or holds a sentinel stays as it is (``plain``)."""
    digest = hashlib.sha256(f"{rule.seed}:{'' if key is None else key}".encode()).digest()
    one, other, rearranged, first = (int.from_bytes(digest[k : k + 4]) for k in (0, 4, 8, 12))
    if not text or rearranged % 100 >= rule.percent or any(x in text for x in (rule.prefix, rule.suffix, rule.middle)):
        return text.encode(), "plain", None, None
    start, end = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    data = bytearray(text.encode())
    middle = len(text[:start].encode())
    suffix = middle + len(text[start:end].encode())
    for place, mark in ((suffix, rule.suffix), (middle, rule.middle), (0, rule.prefix)):
        data[place:place] = mark.encode()
    middle += len(rule.prefix.encode())
    suffix += len((rule.prefix + rule.middle).encode())
    form = "spm" if first % 100 < rule.suffix_first else "psm"
    exchange(data, 0 if form == "spm" else middle, suffix, len(data))
    return bytes(data), form, start, end - start


def restore(output: bytes, form: str, rule: FillInMiddle = FillInMiddle()) -> bytes:
    """The text, in UTF-8, from which ``rearrange`` made a training text."""
    if form == "plain":
        return output
    data = bytearray(output)
    prefix, suffix, middle = (x.encode() for x in (rule.prefix, rule.suffix, rule.middle))
    exchange(data, data.find(suffix), data.find(prefix if form == "spm" else middle), len(data))
    for mark in (suffix, middle, prefix):
        place = data.find(mark)
        del data[place : place + len(mark)]
    return bytes(data)


def fill_in_middle(docs: DataFrame, rule: FillInMiddle = FillInMiddle(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` (the key), ``n`` (characters of the text), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    A NULL text counts as empty and a NULL key as an empty one; empty texts are
    plain, with NULL for both lengths. Rows with one key are cut by the same
    numbers. An empty table gives no rows. Other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            texts = [x or "" for x in batch["text"].to_pylist()]
            outputs, forms, prefixes, middles = zip(*map(lambda x, k: rearrange(x, k, rule), texts, batch["doc_id"].to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(forms, pa.string()), pa.array(prefixes, pa.int64()),
                 pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_texts(rearranged: DataFrame, rule: FillInMiddle = FillInMiddle()) -> DataFrame:
    """Rows of ``fill_in_middle`` with ``restored``, the text rebuilt from ``output`` and ``form`` alone."""
    schema = StructType([*rearranged.schema, StructField("restored", StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "output"):
            texts = [restore(x, form, rule) for x, form in zip(batch["output"].cast(pa.binary()).to_pylist(), batch["form"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*batch.schema.names, "restored"])

    return rearranged.mapInArrow(run, schema)
