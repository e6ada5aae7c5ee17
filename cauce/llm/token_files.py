"""Compressed files of token ids.

Documents are encoded, ordered by id over all files, and written as blocks:

    file    magic, then blocks up to the end of the file
    block   header: documents, ids, lanes, vocabulary, payload bytes, CRC-32 of the payload
            payload: a NULL mark, the 64-bit key and the 32-bit length of each document,
            the words in each lane, and the lanes of the range coder

A block holds whole documents, starts with an empty model and is checked
before it is decoded, so any block can be read by itself and damage stays in
one. All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauce.llm import range_coder
from cauce.llm.files import create, each_in_own_task, read
from cauce.llm.tokens import encoded, encoder, read_spec
from cauce.session import run_folder

_MAGIC = b"TOKENS01"
_HEADER = struct.Struct("<6I")


def write_block(keys: list[int | None], ids: list[np.ndarray], vocabulary: int) -> bytes:
    """One block with the ids of some documents."""
    stream = np.concatenate(ids)
    words, used = range_coder.encode(stream, vocabulary)
    payload = b"".join([bytes(k is None for k in keys), np.array([k or 0 for k in keys], "<i8").tobytes(),
                        np.array([len(x) for x in ids], "<u4").tobytes(), used.astype("<u4").tobytes(), words.astype("<u4").tobytes()])
    return _HEADER.pack(len(keys), len(stream), len(used), vocabulary, len(payload), zlib.crc32(payload)) + payload


def read_blocks(stream: pa.NativeFile) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Keys and ids of the documents of each block; ValueError where the file is damaged."""
    if stream.read(len(_MAGIC)) != _MAGIC:
        raise ValueError("not a file of token ids")
    while header := stream.read(_HEADER.size):
        if len(header) < _HEADER.size:
            raise ValueError("the file ends inside a header")
        n, total, lanes, vocabulary, size, crc = _HEADER.unpack(header)
        payload = stream.read(size)
        if len(payload) != size or zlib.crc32(payload) != crc:
            raise ValueError("a block is damaged")
        keys = np.frombuffer(payload, "<i8", n, n)
        lengths = np.frombuffer(payload, "<u4", n, 9 * n)
        used = np.frombuffer(payload, "<u4", lanes, 13 * n)
        ids = range_coder.decode(np.frombuffer(payload, "<u4", -1, 13 * n + 4 * lanes), used, total, vocabulary)
        yield [None if empty else int(k) for empty, k in zip(payload[:n], keys, strict=True)], np.split(ids, np.cumsum(lengths.astype(np.int64))[:-1])


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, key: str = "doc_id", text: str = "text",
                      block_ids: int = 1 << 20) -> DataFrame:
    """Write the ids of all documents, each closed by ``end_id``, in ascending order of their key.

    Returns the manifest, also stored as Parquet in ``folder``: ``part`` (the
    files' order), ``path``, ``documents`` and ``ids``. A block is closed once
    it has ``block_ids`` ids. The key is an integer; NULL keys come first, rows
    of one key in the order of their texts' checksums. NULL and empty texts have
    the end id only. An empty table gives no files. Other columns are ignored.
    """
    spark, spec = docs.sparkSession, read_spec(tokenizer)
    vocabulary, width = max(encoder(spec).tokenizer.get_vocab_size(), end_id + 1), encoder(spec).dtype
    encoded(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), spec, end_id).write.parquet(f"{folder}/ids")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        path, out, documents, total = "", None, 0, 0
        keys, ids, held = [], [], 0

        def close() -> None:
            nonlocal keys, ids, held
            out.write(write_block(keys, ids, vocabulary))
            keys, ids, held = [], [], 0

        for batch in batches:
            for k, raw in zip(batch["id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if out is None:
                    path, out = create(f"{folder}/files", ".tokens")
                    out.write(_MAGIC)
                keys.append(k)
                ids.append(np.frombuffer(raw, width))
                documents, total, held = documents + 1, total + len(ids[-1]), held + len(ids[-1])
                if held >= block_ids:
                    close()
        if out is not None:
            if keys:
                close()
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "path": path, "documents": documents, "ids": total}])

    ordered = spark.read.parquet(f"{folder}/ids").select("id", "ids").repartitionByRange("id").sortWithinPartitions("id", F.crc32("ids"))
    ordered.mapInArrow(write, "part long, path string, documents long, ids long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``token_ids`` (little-endian unsigned
    32-bit integers, end id included)."""
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = each_in_own_task(manifest.select("path", F.coalesce(before, F.lit(0)).alias("start")))

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with read(path) as stream:
                    for keys, ids in read_blocks(stream):
                        sizes = np.array([len(x) for x in ids], np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys, pa.int64()), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes),
                             pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())], ["doc_id", "start", "n_tokens", "token_ids"])
                        start += int(sizes.sum())

    return placed.mapInArrow(load, "doc_id long, start long, n_tokens long, token_ids binary")


def token_file_round_trip(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the documents to a new folder in the shared one and read them back."""
    return read_token_files(write_token_files(docs, tokenizer, end_id, run_folder(docs.sparkSession, "token-files")))
