"""Concatenate-and-cut packing of documents into training sequences.

All documents, each closed by an end id, form one long stream of ids that is
cut every ``length`` ids. Two passes do this without a global sort or a
single task: the first encodes each input partition, notes where each
document starts in it and stores the ids; a running sum over one total per
partition then gives every partition its place in the stream; the second pass
cuts each document at the sequence borders it crosses. Only the very last
sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.llm.tokens import encoded, id_width, part_offsets, read_spec
from cauce.session import run_folder


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids.

    One row per piece: ``doc_id`` (the key), ``start`` (ids of its document
    before it), ``length``, ``doc_tokens`` (all ids of the document, end id
    included), ``sequence_id``, ``offset`` (place in the sequence) and
    ``token_ids`` (little-endian unsigned 32-bit integers). A document that
    crosses a border has a piece on either side. NULL and empty texts have the
    end id only; repeated rows and NULL keys are packed like any others; an
    empty table gives no pieces. Other columns are ignored. Order in the
    stream follows the input's partitions.
    """
    spark, spec = docs.sparkSession, read_spec(tokenizer)
    folder = run_folder(spark, "packing")
    encoded(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), spec, end_id).write.parquet(folder)
    stored = spark.read.parquet(folder)
    # One row per task of the first pass, so its size is bounded by their number.
    placed = stored.join(F.broadcast(part_offsets(stored)), "part").select(
        "id", (F.col("part_offset") + F.col("part_start")).alias("at"), "ids")
    width, kind = id_width(spec), docs.schema[key].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, start, ids, total, place = [], [], [], [], []
            for i, (at, raw) in enumerate(zip(batch["at"].to_pylist(), batch["ids"].to_pylist(), strict=True)):
                tokens = np.frombuffer(raw, width).astype("<u4")
                borders = [0, *range(length - at % length, len(tokens), length), len(tokens)]
                for a, b in zip(borders, borders[1:], strict=False):
                    rows.append(i)
                    start.append(a)
                    ids.append(tokens[a:b].tobytes())
                    total.append(len(tokens))
                    place.append(at + a)
            places = np.array(place, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(total, pa.int64()), pa.array(places // length), pa.array(places % length), pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])

    return placed.mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary")
