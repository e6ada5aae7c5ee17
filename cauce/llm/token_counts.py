"""Token counts of whole texts, through a cache keyed by content.

The cache is a Parquet table of (content digest, tokenizer digest, count).
A run joins its texts to it by digest, encodes one text of each digest that
is missing, appends those counts, and joins them back to all documents. A
second run over a grown or repeated corpus only encodes what is new, and
another tokenizer file never reads the counts of the first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.tokens import encoder, read_spec, spec_digest

_CACHE = "digest binary, tokenizer string, n_tokens long"


def _cached(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """Counts stored for a tokenizer, one row per digest; none if nothing was stored yet."""
    try:
        stored = spark.read.schema(_CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], _CACHE)
    # Two runs at a time may both append a digest.
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` (the key), ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    Content is normalised only as far as it can't change a count: NULL becomes
    the empty text, which has no tokens. Repeated rows and NULL keys each keep
    a row; an empty table gives none; other columns are ignored. Special tokens
    are not added, and their strings inside a text are handled as the library
    does by default.
    """
    spark, spec = docs.sparkSession, read_spec(tokenizer)
    version, shared = spec_digest(spec), spark.sparkContext.broadcast(spec)
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.col(key).alias("doc_id"), content.alias("content"), F.unhex(F.sha2(content, 256)).alias("digest"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(shared.value)
        for batch in batches:
            n = np.array([len(x) for x in code.encode(batch["content"].to_pylist())], np.int64) // code.dtype.itemsize
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array([version] * len(n), pa.string()), pa.array(n)], ["digest", "tokenizer", "n_tokens"])

    distinct = keyed.groupBy("digest").agg(F.first("content").alias("content"))
    misses = distinct.join(_cached(spark, cache, version), "digest", "left_anti")
    misses.mapInArrow(count, _CACHE).write.mode("append").parquet(cache)
    return keyed.select("doc_id", "digest", F.octet_length("content").cast("long").alias("n_bytes")).join(
        _cached(spark, cache, version), "digest").select("doc_id", "n_bytes", "n_tokens")
