"""One function per corpus job: each takes (spark, folder), where ``folder``
holds the tables as ``<name>.parquet``, and returns its result for every row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm import decontaminate, fill_in_middle, line_chunks, minhash, packing, permutation_index, quality, repeats, secrets, token_counts, token_files, warc
from cauce.session import run_folder
from cauce.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to compressed archives and list the records read back from them."""
    return warc.archive_round_trip(read_table(spark, folder, "pages")).drop("payload")


def document_token_counts(spark: SparkSession, folder: str, cache: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit``.
    ``cache``: the counts of earlier runs, which this one adds to; by default a new one."""
    counts = token_counts.count_tokens(
        read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), cache or run_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return permutation_index.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the multi-line chunks that an earlier one has too."""
    return line_chunks.drop_repeated_chunks(read_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document: at least 85 percent of their 3-word shingles in common."""
    return minhash.near_copies(read_table(spark, folder, "documents"), minhash.NearCopies(words=3, percent=85))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to compressed token files and list them as read back, with a checksum of their ids."""
    documents = token_files.token_file_round_trip(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2)
    return documents.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document as a fill-in-the-middle training text, and of the text rebuilt from it."""
    texts = fill_in_middle.restored_texts(fill_in_middle.fill_in_middle(read_table(spark, folder, "documents")))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: those found by pattern as counts and a checksum of their places, and all places as text."""
    docs = read_table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs)))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda x: x["kind"] != "random")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(places(by_pattern), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
