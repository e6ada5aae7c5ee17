"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the input
tables, and works on everything that the stage before it kept. ``run`` stores
each stage's result as Parquet in the shared folder and reads it back for the
next one, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.decontaminate import drop_leaks
from cauce.llm.line_chunks import drop_repeated_chunks
from cauce.llm.minhash import near_copies
from cauce.llm.packing import pack
from cauce.llm.quality import score_quality
from cauce.session import run_folder
from cauce.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = score_quality(docs, read_table(spark, folder, "labels"))
    rejected = scores.where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without multi-line passages that an earlier document has."""
    return drop_repeated_chunks(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = near_copies(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark")).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", good_texts),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, base = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
    return docs
