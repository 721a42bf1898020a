"""Prepare a training corpus: filter, de-duplicate, mix and encode documents.

Each stage takes the session, the documents that the stage before kept, and the
folder of the tables; all but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorcast.llm import exact_dedup, jobs, mixing, piece_sampling, simhash, toxicity
from floorcast.llm.text import corpus_table
from floorcast.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    labels = corpus_table(spark, tables_dir, "labels").where(jobs.id_remainder(4) != 2)
    return toxicity.fit(docs, labels).below(docs, jobs.TOXIC_FROM)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each set of equal texts."""
    return exact_dedup.keep_unique(docs, exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest_index")))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by the weights of their sources; a document may come once per epoch."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample a segmentation into SentencePiece ids for each document."""
    return piece_sampling.sample_pieces(docs)


STAGES = [
    ("toxicity filter", without_toxic),
    ("exact de-duplication", without_copies),
    ("near de-duplication", without_near_copies),
    ("source mix", mixed_by_source),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = corpus_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = new_work_dir(spark, f"corpus_stage_{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
