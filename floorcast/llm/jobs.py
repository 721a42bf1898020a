"""The corpus jobs: each applies one operator to a whole table of ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.llm import (exact_dedup, language_model, lexical_search, line_dedup, merkle_manifest, mixing,
                           piece_sampling, repeated_text, simhash, toxicity, vector_search, warc)
from floorcast.llm.text import ascii_lower, corpus_table
from floorcast.session import new_work_dir

# Documents that score this or more are toxic.
TOXIC_FROM = 0.3


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest_index"))
    return index.deduplicate(corpus_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read every capture back through the index."""
    pages = corpus_table(spark, tables_dir, "pages")
    folder = new_work_dir(spark, "warc")
    archives = warc.write_archives(pages, folder)
    keys = pages.select(warc.url_key("url").alias("url_key")).distinct()
    return (warc.find_captures(archives, folder, keys, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    return mixing.mix(corpus_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id, among all vectors."""
    vectors = vector_search.usable_vectors(corpus_table(spark, tables_dir, "embeddings"))
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its SimHash and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(corpus_table(spark, tables_dir, "documents"))


def id_remainder(modulus: int) -> Column:
    """Remainder of the CRC-32 of a document's id, written in digits: splits documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the labels of a held-out quarter."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = id_remainder(4) == 2
    model = toxicity.fit(docs, corpus_table(spark, tables_dir, "labels").where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score",
                                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled SentencePiece segmentation of every document."""
    return piece_sampling.sample_pieces(corpus_table(spark, tables_dir, "documents"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a model trained without a held-out tenth."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = id_remainder(10) == 0
    model = language_model.train(docs.where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                    F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that earlier ones hold."""
    return repeated_text.without_repeats(corpus_table(spark, tables_dir, "documents")).drop("kept")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    index = lexical_search.index_documents(corpus_table(spark, tables_dir, "documents"))
    return lexical_search.search(index, corpus_table(spark, tables_dir, "benchmark"), k=20)


def tamper_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in the dataset's Merkle tree, and whether its text still leads to the root.

    A fifth of the documents, picked by their ids, is read as if someone had put
    its texts in lower case.
    """
    manifest = merkle_manifest.build(corpus_table(spark, tables_dir, "documents"),
                                     changed={"text": ascii_lower(F.col("text"))}, where=id_remainder(5) == 0)
    return manifest.versions().select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"), "proof_sha256",
        F.col("own_root").alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that at least three documents share."""
    docs = corpus_table(spark, tables_dir, "documents")
    return (line_dedup.with_kept_text(docs, line_dedup.keep_bitmaps(docs))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")))
