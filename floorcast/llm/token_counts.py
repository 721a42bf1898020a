"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of inserted, revised or deleted documents is turned into signed rows:
minus what was counted for a document before, plus what it counts now.  The
batch's sums are added to the stored totals, which have one row per group, so
reading totals never goes back to documents.  A batch takes effect by one entry
in the list of commits, which names the totals that hold from then on; a batch
that is repeated after its commit changes nothing, and one that broke off is
written again.

Defined results for unusual input: null and empty texts count no tokens; null
sources and languages are groups of their own; a document repeated within a
batch counts once (its last row in the order of source, language, tokenizer and
counts); equal texts without an id are one document; a document both given and
deleted in a batch is deleted; deleting an unknown document does nothing; an
empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.llm.text import with_ids

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the byte-pair vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]
MEASURES = ["documents", "characters", "tokens"]
TOTALS = "source string, lang string, tokenizer string, documents long, characters long, tokens long"
CHANGES = "doc_id long, " + TOTALS
COMMITS = "batch string, version long"


def default_ranks() -> str:
    """The byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """One row per document in the form of a positive change."""
    name = os.path.basename(ranks_file).rsplit(".", 1)[0]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoding(ranks_file)
        for batch in batches:
            texts = batch["text"].fillna("")
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "source": batch["source"], "lang": batch["lang"], "tokenizer": name,
                "documents": 1, "characters": texts.str.len(), "tokens": [len(tokenizer.encode_ordinary(t)) for t in texts]})

    return docs.select("doc_id", "source", "lang", "text").mapInPandas(count, CHANGES)


def summed(rows: DataFrame, *keys: str) -> DataFrame:
    """Sums of the measures by ``keys``, without groups that have no documents left."""
    return rows.groupBy(*keys).agg(*(F.sum(m).alias(m) for m in MEASURES)).where("documents <> 0")


class TokenTotals:
    """Totals kept under ``path``, for one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        spark.createDataFrame([], COMMITS).write.mode("ignore").parquet(f"{self.path}/commits")
        spark.createDataFrame([], CHANGES + ", batch string").write.mode("ignore").partitionBy("batch").parquet(f"{self.path}/changes")

    def committed(self) -> DataFrame:
        """The batches that took effect and the version of the totals that each led to, from 1."""
        return self.spark.read.schema(COMMITS).parquet(f"{self.path}/commits")

    def version(self) -> int:
        return self.committed().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def changes(self) -> DataFrame:
        """Signed rows of all committed batches."""
        rows = self.spark.read.schema(CHANGES + ", batch string").parquet(f"{self.path}/changes")
        return rows.join(self.committed(), "batch", "left_semi").drop("batch")

    def commit(self, batch: str, docs: DataFrame, ranks_file: str | None = None, deleted: DataFrame | None = None) -> bool:
        """Count ``docs`` (doc_id, source, lang, text), new or revised, and take out ``deleted`` (doc_id).

        Returns whether the batch was new.
        """
        if self.committed().where(F.col("batch") == batch).count():
            return False
        ranks_file = ranks_file or default_ranks()
        name = os.path.basename(ranks_file).rsplit(".", 1)[0]
        docs = with_ids(docs)
        counted = count_tokens(docs, ranks_file)
        one = (counted.groupBy("doc_id").agg(F.max(F.struct(*GROUP, *MEASURES)).alias("row"))
               .select("doc_id", "row.*"))
        touched = docs.select("doc_id")
        if deleted is not None:
            touched = touched.union(deleted.select("doc_id"))
            one = one.join(deleted.select("doc_id"), "doc_id", "left_anti")
        before = summed(self.changes().where(F.col("tokenizer") == name).join(touched.distinct(), "doc_id", "left_semi"),
                        "doc_id", *GROUP)
        signed = one.unionByName(before.select("doc_id", *GROUP, *((-F.col(m)).alias(m) for m in MEASURES)))
        written = f"{self.path}/changes/batch={batch}"
        signed.write.mode("overwrite").parquet(written)
        self._add(self.spark.read.schema(CHANGES).parquet(written).drop("doc_id"), batch)
        return True

    def _add(self, signed: DataFrame, batch: str) -> None:
        """Store the totals with the rows of ``batch`` added, then make them the ones that hold."""
        version = self.version() + 1
        summed(self.totals().unionByName(signed), *GROUP).write.mode("overwrite").parquet(self._stored(version))
        self.spark.createDataFrame([(batch, version)], COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def _stored(self, version: int) -> str:
        return f"{self.path}/totals/version={version}"

    def totals(self, version: int | None = None) -> DataFrame:
        """source, lang, tokenizer with the number of documents, characters and tokens; as of an earlier version if given."""
        version = self.version() if version is None else version
        if version == 0:
            return self.spark.createDataFrame([], TOTALS)
        return self.spark.read.schema(TOTALS).parquet(self._stored(version))
