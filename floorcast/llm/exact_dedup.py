"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256 digest.  A batch of
documents is reduced to one row per digest, sort-merge anti-joined with the
index, and what is new is appended.  Everything runs as DataFrame operations.

Defined results for unusual input: a null text equals an empty one; among equal
texts the largest id stays, and a row without an id only if no copy has one; rows repeated with the same id and text count as
copies in ``group_size`` and all name the same row to keep; an empty batch adds
nothing.  Other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.llm.text import spare_name, staged


def text_digest(text: str) -> F.Column:
    """Lower-case hex SHA-256 of the UTF-8 text in column ``text``."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


class DigestIndex:
    """Digests of all texts accepted so far, kept under ``path``.

    ``buckets`` is fixed when the index is created; size it so that one bucket
    of the final index fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.table = "text_digests_" + hashlib.md5(path.encode()).hexdigest()[:16]
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS "
                  f"LOCATION '{location}'")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Append the digests of ``groups`` (text_sha256, newest_id) that the index lacks."""
        fresh = groups.join(self.entries().hint("merge"), "text_sha256", "left_anti")
        # One task per bucket, so that an append writes one sorted file to each.
        (fresh.select("text_sha256", F.col("newest_id").alias("keep_id"))
         .repartition(self.buckets, "text_sha256")
         .write.insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)

    def deduplicate(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add ``docs`` to the index and tell, for each row, whether it stays.

        Returns id, keep_id (the row that stays; of an earlier batch if the text
        was known), group_size (equal texts in this batch), kept, text_sha256.
        """
        digests = staged(docs.select(F.col(id_col), text_digest(text_col).alias("text_sha256")), "digests")
        groups = digests.groupBy("text_sha256").agg(F.max(id_col).alias("newest_id"),
                                                    F.count(F.lit(1)).alias("group_size"))
        self.add(groups)
        decided = groups.join(self.entries().hint("merge"), "text_sha256")
        # A text copied into a large share of all rows makes one key hot here;
        # adaptive execution splits that side of the join.
        return (digests.join(decided.hint("merge"), "text_sha256")
                .select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256"))


def keep_unique(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, once each, with all their columns."""
    row_id, digest = spare_name(docs, "kept_id"), spare_name(docs, "kept_digest")
    kept = (index.deduplicate(docs).where("kept")
            .select(F.col("doc_id").alias(row_id), F.col("text_sha256").alias(digest)))
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col(row_id)) & (text_digest("text") == F.col(digest)), "left_semi")
            .dropDuplicates(["doc_id", "text"]))
