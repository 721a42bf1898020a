"""Shared helpers: reading a table of the corpus, splitting words and staging small tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.session import new_work_dir

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, job: str, **options: str | int) -> DataFrame:
    """Write ``df`` as Parquet, with these writer options, to a new folder of the shared work area and read it back.

    Cuts lineage so that later steps, and retries after a lost executor, do not
    repeat the work behind ``df``.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with the letters A-Z in lower case and everything else as it is."""
    # On ASCII alone, lower() does just this, and much faster than translate().
    return (F.when(F.char_length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


# Documents without an id get numbers from here on; ids of their own must be smaller.
NO_ID = 1 << 62


def with_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a number from the text as doc_id where it is null, so that no step has to deal with nulls.

    Rows without an id count as one document if their texts are equal.
    """
    text_number = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2)
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID) + text_number))


def as_given(result: DataFrame, *columns: str) -> DataFrame:
    """Turn the ids that :func:`with_ids` gave back to null."""
    return result.withColumns({c: F.when(F.col(c) < NO_ID, F.col(c)) for c in columns or ("doc_id",)})


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def unit_hash(*cols: Column) -> Column:
    """A uniform number in (0, 1) that depends only on ``cols``."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, or the first variation of it that ``df`` does not use as a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
