"""Drop lines that many documents share, such as menus and licence notes.

Every long line is reduced to a 128-bit hash.  The hashes are range-partitioned and
sorted by hash, then document from newest to oldest, then position; a line that
stands in a third of all documents is thereby spread over many partitions.  Reading
each partition in that order shows a line's first occurrence, which stays, and how
many documents hold it.  What goes back to the documents is not text but a bitmap of
the lines to keep.  Everything runs as DataFrame operations.

Defined results for unusual input: a null or empty text is one empty line; a document
is a row, known by its id and text, so rows equal in both are one document with equal
results, rows with the same id and other texts are different ones (the larger text
hash counts as the newer), and rows without an id are older than all others; an empty
table gives an empty one.  Other columns stay, but for those that the result names anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorcast.llm.text import spare_name, staged

BLANKS = " \t\n\x0b\x0c\r"

# Lines covered by one word of a bitmap.
WORD_BITS = 64


def lines_of(text: str | Column) -> Column:
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n", -1)


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _key_hash(line: Column) -> Column:
    """128-bit hash of a line in ASCII lower case.

    lower() on the UTF-8 bytes, each read as one Latin-1 character, changes A-Z and
    some lead bytes.  How many bytes follow a lead byte still tells characters apart,
    so other letters keep their case, at half the cost of translate().
    """
    return F.unhex(F.md5(F.lower(F.decode(F.encode(line, "UTF-8"), "ISO-8859-1")).cast("binary")))


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line whose key has ``min_chars`` characters or more: its hash, document and position."""
    lines = docs.select("doc_id", _text_hash().alias("text_hash"), F.posexplode(lines_of("text")).alias("position", "line"))
    stripped = F.btrim("line", F.lit(BLANKS))
    return (lines.where(F.char_length(stripped) >= min_chars)
            .select(_key_hash(stripped).alias("hash"), "doc_id", "text_hash", "position"))


def shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The lines to drop, as doc_id, text_hash and position."""
    newest = [F.desc_nulls_last("doc_id"), F.desc("text_hash")]
    lines = staged(_long_lines(docs, min_chars), "line_hashes")
    # The bounds take the document in, so that no line is too frequent for one partition.
    ranged = staged(lines.repartitionByRange("hash", *newest).sortWithinPartitions("hash", *newest, "position")
                    .withColumn("slice", F.spark_partition_id()), "line_hashes")

    in_slice = Window.partitionBy("slice", "hash")
    first = F.first(F.struct("doc_id", "text_hash")).over(in_slice.orderBy(*newest, "position"))
    streamed = (ranged.withColumn("first", first)
                .withColumn("nth_document", F.dense_rank().over(in_slice.orderBy(*newest)))
                .withColumn("documents", F.max("nth_document").over(in_slice)))

    # A line may go on in the next slices; it is then the last of one and the first of another.  There are fewer
    # such lines than slices, so what is known of them is small.
    edges = ranged.groupBy("slice").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
    split = (edges.select("slice", F.explode(F.array_distinct(F.array("low", "high"))).alias("hash"))
             .groupBy("hash").agg(F.count(F.lit(1)).alias("slices")).where("slices > 1").select("hash"))
    newest_first = F.struct(F.col("first.doc_id").isNotNull(), "first.doc_id", "first.text_hash")
    joined_up = (streamed.where("nth_document = 1").join(F.broadcast(split), "hash")
                 .groupBy("slice", "hash").agg(F.max("documents").alias("documents"), F.first("first").alias("first"))
                 .groupBy("hash").agg(F.sum("documents").alias("all_documents"),
                                      F.max_by("first", newest_first).alias("first_of_all")))
    return (streamed.join(F.broadcast(joined_up), "hash", "left")
            .where(F.coalesce("all_documents", "documents") >= min_docs)
            .where(~F.struct("doc_id", "text_hash").eqNullSafe(F.coalesce("first_of_all", "first")))
            .select("doc_id", "text_hash", "position"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines each document keeps, for documents that lose any.

    A line goes if at least ``min_docs`` documents hold it (without the white space
    around it and in ASCII lower case) and this is not the newest of them.  Returns
    doc_id, text_hash and words, a map from the number of a word to its 64 bits, the
    lowest for the first line; words that would keep all their lines are left out.
    """
    bit = F.expr(f"shiftleft(1L, position % {WORD_BITS})")
    return (shared_lines(docs, min_chars, min_docs)
            .groupBy("doc_id", "text_hash", F.expr(f"position div {WORD_BITS}").cast("int").alias("word"))
            .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
            .groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")))


def with_kept_text(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with n_lines, n_dropped and kept, the text without the lines that ``bitmaps`` drops."""
    joined_as = {c: spare_name(docs, c) for c in ("kept_id", "kept_hash", "keep", "cut")}
    words = F.col("words")
    # Spread out once per document, before the join, to look lines up by position.
    bitmaps = bitmaps.select(
        F.col("doc_id").alias(joined_as["kept_id"]), F.col("text_hash").alias(joined_as["kept_hash"]),
        F.transform(F.sequence(F.lit(0), F.array_max(F.map_keys(words))),
                    lambda w: F.coalesce(words[w], F.lit(-1).cast("long"))).alias(joined_as["keep"]),
        F.aggregate(F.map_values(words), F.lit(0), lambda n, bits: n + WORD_BITS - F.bit_count(bits)).alias(joined_as["cut"]))
    joined = docs.join(bitmaps, F.col("doc_id").eqNullSafe(F.col(joined_as["kept_id"]))
                       & (_text_hash() == F.col(joined_as["kept_hash"])), "left")

    def stays(_: Column, position: Column) -> Column:
        bits = F.get(F.col(joined_as["keep"]), F.floor(position / WORD_BITS).cast("int"))
        return F.coalesce(F.getbit(bits, position % WORD_BITS) == 1, F.lit(True))

    lines = lines_of("text")
    return joined.select(*[F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped", "kept")],
                         F.size(lines).cast("long").alias("n_lines"),
                         F.coalesce(joined_as["cut"], F.lit(0)).cast("long").alias("n_dropped"),
                         F.when(F.col(joined_as["keep"]).isNull(), F.coalesce("text", F.lit("")))
                         .otherwise(F.array_join(F.filter(lines, stays), "\n")).alias("kept"))
