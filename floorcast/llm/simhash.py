"""Near-duplicate documents by 64-bit SimHash and multi-index hashing.

A fingerprint is cut into two halves.  Of two fingerprints that differ in at
most three bits, one half differs in at most one, so each half is looked up
with every neighbour one bit away.  What meets there is dealt out once more by
the bytes of the other half, one of which must be equal, and complete distances
are verified within those small sets.  Only links that join something new leave
a set, so a group of many near copies gives few rows.

Defined results for unusual input: null, empty and blank texts have fingerprint
zero and link like any other; a text of fewer words than a shingle is one
shingle; repeated rows share a component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.llm.components import connected_components
from floorcast.llm.text import as_given, spare_name, staged, with_ids

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``, ASCII letters lower-cased."""
    # bytes.lower() and bytes.split() know only ASCII letters and white space.
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint as a signed long."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = np.array([fingerprint(t, words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": made.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(of, "doc_id long, bits long")


def links_in_sets(sets: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (row, root) that tie together the rows of each set within ``max_bits``.

    Rows of a set are neighbours in the arrays.  Each row is compared with the
    ones after it, one distance at a time, over all sets at once.
    """
    root = np.arange(len(bits))
    active, step = np.arange(len(bits)), 1
    while True:
        active = active[active + step < len(bits)]
        active = active[sets[active] == sets[active + step]]
        if not len(active):
            break
        near = active[np.bitwise_count(bits[active] ^ bits[active + step]) <= max_bits]
        while len(near):
            a, b = root[near], root[near + step]
            near = near[a != b]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while len(near) and (root != root[root]).any():
                root = root[root]
        step += 1
    row = np.flatnonzero(root != np.arange(len(bits)))
    return row, root[row]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in at most ``max_bits`` bits.

    ``distinct`` has one row (id, bits) per fingerprint.  The links connect all
    that is near, though not every near pair has a link of its own.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find distances up to 3")
    half = lambda n: F.shiftrightunsigned("bits", 32 * n).bitwiseAND(0xFFFFFFFF)
    exact = (distinct.withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))
             .withColumn("part", F.when(F.col("half") == 0, half(0)).otherwise(half(1))))
    # Of two halves that differ in one bit, one has a zero there: raising zeros finds every such pair once.
    raised = F.expr("transform(filter(sequence(0, 31), i -> (part & shiftleft(1L, i)) = 0), i -> part | shiftleft(1L, i))")
    ball = exact.withColumn("part", F.explode(raised))
    met = ball.join(exact.select("half", "part").distinct(), ["half", "part"], "left_semi")
    together = exact.unionByName(met)
    shared = together.groupBy("half", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    other = F.when(F.col("half") == 0, half(1)).otherwise(half(0))
    dealt = (together.join(shared, ["half", "part"], "left_semi").withColumn("other", other)
             .withColumn("byte", F.explode(F.sequence(F.lit(0), F.lit(3))))
             .select(F.xxhash64("half", "part", "byte", F.expr("shiftright(other, byte * 8) & 255")).alias("set"),
                     "id", "bits"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            # The last set may go on in the next batch.
            end = int(np.searchsorted(held["set"].to_numpy(), held["set"].iloc[-1]))
            if end:
                yield linked(held.iloc[:end])
                held = held.iloc[end:].reset_index(drop=True)
        if held is not None:
            yield linked(held)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        row, root = links_in_sets(rows["set"].to_numpy(), rows["bits"].to_numpy().view(np.uint64), max_bits)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids[row], "b": ids[root]})

    return dealt.repartition("set").sortWithinPartitions("set").mapInPandas(verify, "a long, b long")


def _grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """doc_id, fingerprint and component_id of documents that all have an id."""
    marked = staged(fingerprints(docs, words), "simhash")
    distinct = staged(marked.groupBy("bits").agg(F.min("doc_id").alias("id")), "simhash")
    joined = connected_components(near_links(distinct, max_bits))
    resolved = (distinct.join(joined, F.col("id") == F.col("node"), "left")
                .select("bits", F.coalesce("component", "id").alias("component_id")))
    return marked.join(resolved, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                                                "component_id")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """For each document its fingerprint and the smallest id it is linked to, itself included.

    That id is null in a group whose documents all lack one.
    """
    return as_given(_grouped(with_ids(docs), words, max_bits), "doc_id", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all columns, once.

    Different texts with the same id stay or go together, so none is lost; a document
    without an id stays if no other of its group has one.
    """
    row_id, docs = spare_name(docs, "kept_id"), with_ids(docs)
    kept = _grouped(docs, words, max_bits).where("doc_id = component_id").select(F.col("doc_id").alias(row_id))
    return as_given(docs.join(kept, F.col("doc_id") == F.col(row_id), "left_semi").dropDuplicates(["doc_id", "text"]))
