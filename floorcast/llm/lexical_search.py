"""Ranked search for terms over bit-sliced Bloom signatures.

The index deals documents of similar vocabulary into blocks.  A block holds one
Bloom signature per document, turned on its side: for every signature bit there
is a bitmap with one bit per document.  The bitmaps of a term, combined with
AND, mark every document that holds it, and by chance a few that do not.  Terms
are also entered with how often they occur at least, so adding up the bitmaps of
a query, weighted by what each entry may add to the score, never gives less than
a document's score.  Every document whose bound reaches the best scores so far is
then scored exactly from its own terms; the others can't be among them.

Defined results for unusual input: null and empty texts, and texts without a
term, match nothing and don't count in the statistics; documents without an id
are ranked, after those of equal score that have one; rows repeated in the table
are documents of their own; items equal in id and text are one item, and an item
without terms has no results; an empty table gives none.  Other columns of the
input are ignored, whatever their names.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorcast.llm.text import staged

# Bytes of a UTF-8 text as they stand in terms: ASCII letters in lower case, digits and all other characters
# as they are; what separates terms becomes a space.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

# A term is entered in a signature once for each of these numbers of occurrences that it reaches.
OCCURRENCES = (1, 2, 3, 4, 8)
# Signature bits for each entry, and bits set by one entry: about 2% of absent entries seem present.
BITS_PER_ENTRY, BITS_SET = 10, 3

# Most documents, signature bits and bytes of text in a block, which one task handles at a time.
BLOCK_DOCS, BLOCK_BITS, BLOCK_BYTES = 2048, 1 << 24, 8 << 20

# Queries are searched in groups of at most this many terms, so that any number of them can be asked.
GROUP_TERMS = 200_000

INDEX_SCHEMA = ("width int, n_docs long, n_terms long, doc_ids array<long>, lengths array<long>, slices binary, "
                "terms array<binary>")


def terms_of(text: str | None) -> list[bytes]:
    """The terms of ``text`` in order, in UTF-8."""
    return (text or "").encode().translate(TERM_BYTES).split()


def places(hashes: np.ndarray, occurrences: int, width: int) -> list[np.ndarray]:
    """The signature bits of each term, entered as occurring at least ``occurrences`` times."""
    shift = np.uint64(65 - width.bit_length())
    return [(hashes * np.uint64(0x9E3779B97F4A7C15 * (2 * (BITS_SET * occurrences + i) + 1) % (1 << 64))) >> shift
            for i in range(BITS_SET)]


class _Block:
    """Documents gathered for one block of the index."""

    def __init__(self, width: int):
        self.width, self.n_bytes = width, 0
        self.doc_ids, self.lengths, self.terms, self.hashes, self.counts = [], [], [], [], []

    def add(self, doc_id: int | None, terms: list[bytes], hashes: list[int], counts: list[int]) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(terms))
        self.terms.append(b" ".join(terms))
        self.hashes.append(np.array(hashes, np.uint64))
        self.counts.append(np.array(counts, np.int64))
        self.n_bytes += len(self.terms[-1])

    def full(self) -> bool:
        n = len(self.doc_ids)
        return n >= BLOCK_DOCS or (n + 1) * self.width > BLOCK_BITS or self.n_bytes >= BLOCK_BYTES

    def row(self) -> dict:
        rows = np.repeat(np.arange(len(self.doc_ids)), [len(h) for h in self.hashes])
        hashes, counts = np.concatenate(self.hashes), np.concatenate(self.counts)
        bits = np.zeros((self.width, len(self.doc_ids)), bool)
        for least in OCCURRENCES:
            held = counts >= least
            for place in places(hashes[held], least, self.width):
                bits[place, rows[held]] = True
        return {"width": self.width, "n_docs": len(self.doc_ids), "n_terms": sum(self.lengths),
                "doc_ids": self.doc_ids, "lengths": self.lengths, "slices": np.packbits(bits, axis=1).tobytes(),
                "terms": self.terms}


def _index_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("width", pa.int32()), ("n_docs", pa.int64()), ("n_terms", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("slices", pa.binary()),
                        ("terms", pa.list_(pa.binary()))])
    blocks: dict[int, _Block] = {}
    known: dict[bytes, int] = {}
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            terms = terms_of(text.as_py())
            if not terms:
                continue
            counts = Counter(terms)
            if len(known) > 500_000:
                known.clear()
            hashes = [known.get(t) or known.setdefault(t, xxhash.xxh3_64_intdigest(t)) for t in counts]
            # Documents of up to twice the vocabulary share a width.
            width = 1 << max(9, (BITS_PER_ENTRY * len(counts)).bit_length())
            block = blocks.setdefault(width, _Block(width))
            block.add(doc_id, terms, hashes, list(counts.values()))
            if block.full():
                yield pa.RecordBatch.from_pylist([blocks.pop(width).row()], schema)
    for block in blocks.values():
        yield pa.RecordBatch.from_pylist([block.row()], schema)


def index_documents(docs: DataFrame) -> DataFrame:
    """Write the signature index of ``docs`` (doc_id, text) to the shared folder; one row per block.

    Readers load whole row groups, so each block gets one of its own.
    """
    blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index_blocks, INDEX_SCHEMA)
    return staged(blocks, "signatures", **{"parquet.block.row.count.limit": 1})


@dataclass
class _Query:
    """An item's distinct terms: their hashes and their weights times their repeats."""

    item_id: int | None
    terms: list[bytes]
    hashes: np.ndarray
    weights: list[int]


def _saturated(count, norm):
    """What ``count`` occurrences of a term of weight 1 add to the score, given the document's length norm."""
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


class _Scorer:
    """Scores one block's documents for any query."""

    def __init__(self, block: dict, n_docs: int, n_terms: int):
        self.width, self.doc_ids, self.terms = block["width"], block["doc_ids"], block["terms"]
        self.slices = np.frombuffer(block["slices"], np.uint8).reshape(self.width, -1)
        self.norms = [100 - 25 + 25 * n * n_docs // n_terms for n in block["lengths"]]
        # The most that a term can add which reaches one number of occurrences but not the next.
        norms, lengths = np.array(self.norms, np.int64), np.array(block["lengths"], np.int64)
        most = [np.minimum(upto - 1, lengths) for upto in OCCURRENCES[1:]] + [lengths]
        self.steps = np.diff([_saturated(m, norms) for m in most], axis=0, prepend=0)
        self.counts: dict[int, Counter] = {}

    def bounds(self, query: _Query) -> np.ndarray:
        """For each document a number that its score does not exceed."""
        total = np.zeros(len(self.doc_ids), np.int64)
        weights = np.array(query.weights, np.float64)
        for least, step in zip(OCCURRENCES, self.steps):
            held = np.bitwise_and.reduce([self.slices[p] for p in places(query.hashes, least, self.width)])
            some = held.any(axis=1)
            if some.any():
                present = np.unpackbits(held[some], axis=1, count=len(total))
                total += (weights[some] @ present).astype(np.int64) * step
        return total

    def score(self, row: int, query: _Query) -> int:
        counts = self.counts.get(row)
        if counts is None:
            counts = self.counts[row] = Counter(self.terms[row].split())
        norm = self.norms[row]
        return sum(w * _saturated(counts[t], norm) for t, w in zip(query.terms, query.weights) if t in counts)


def _best_documents(batches: Iterable[pa.RecordBatch], queries: list[_Query], k: int, n_docs: int,
                    n_terms: int) -> Iterator[pa.RecordBatch]:
    """Each query's ``k`` best documents among the blocks of one task."""
    best: list[list[tuple[int, int]]] = [[] for _ in queries]
    no_id = 1 << 64
    for batch in batches:
        for i in range(batch.num_rows):
            scorer = _Scorer(batch.slice(i, 1).to_pylist()[0], n_docs, n_terms)
            for query, found in zip(queries, best):
                bounds = scorer.bounds(query)
                rows = np.flatnonzero(bounds >= (found[0][0] if len(found) == k else 1))
                for row in rows[np.argsort(-bounds[rows], kind="stable")].tolist():
                    if len(found) == k and bounds[row] < found[0][0]:
                        break
                    score, doc_id = scorer.score(row, query), scorer.doc_ids[row]
                    entry = (score, -(no_id if doc_id is None else doc_id))
                    if score > 0 and len(found) < k:
                        heapq.heappush(found, entry)
                    elif score > 0:
                        heapq.heappushpop(found, entry)
    rows = [(number, None if key == -no_id else -key, score)
            for number, found in enumerate(best) for score, key in found]
    columns = list(zip(*rows)) or [[], [], []]
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()),
                                      pa.array(columns[2], pa.int64())], ["number", "doc_id", "score"])


def _term_documents(batches: Iterable[pa.RecordBatch], wanted: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    """How many documents of one task hold each wanted term."""
    counts: Counter = Counter()
    for batch in batches:
        for terms in batch.column(0):
            for doc in terms:
                counts.update(wanted.intersection(doc.as_py().split()))
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                     ["term", "df"])


def _query_groups(items: DataFrame) -> Iterator[list[tuple[int | None, Counter]]]:
    """The items with their terms, in groups of at most ``GROUP_TERMS`` terms or one item."""
    group, size = [], 0
    for item in items.select("item_id", "text").distinct().toLocalIterator():
        terms = Counter(terms_of(item["text"]))
        if group and size + len(terms) > GROUP_TERMS:
            yield group
            group, size = [], 0
        if terms:
            group.append((item["item_id"], terms))
            size += len(terms)
    yield group


def search(index: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents of ``index`` that score highest for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id, score.  The score weighs each term by
    its rarity and lets repeats count less the longer the document is.
    """
    spark = index.sparkSession
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for group in _query_groups(items) if n_docs else ():
        wanted = frozenset(t for _, terms in group for t in terms)
        held = (index.select("terms").mapInArrow(lambda batches: _term_documents(batches, wanted), "term binary, df long")
                .groupBy("term").agg(F.sum("df").alias("df")))
        # At most one row per term of the group.
        df = defaultdict(int, {bytes(r["term"]): r["df"] for r in held.collect()})
        weight = {t: int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df[t] + 1)))) for t in wanted}
        queries = [_Query(item_id, list(terms), np.array([xxhash.xxh3_64_intdigest(t) for t in terms], np.uint64),
                          [n * weight[t] for t, n in terms.items()]) for item_id, terms in group]
        ids = spark.createDataFrame([(n, q.item_id) for n, q in enumerate(queries)], "number int, item_id long")
        best = index.mapInArrow(lambda batches: _best_documents(batches, queries, k, n_docs, n_terms),
                                "number int, doc_id long, score long")
        order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        # One row per item of the group.
        results = results.unionByName(ranked.join(F.broadcast(ids), "number").select("item_id", "rank", "doc_id", "score"))
    return results
