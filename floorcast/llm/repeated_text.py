"""Remove passages that an earlier document already holds, byte for byte.

A passage repeats if some run of ``window`` bytes also starts in a document with
a smaller id.  Every such run has a smallest 16-byte gram (by hash); neighbouring
runs with the same gram are sent as one string, and all copies of a run meet in
the set that its gram names.  Copies within one task are settled before that,
so a passage found in very many documents reaches its set only a few times.

A short line in very many documents stands in a different string each time, all
with the same gram.  (A long passage in as many gives the same few strings again and
again, which a set soon settles.)  Strings of such common grams are dealt out evenly instead
and taken apart into their windows; a sum over equal windows then finds the
first document of each, so no set grows with the number of documents.

Within a set, strings that share a gram but differ are sorted by their suffixes:
the strings are split into shards, each shard gets its Burrows-Wheeler
transform, and the transforms are merged by refining their interleaving one
character at a time.  After ``window`` steps, equal runs form intervals; no
suffixes of the whole set are sorted again.

Defined results for unusual input: null and empty texts have no bytes; texts
shorter than ``window`` lose nothing; rows that repeat an id are parts of one
document and all lose the stretches found in any of them; documents without an
id come after all others; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.llm.text import as_given, staged, with_ids

WINDOW, GRAM = 50, 16
SEVERAL = 64
# Bytes of text handled at once, and behind each set.
BLOCK_BYTES, SET_BYTES = 2 << 20, 3 << 20
# A gram is common from about so many different strings, or so many times as many equal ones, counted in one of so many blocks.
COMMON, EQUAL, COUNTED = 20_000, 10, 32


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes that start at each position."""
    two = data[:-1].astype(np.uint64) | data[1:].astype(np.uint64) << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    return mixed_pair(eight[:-8], eight[8:])


def mixed_pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + b
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(29))


def runs_by_gram(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share their smallest gram.

    ``ends`` are the ends of the texts in ``data``.  Returns first and last
    window start, the gram's hash and its place after the first window's start,
    with ``SEVERAL`` added if the run holds the gram more than once.
    """
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none, none, none.astype(np.uint64), none
    hashes = gram_hashes(data)
    least, width, span = hashes, 1, WINDOW - GRAM + 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    # Windows that reach over the end of a text are none.
    whole = np.ones(len(least) + 1, bool)
    whole[-1] = False
    for end in ends:
        whole[max(0, end - WINDOW + 1):end] = False
    whole = whole[:len(least)]
    new = np.r_[True, (least[1:] != least[:-1]) | ~whole[:-1]] & whole
    first = np.flatnonzero(new)
    stop = np.flatnonzero(~np.r_[whole[1:] & ~new[1:], False])
    last = stop[np.searchsorted(stop, first)]
    key = least[first]
    place = np.zeros(len(first), np.int64)
    seen = np.zeros(len(first), np.int8)
    for i in range(span - 1, -1, -1):
        here = hashes[first + i] == key
        place[here] = i
        seen += here
    several = seen > 1
    left = np.flatnonzero(~several & (last > first))
    for i in range(1, span + 1):
        hit = hashes[first[left] + span - 1 + i] == key[left]
        several[left[hit]] = True
        left = left[~hit & (last[left] - first[left] > i)]
    return first, last, key, place + SEVERAL * several


def cut_out(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of ``data`` one after another, and the offsets between them."""
    offsets = np.r_[0, np.cumsum(lengths)]
    return data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)], offsets


def equal_strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A number for each string that equal strings share, in order of appearance."""
    strings = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
    return strings.dictionary_encode().indices.to_numpy()


def packed(*arrays: np.ndarray) -> bytes:
    return pa.compress(b"".join(np.ascontiguousarray(a).tobytes() for a in arrays), codec="zstd", asbytes=True)


def sorted_places(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Positions in the order of (high, low); ties stay in order. All values are below the length plus two."""
    bits = (len(high) + 1).bit_length()
    if 3 * bits > 63:
        return np.lexsort((low, high))
    # Sorting whole numbers is much faster than sorting positions by them.
    return np.sort(high << 2 * bits | low << bits | np.arange(len(high))) & ((1 << bits) - 1)


def suffix_order(symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffix array of a shard, by doubling.

    ``left`` counts the symbols from each place to the end of its string.
    Equal suffixes stay in the order of their strings.
    """
    _, rank = np.unique(symbols, return_inverse=True)
    rank, width, longest = rank.astype(np.int64), 1, int(left.max(initial=0))
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-width] = np.where(left[:-width] > width, rank[width:] + 1, 0)
        order = sorted_places(rank, after)
        changed = (rank[order][1:] != rank[order][:-1]) | (after[order][1:] != after[order][:-1])
        width *= 2
        if changed.all() or width >= longest:
            return order
        rank[order] = np.r_[0, np.cumsum(changed)]


class Shard:
    """Strings with their suffix order and the pairs of letters before each suffix.

    Two end marks follow each string, so that all but the marks' own suffixes
    come behind some pair.  Letters are UTF-8 bytes plus one and marks are 0; as
    UTF-8 has no bytes above 244, a pair fits 16 bits.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.strings = len(offsets) - 1
        sizes = np.diff(offsets) + 2
        self.ends = np.cumsum(sizes)
        symbols = np.zeros(len(data) + 2 * self.strings, np.uint16)
        left = np.repeat(self.ends, sizes) - np.arange(len(symbols))
        symbols[left > 2] = data.astype(np.uint16) + 1
        self.order = suffix_order(symbols, left)
        # Suffixes that start a string or come one letter later have no pair before them.
        into = np.repeat(sizes, sizes) - left
        pairs = np.where(into >= 2, np.roll(symbols, 2) * 246 + np.roll(symbols, 1), 0)
        self.pairs = pairs[self.order].astype(np.uint16)


def interleave(left: Shard, right: Shard, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge two shards up to ``depth`` letters, an even number.

    Returns, in merged order, whether each suffix is of the right shard, and
    the length of its common prefix with the one before, rounded down to an
    even number (``depth`` for more).  Knowing the order by h letters, one pass
    over the merged pairs gives the order by h + 2: suffixes keep their order
    behind each pair.
    """
    marks = 2 * (left.strings + right.strings)
    side = np.r_[np.zeros(len(left.order), bool), np.ones(len(right.order), bool)]
    # End marks sort first: of each string its last mark, then the one before, which is longer.
    ends = np.tile(np.r_[np.zeros(left.strings, bool), np.ones(right.strings, bool)], 2)
    group = np.zeros(len(side), np.int32)
    common = np.full(len(side), depth, np.int16)
    common[0] = 0
    merged = np.empty(len(side), np.uint16)
    for h in range(0, depth, 2):
        merged[~side], merged[side] = left.pairs, right.pairs
        source = np.argsort(merged, kind="stable")[marks:]
        pair, behind = merged[source], group[source]
        side = np.r_[ends, side[source]]
        new = np.empty(len(side), bool)
        new[:marks + 1] = True
        new[marks + 1:] = (pair[1:] != pair[:-1]) | (behind[1:] != behind[:-1])
        common[new & (common == depth)] = h
        group = np.cumsum(new, dtype=np.int32)
    return side, common


def earliest_holders(data: np.ndarray, offsets: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """For each byte of the strings, the smallest holder of any string with the same ``WINDOW`` bytes there."""
    half = len(holders) // 2
    cut = offsets[half]
    shards = Shard(data[:cut], offsets[:half + 1]), Shard(data[cut:], offsets[half:] - cut)
    side, common = interleave(*shards, WINDOW)
    # Where each merged suffix starts in the data; end marks start nowhere.
    owner = np.empty(len(side), np.int64)
    place = np.empty(len(side), np.int64)
    for own, shard, first, base in ((~side, shards[0], 0, 0), (side, shards[1], half, cut)):
        string = np.searchsorted(shard.ends, shard.order, side="right")
        owner[own], place[own] = string + first, shard.order - 2 * string + base
    real = place < offsets[owner + 1]
    interval = np.flatnonzero(common < WINDOW)
    least = np.minimum.reduceat(holders[owner], interval)
    out = np.empty(len(data), np.int64)
    spread = np.repeat(least, np.diff(np.r_[interval, len(side)]))
    out[place[real]] = spread[real]
    return out


def with_partners(offsets: np.ndarray, places: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings may share a window with another one, and a number for each gram.

    Two strings share a window only if they agree on it around their common
    gram, which leaves at least half of the rest on one side: they agree on the
    16 bytes before the gram but one, or on the 16 behind it.
    """
    several_grams, places = places >= SEVERAL, places % SEVERAL
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    pair = lambda at: mixed_pair(*(np.ascontiguousarray(words[at + i]).view(np.uint64).ravel() for i in (0, 8)))
    grams = pair(offsets[:-1] + places)
    _, group, many = np.unique(grams, return_inverse=True, return_counts=True)
    keep = many[group] > 1
    several = np.zeros(len(many), bool)
    several[group[several_grams]] = True
    open_ = np.flatnonzero(keep & ~several[group])
    at = offsets[:-1][open_] + places[open_]
    partner = np.zeros(len(open_), bool)
    side = (WINDOW - GRAM) // 2
    for fits, shift in ((places[open_] >= side, -side), (offsets[1:][open_] - at >= GRAM + side, GRAM)):
        own = np.flatnonzero(fits)
        context = mixed_pair(pair(at[own] + shift), grams[open_[own]])
        _, same, many = np.unique(context, return_inverse=True, return_counts=True)
        partner[own[many[same] > 1]] = True
    keep[open_] = partner
    return keep, group


def neighbours(covered: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the covered windows that follow one another in a row; they make one stretch."""
    begin = covered & np.r_[True, ~covered[:-1] | (row[1:] != row[:-1])]
    finish = covered & np.r_[~covered[1:] | (row[1:] != row[:-1]), True]
    return np.flatnonzero(begin), np.flatnonzero(finish)


def settle(docs: np.ndarray, starts: np.ndarray, lengths: np.ndarray, places: np.ndarray, data: np.ndarray) -> tuple:
    """Covered stretches (doc, start, end) of one set's strings."""
    offsets = np.r_[0, np.cumsum(lengths)]
    keep, group = with_partners(offsets, places, data)
    docs, starts, lengths, group, old = docs[keep], starts[keep], lengths[keep], group[keep], offsets[:-1][keep]
    if not len(docs):
        return docs, starts, starts
    data, offsets = cut_out(data, old, lengths)
    # Equal strings are held by the first of their documents.
    same = equal_strings(data, offsets)
    _, sample = np.unique(same, return_index=True)
    holder = np.full(len(sample), np.iinfo(np.int64).max)
    np.minimum.at(holder, same, docs)
    _, kinds_group, kinds = np.unique(group[sample], return_inverse=True, return_counts=True)
    alone = (kinds[kinds_group] == 1)[same]
    found = [(docs[alone], starts[alone], starts[alone] + lengths[alone], docs[alone] > holder[same[alone]])]
    mixed = np.flatnonzero(kinds[kinds_group] > 1)
    if len(mixed):
        texts, text_offsets = cut_out(data, offsets[:-1][sample[mixed]], lengths[sample[mixed]])
        least = earliest_holders(texts, text_offsets, holder[mixed])
        number = np.full(len(sample), -1)
        number[mixed] = np.arange(len(mixed))
        rows = np.flatnonzero(~alone)
        windows = lengths[rows] - WINDOW + 1
        seen, bounds = cut_out(least, text_offsets[:-1][number[same[rows]]], windows)
        row = np.repeat(np.arange(len(rows)), windows)
        covered = seen < docs[rows][row]
        b, f = neighbours(covered, row)
        shift = starts[rows][row[b]] - bounds[:-1][row[b]]
        found.append((docs[rows][row[b]], b + shift, f + shift + WINDOW, np.ones(len(b), bool)))
    docs, starts, ends, real = map(np.concatenate, zip(*found))
    return docs[real], starts[real], ends[real]


def single_windows(docs: np.ndarray, starts: np.ndarray, lengths: np.ndarray, data: np.ndarray) -> tuple[tuple, tuple]:
    """All windows of one block's strings, which come in the order of their documents.

    Returns the stretches (doc, start, end) that an earlier document of the block
    holds, and (doc, start, window) of the windows that other blocks may hold.
    """
    offsets, windows = np.r_[0, np.cumsum(lengths)], lengths - WINDOW + 1
    row = np.repeat(np.arange(len(docs)), windows)
    at, _ = cut_out(np.arange(len(data)), offsets[:-1], windows)
    texts = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at]
    same = equal_strings(texts.ravel(), np.arange(len(at) + 1) * WINDOW)
    doc, start = docs[row], starts[row] + at - offsets[row]
    covered = doc > doc[np.unique(same, return_index=True)[1]][same]
    b, f = neighbours(covered, row)
    return (doc[b], start[b], start[f] + WINDOW), (doc[~covered], start[~covered], texts[~covered].view(f"V{WINDOW}").ravel())


def in_blocks(batches: Iterator[pd.DataFrame], block_bytes: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """The texts as (doc, offset, bytes), about ``block_bytes`` at a time."""
    waiting, held = [], 0
    for batch in batches:
        for i, text in zip(batch["doc_id"], batch["text"]):
            text = (text or "").encode("utf-8", "surrogatepass")
            # Long texts go in parts that share a window less one byte.
            for at in range(0, max(1, len(text) - WINDOW + 1), block_bytes):
                waiting.append((i, at, text[at:at + block_bytes + WINDOW - 1]))
                held += len(waiting[-1][2])
                if held >= block_bytes:
                    yield waiting
                    waiting, held = [], 0
    if waiting:
        yield waiting


class Block:
    """The strings of some texts; ``settled`` are those that an earlier one of these texts holds."""

    def __init__(self, texts: list[tuple[int, int, bytes]]):
        texts = sorted(texts, key=lambda t: t[:2])
        self.data = np.frombuffer(b"".join(t[2] for t in texts), np.uint8)
        ends = np.cumsum([len(t[2]) for t in texts])
        self.first, last, self.key, self.place = runs_by_gram(self.data, ends)
        owner = np.searchsorted(ends, self.first, side="right")
        self.doc = np.array([t[0] for t in texts], np.int64)[owner]
        self.start = self.first - np.r_[0, ends][owner] + np.array([t[1] for t in texts], np.int64)[owner]
        self.length = last - self.first + WINDOW
        self.settled = np.zeros(len(self.first), bool)
        if len(self.first):
            same = equal_strings(*cut_out(self.data, self.first, self.length))
            self.settled = self.doc > self.doc[np.unique(same, return_index=True)[1]][same]

    def ends(self) -> np.ndarray:
        """A hash of how each string begins and ends, which tells those with the same gram apart."""
        hashes = gram_hashes(self.data)
        return mixed_pair(hashes[self.first], hashes[self.first + self.length - GRAM]) if len(self.first) else self.key

    def packed(self, own: np.ndarray) -> bytes:
        text, _ = cut_out(self.data, self.first[own], self.length[own])
        return packed(np.array([len(own)], np.int64), np.diff(self.doc[own], prepend=0), self.start[own],
                      self.length[own].astype(np.int32), self.place[own].astype(np.uint8), text)


def unpacked_strings(blob: bytes) -> tuple[np.ndarray, ...]:
    """Documents, starts, lengths, places of the gram and bytes of packed strings."""
    raw = _unpacked(blob)
    n, at, part = int(np.frombuffer(raw, np.int64, 1)[0]), 8, []
    for kind, count in ((np.int64, n), (np.int64, n), (np.int32, n), (np.uint8, n), (np.uint8, -1)):
        part.append(np.frombuffer(raw, kind, count, at))
        at += part[-1].nbytes
    return np.cumsum(part[0]), part[1], part[2].astype(np.int64), part[3].astype(np.int64), part[4]


def common_grams(texts: DataFrame) -> np.ndarray:
    """Hashes of the common grams, in order.

    They only decide how strings are dealt out: what is found is the same
    whichever grams are listed, so counting some of the blocks is enough.
    """
    block_bytes, counted = BLOCK_BYTES, COUNTED

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_blocks(batches, block_bytes):
            if crc32(b"%d %d" % part[0][:2]) % counted == 0:
                block = Block(part)
                yield pd.DataFrame({"gram": block.key[~block.settled].view(np.int64), "ends": block.ends()[~block.settled].view(np.int64)})

    least = max(1, COMMON // COUNTED)
    grams = (texts.mapInPandas(count, "gram long, ends long").groupBy("gram", "ends").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("gram").agg(F.count(F.lit(1)).alias("different"), F.sum("n").alias("n"))
             .where((F.col("different") >= least) | (F.col("n") >= EQUAL * least)).select("gram").toPandas())
    return np.sort(grams["gram"].to_numpy(np.int64).view(np.uint64))


def dealt_strings(texts: DataFrame) -> DataFrame:
    """Packed strings by set: those that share a gram, those of common grams, and stretches already settled."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets, block_bytes = size // SET_BYTES + 1, BLOCK_BYTES
    common = texts.sparkSession.sparkContext.broadcast(common_grams(texts))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_blocks(batches, block_bytes):
            block, rows = Block(part), []
            # What needs no partner of the same gram goes to any set, another one for each block.
            home = crc32(b"%d %d" % part[0][:2]) % sets
            settled = block.settled
            if settled.any():
                stretches = block.doc[settled], block.start[settled], (block.start + block.length)[settled]
                rows.append((home, None, None, packed(*stretches)))
            spread = ~settled & np.isin(block.key, common.value)
            if spread.any():
                rows.append((home, None, block.packed(np.flatnonzero(spread)), None))
            open_ = np.flatnonzero(~settled & ~spread)
            target = (block.key[open_] % np.uint64(sets)).astype(np.int64)
            open_ = open_[np.argsort(target, kind="stable")]
            names, cuts = np.unique(np.sort(target), return_index=True)
            rows += [(int(name), block.packed(own), None, None) for name, own in zip(names, np.split(open_, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["set", "strings", "common", "settled"])

    return texts.mapInPandas(send, "set long, strings binary, common binary, settled binary")


def covered_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, start and end of byte stretches that repeat an earlier document; they may overlap."""
    def receive(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.frombuffer(_unpacked(blob), np.int64).reshape(3, -1) for blob in rows["settled"].dropna()]
        parts = [unpacked_strings(blob) for blob in rows["strings"].dropna()]
        if parts:
            found.append(settle(*map(np.concatenate, zip(*parts))))
        frames = []
        for blob in rows["common"].dropna():
            own_docs, starts, lengths, _, data = unpacked_strings(blob)
            covered, (doc, start, window) = single_windows(own_docs, starts, lengths, data)
            found.append(covered)
            frames.append(pd.DataFrame({"doc_id": doc, "start": start, "end": start + WINDOW, "window": window.tolist()}))
        if found:
            doc, start, end = map(np.concatenate, zip(*found))
            frames.append(pd.DataFrame({"doc_id": doc, "start": start, "end": end, "window": None}))
        return pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = staged(dealt_strings(texts).groupBy("set").applyInPandas(
        receive, "doc_id long, start long, end long, window binary"), "repeated_text")
    single = found.where("window is not null")
    # Written out, so that the join may split a window that very many blocks hold.
    holders = staged(single.groupBy("window").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"))
                     .where("last > holder").drop("last"), "repeated_text")
    later = single.join(holders, "window").where("doc_id > holder")
    return found.where("window is null").drop("window").unionByName(later.select("doc_id", "start", "end"))


def _unpacked(blob: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompressobj().decompress(blob)


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the bytes that stay) of every document."""
    docs = with_ids(docs)
    by_doc = covered_stretches(docs).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, text, starts, ends in zip(batch["doc_id"], batch["text"], batch["starts"], batch["ends"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                removed = spans = 0
                if starts is not None:
                    change = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
                    gone = np.cumsum(change)[:-1] > 0
                    removed, spans = int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum())
                    data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((i, len(data) + removed, removed, spans, hashlib.sha256(data).hexdigest(), data))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return as_given(docs.select("doc_id", "text").join(by_doc, "doc_id", "left").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
