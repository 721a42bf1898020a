"""Sample SentencePiece segmentations of whole texts, and decode them without loss.

No piece reaches from a letter into the next space, so a text falls apart into
chunks (spaces and the word after them) whose lattices of possible pieces are
independent.  Forward sums over a chunk's lattice are computed once and kept;
segmentations are then drawn backwards for many chunks at a time.  Every draw
comes from a hash of the row's key and its place in the text, so a row gets the
same segmentation in every run, on any partitioning.

Characters without a piece, the space mark itself included, are spelled in byte
pieces, which makes decoding exact for every text.

Defined results for unusual input: null and empty texts have no pieces; repeated
rows get equal pieces; a row without an id is drawn by its text; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from floorcast.llm.text import as_given, with_ids

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
CHUNK = re.compile(r" +[^ ]*")
CHUNKS_AT_ONCE = 200_000
# Spelling a character in bytes is for characters without a piece.
BYTE_LOG_WEIGHT = -40.0


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def mixed(x: np.ndarray) -> np.ndarray:
    """SplitMix64: a well-mixed hash of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Lattices:
    """Lattices of many chunks in flat arrays.

    Each byte of a chunk has a node behind it; the edges into a node are
    neighbours, with the running sum of their chances.
    """

    def __init__(self):
        self.entry = np.zeros(0, np.int32)  # first edge into each node; -1 for the first node of a chunk
        self.sums = np.zeros(0, np.float32)
        self.back = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)

    def extended(self, other: Lattices) -> Lattices:
        both = Lattices()
        both.entry = np.concatenate([self.entry, np.where(other.entry < 0, -1, other.entry + len(self.sums))]).astype(np.int32)
        for name in ("sums", "back", "ids"):
            setattr(both, name, np.concatenate([getattr(self, name), getattr(other, name)]))
        return both


class PieceSampler:
    """Samples segmentations with the pieces of one model.

    A model of merge ranks has no probabilities; pieces then weigh
    ``(rank + 3) ** -sharpness``.  ``remembered`` bounds the lattice edges kept
    for chunks that come again.
    """

    def __init__(self, model_file: str, seed: int = 0, sharpness: float = 1.0, remembered: int = 8_000_000):
        model = SentencePieceProcessor(model_file=model_file)
        self.seed, self.remembered = seed, remembered
        self.byte_ids = np.full(256, -1, np.int32)
        self.pieces, spelled, steps = {}, [], [[0] * 256]
        self.log_weight = np.full(model.vocab_size(), BYTE_LOG_WEIGHT)
        piece_at = [-1]
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                spelled.append(b"")
            else:
                spelled.append(piece.replace(SPACE_MARK, " ").encode())
                self.log_weight[i] = -sharpness * np.log(3.0 - model.get_score(i))
                self.pieces[spelled[-1]] = i
                at = 0
                for byte in spelled[-1]:
                    if not steps[at][byte]:
                        steps[at][byte] = len(steps)
                        steps.append([0] * 256)
                        piece_at.append(-1)
                    at = steps[at][byte]
                piece_at[at] = i
        if (self.byte_ids < 0).any():
            raise ValueError("lossless decoding needs a model with byte pieces")
        self.steps, self.piece_at = np.array(steps, dtype=np.int32), np.array(piece_at, dtype=np.int32)
        # ASCII characters that are pieces need no spelling in bytes.
        self.spell = np.array([b >= 128 or bytes([b]) not in self.pieces for b in range(256)])
        self.lengths = np.array([len(s) for s in spelled])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)
        self.known: dict[str, int] = {}
        self.kept = Lattices()

    def _laid_out(self, chunks: list[str]) -> tuple[Lattices, np.ndarray]:
        """The lattices of ``chunks`` with their forward sums, and the last node of each."""
        spelled = [c.encode("utf-8", "surrogatepass") for c in chunks]
        data = np.frombuffer(b"".join(spelled), np.uint8)
        sizes = np.array([len(s) for s in spelled])
        ends = np.cumsum(sizes)
        chunk = np.repeat(np.arange(len(chunks)), sizes)
        left = ends[chunk] - np.arange(len(data))
        offset = sizes[chunk] - left

        at = np.flatnonzero(self.spell[data])
        found = [(at, np.ones(len(at), np.int64), self.byte_ids[data[at]])]
        at, state, length = np.arange(len(data)), self.steps[0][data], 1
        while len(at):
            piece = self.piece_at[state]
            own = piece >= 0
            found.append((at[own], np.full(int(own.sum()), length), piece[own]))
            go = (state > 0) & (left[at] > length)
            at, state = at[go], state[go]
            state = self.steps[state, data[at + length]]
            at, state = at[state > 0], state[state > 0]
            length += 1
        start, length, piece = map(np.concatenate, zip(*found))

        # Edges by the offset of their end, so that one sweep over offsets serves all chunks.
        until = offset[start] + length
        order = np.lexsort((chunk[start], until))
        start, length, piece, until = start[order], length[order], piece[order], until[order]
        from_node = start + chunk[start]
        to_node = from_node + length
        first = np.flatnonzero(np.r_[True, to_node[1:] != to_node[:-1]]) if len(order) else np.zeros(0, np.int64)
        many = np.diff(np.r_[first, len(order)])
        weight = self.log_weight[piece]
        forward = np.zeros(len(data) + len(chunks))
        made = Lattices()
        made.sums = np.ones(len(order), np.float32)
        turns = np.searchsorted(until[first], np.arange(1, int(sizes.max(initial=0)) + 2))
        for low, high in zip(turns[:-1], turns[1:]):
            edges = slice(first[low], first[high] if high < len(first) else len(order))
            group, n = first[low:high] - edges.start, many[low:high]
            value = forward[from_node[edges]] + weight[edges]
            top = np.maximum.reduceat(value, group)
            chance = np.exp(value - np.repeat(top, n))
            total = np.add.reduceat(chance, group)
            forward[to_node[first[low:high]]] = top + np.log(total)
            chance /= np.repeat(total, n)
            # Each node's sums are taken on their own, so they don't depend on what else is laid out.
            run = chance.copy()
            for nth in range(1, int(n.max())):
                at = group[n > nth] + nth
                run[at] += run[at - 1]
            run[group + n - 1] = 1
            made.sums[edges] = run
        made.back, made.ids = length.astype(np.int32), piece.astype(np.int32)
        made.entry = np.full(len(forward), -1, np.int32)
        made.entry[to_node[first]] = first
        return made, ends + np.arange(len(chunks))

    def encode(self, keys: list[int], texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts one after another, and how many each has."""
        ids, counts = [], np.zeros(len(texts), dtype=np.int64)
        at = 0
        while at < len(texts):
            chunks, owners, start = [], [], at
            while at < len(texts) and len(chunks) < CHUNKS_AT_ONCE:
                own = CHUNK.findall(" " + texts[at]) if texts[at] else []
                chunks += own
                owners.append(len(own))
                at += 1
            got, by_chunk = self._draw(chunks, np.array(keys[start:at], dtype=np.int64), np.array(owners, dtype=np.int64))
            ids.append(got)
            ends = np.cumsum(owners)
            sums = np.r_[0, np.cumsum(by_chunk)]
            counts[start:at] = sums[ends] - sums[ends - owners]
        return (np.concatenate(ids) if ids else np.zeros(0, np.int32)), counts

    def _draw(self, chunks: list[str], keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, new = self.known, {}
        last = np.empty(len(chunks), dtype=np.int64)
        for n, chunk in enumerate(chunks):
            node = known.get(chunk)
            # New chunks are numbered downwards from -1 until they are laid out.
            last[n] = new.setdefault(chunk, -1 - len(new)) if node is None else node
        lattices = self.kept
        if new:
            made, ends = self._laid_out(list(new))
            ends += len(lattices.entry)
            lattices = lattices.extended(made)
            fresh = last < 0
            last[fresh] = ends[-1 - last[fresh]]
            if len(lattices.sums) <= self.remembered:
                known.update(zip(new, ends.tolist()))
                self.kept = lattices
        sums, back, ids, entry = lattices.sums, lattices.back, lattices.ids, lattices.entry
        place = np.arange(len(chunks)) - np.repeat(np.cumsum(owners) - owners, owners)
        with np.errstate(over="ignore"):
            row = mixed(keys.view(np.uint64) + np.uint64(self.seed * 0x9E3779B97F4A7C15 % (1 << 64)))
            key = mixed(np.repeat(row, owners) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            active, node, drawn = np.arange(len(chunks)), last, []
            while len(active):
                key = mixed(key + np.uint64(0xD1342543DE82EF95))
                chance = (key >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
                edge = entry[node]
                more = np.flatnonzero(sums[edge] <= chance)
                while len(more):
                    edge[more] += 1
                    more = more[sums[edge[more]] <= chance[more]]
                drawn.append((active, ids[edge]))
                node = node - back[edge]
                go = entry[node] >= 0
                active, node, key = active[go], node[go], key[go]
        counts = np.zeros(len(chunks), dtype=np.int64)
        for active, _ in drawn:
            counts[active] += 1
        end = np.cumsum(counts)
        out = np.empty(int(end[-1]) if len(end) else 0, dtype=np.int32)
        for step, (active, got) in enumerate(drawn):
            out[end[active] - 1 - step] = got
        return out, counts

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text that ``ids`` spell, with the space that stands before every text."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.starts[ids] - (ends - lengths), lengths)
        return self.letters[places].tobytes()


def sample_pieces(docs: DataFrame, model_file: str | None = None, seed: int = 0) -> DataFrame:
    """doc_id, pieces (ids), n_pieces, and whether they decode to exactly the text."""
    path = model_file or default_model()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = PieceSampler(path, seed)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                texts = [t or "" for t in part["text"]]
                ids, counts = sampler.encode(part["doc_id"].tolist(), texts)
                pieces = np.split(ids, np.cumsum(counts)[:-1])
                exact = [sampler.decode(p)[1:] == t.encode("utf-8", "surrogatepass") for p, t in zip(pieces, texts)]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "pieces": pieces, "n_pieces": counts, "lossless": exact})

    return as_given(with_ids(docs).select("doc_id", "text").mapInPandas(
        encode, "doc_id long, pieces array<int>, n_pieces long, lossless boolean"))


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id and text from doc_id and pieces."""
    path = model_file or default_model()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = PieceSampler(path)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [
                sampler.decode(np.asarray(p, dtype=np.int64))[1:].decode("utf-8", "surrogatepass") for p in batch["pieces"]]})

    return encoded.select("doc_id", "pieces").mapInPandas(decode, "doc_id long, text string")
