"""Sampled segmentations, over texts made up for the test."""

import itertools
from collections import Counter

import numpy as np
import pytest

from floorcast.llm import piece_sampling
from floorcast.llm.piece_sampling import PieceSampler, decode_pieces, sample_pieces

ROWS = [(1, "Hello  wörld\n▁x▁ y"), (2, None), (3, ""), (4, " "), (5, "a " * 60000), (6, "x" * 30000), (7, "日本語 \U0001f600 \x00\t"),
        (8, "   leading and trailing   "), (8, "   leading and trailing   "), (9, " ".join(["others", "thinking", "reading"] * 2000))]
SCHEMA = "doc_id long, text string, pieces string"


def test_lossless_and_reproducible(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], SCHEMA)
    encoded = sample_pieces(docs)
    got = sorted((r.doc_id, tuple(r.pieces), r.n_pieces, r.lossless) for r in encoded.collect())
    assert len(got) == len(ROWS) and all(r[3] and len(r[1]) == r[2] for r in got)
    assert got == sorted((r.doc_id, tuple(r.pieces), r.n_pieces, r.lossless) for r in sample_pieces(docs.repartition(7)).collect())
    assert sorted(map(tuple, decode_pieces(encoded).collect())) == sorted((i, t or "") for i, t in ROWS)
    other = {r.doc_id: tuple(r.pieces) for r in sample_pieces(docs, seed=1).collect()}
    assert other[9] != next(r[1] for r in got if r[0] == 9)
    assert sample_pieces(docs.limit(0)).count() == 0


def test_drawn_by_their_probability():
    sampler = PieceSampler(piece_sampling.default_model())
    word, n = " there", 40000
    ids, counts = sampler.encode(list(range(n)), [word[1:]] * n)
    drawn = Counter(tuple(x) for x in np.split(ids, np.cumsum(counts)[:-1]))
    chance = {}
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        parts = [sampler.pieces.get(word[a:b].encode()) for a, b in itertools.pairwise(at)]
        if all(parts):
            chance[tuple(parts)] = np.exp(sampler.log_weight[parts].sum())
    total = sum(chance.values())
    assert set(drawn) <= set(chance)
    for way, p in chance.items():
        assert drawn[way] / n == pytest.approx(p / total, abs=0.01)
