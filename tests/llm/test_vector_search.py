"""Nearest vectors against brute force, over vectors made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from floorcast.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def found(spark, rows, k, monkeypatch=None):
    vectors = vector_search.usable_vectors(spark.createDataFrame([(i, v, None, "x") for i, v in rows], SCHEMA))
    got = vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 5 == 0), k).collect()
    return sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got)


def wanted(rows, k):
    rows = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v in rows
            if v and None not in v and np.isfinite(v).all() and np.any(v)]
    out = []
    for q, a in rows:
        if q % 5 == 0:
            best = sorted((-(a * b).sum(), i) for i, b in rows if i != q and len(a) == len(b))[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


def test_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 50)
    monkeypatch.setattr(vector_search, "CANDIDATE_ROWS", 90)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=8) * 10.0 ** rng.integers(-3, 3)).tolist()) for i in range(600)]
    rows += [(i, [1.0] * 8) for i in range(600, 800)]  # many equal vectors: ties go to the smaller id
    rows += [(900, None), (905, []), (910, [0.0] * 8), (915, [float("nan")] + [1.0] * 7), (920, [None] + [1.0] * 7),
             (925, [float("inf")] * 8), (930, [1.0, 2.0]), (931, [3.0, 4.0]), (935, [1e-40] * 8)]
    got, want = found(spark, rows, 7), wanted(rows, 7)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-12, atol=0)


def test_few_or_no_candidates(spark):
    assert found(spark, [(0, [1.0]), (1, [2.0])], 20) == [(0, 1, 1, 2.0)]
    assert found(spark, [(0, [1.0])], 20) == []
    assert found(spark, [], 20) == []
