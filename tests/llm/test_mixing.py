"""The mix against water-filling by repetition, over rows made up for the test."""

from collections import defaultdict

import pytest

from floorcast.llm.mixing import mix, mixed_documents, source_targets

SCHEMA = "doc_id long, text string, source string, mixed_copy long"


def shared_by_repetition(sizes, weights=(5, 2, 1), times=3):
    order = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in fixed]
        rest = total - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > times * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: times * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 5, "c": 5000, None: 10}, {"a": 0, "b": 7}, {"a": 0},
    {f"s{i:02d}": (i * 7919) % 1000 for i in range(40)}, {"é": 3, "z": 4, "\U0001f600": 50, "￿": 9}])
def test_targets(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    want = shared_by_repetition(sizes)
    assert {r.source: pytest.approx(r.target) for r in got} == want


def test_taken_words(spark):
    rows = [(i, " ".join(["w"] * (i % 37)), ["hot", "hot", "hot", "a", "b", None][i % 6], i) for i in range(3000)]
    rows += [(5000, None, "a", None), (5001, "\t \n", "a", None), (5002, "x " * 30000, "b", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        assert r.size == len((dict((a, b) for a, b, *_ in rows)[r.doc_id] or "").split())
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(taken[s] == round(target[s]) for s in target)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix(docs).collect()), key=str)
    # Whole epochs come before a partial one.
    for s in target:
        epochs = {r.taken // r.size for r in got if r.source == s and r.size}
        assert max(epochs) - min(epochs) <= 1
    copies = mixed_documents(docs)
    assert copies.columns == docs.columns
    assert copies.count() == sum(-(-r.taken // r.size) for r in got if r.taken)


def test_better_documents_come_first(spark):
    rows = [(i, "word " * 10 if i % 2 else "a1 || 93 #$ 0 %% 11 -- 5 6", s, None)
            for i in range(4000) for s in ["a" if i < 2000 else "b"]]
    got = mix(spark.createDataFrame(rows, SCHEMA), weights=(1.0, 9.0)).where("source = 'a'").collect()
    good, bad = (sum(r.taken for r in got if r.doc_id % 2 == k) for k in (1, 0))
    assert good > 1.5 * bad


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0
