"""Ranked search against scoring every document, over texts made up for the test."""

import math
import random
import re
from collections import Counter

from floorcast.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def brute_force(docs, items, k=20):
    counted = [(i, Counter(terms(t))) for i, t, _ in docs if terms(t)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in set(items):
        scored = []
        for doc_id, c in counted:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, _, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def made_up_texts(n):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Ünïted", "ÉCOLE", "école", "x-ray", "a_b", " ", "it's", "NAÏVE"]
    picked = lambda size: " ".join(words[int(len(words) * rng.random() ** 3)] for _ in range(size))
    return [picked(rng.choice([1, 5, 40, 200, 2000])) for _ in range(n)], picked


def test_equals_scoring_every_document(spark):
    texts, picked = made_up_texts(400)
    docs = [(i, t, i) for i, t in enumerate(texts)] + [(1000, None, 0), (1001, "", 0), (1002, "-.- \n", 0), (None, texts[3], 0)]
    docs += [(i + 2000, texts[7], 0) for i in range(40)] + [(5, texts[5], 5), (2**60 + 1, texts[7], 0)]
    items = [(i, picked(30)) for i in range(12)] + [(12, texts[7]), (13, None), (14, "..."), (15, "w0 w0 W0 école"), (12, texts[7]),
                                                    (None, "w1 w2"), (16, "unheard")]
    # "score" clashes with a column of the result.
    index = lexical_search.index_documents(spark.createDataFrame(docs, "doc_id long, text string, score long").repartition(3))
    got = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items)


def test_most_documents_are_excluded_by_their_bound(spark):
    texts, picked = made_up_texts(1500)
    block = [b for b in lexical_search._index_blocks(
        lexical_search.pa.RecordBatch.from_pydict({"doc_id": [i], "text": [t]}) for i, t in enumerate(texts))]
    scored = []
    plain = lexical_search._Scorer.score
    query = Counter(terms("w290 w291 w292 w293 w294"))
    hashes = lexical_search.np.array([lexical_search.xxhash.xxh3_64_intdigest(t.encode()) for t in query], "uint64")
    q = lexical_search._Query(1, [t.encode() for t in query], hashes, [1000] * len(query))
    for b in block:
        scorer = lexical_search._Scorer(b.to_pylist()[0], 1500, 1500 * 450)
        exact = [plain(scorer, row, q) for row in range(len(scorer.doc_ids))]
        bounds = scorer.bounds(q)
        assert (bounds >= exact).all()
        scored += [(e > 0, u > 0) for e, u in zip(exact, bounds)]
    assert sum(u for _, u in scored) < sum(e for e, _ in scored) + 0.2 * len(scored)


def test_small_query_groups_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", 2)
    docs = [(1, "a b", 0), (2, "b c", 0), (3, "c", 0)]
    items = [(1, "a b"), (2, "c"), (3, "b c")]
    index = lexical_search.index_documents(spark.createDataFrame(docs, "doc_id long, text string, n long"))
    got = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items)
    assert lexical_search.search(index, spark.createDataFrame([], "item_id long, text string")).count() == 0
    none = lexical_search.index_documents(spark.createDataFrame([], "doc_id long, text string"))
    assert lexical_search.search(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0
