"""The language model against direct counts, over texts made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorcast.llm import language_model as lm


def words_of(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", low)] + [lm.END]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    out = []
    for i in range(900):
        # Two made-up languages whose words never mix.
        letters = ("abcde", "vwxyz")[i % 2]
        word = lambda: "".join(rng.choice(letters) for _ in range(rng.randrange(1, 6)))
        out.append((i, " ".join(word() for _ in range(rng.randrange(1, 80))), "n"))
    return out + [(1000, None, None), (1001, "", None), (1002, "É Ab\x0bAB", "x"), (1003, "w " * 30000, "x"), (1004, "x" * 50000, "x")]


def test_scores(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    model = lm.train(docs.where("doc_id % 10 <> 0"), listed=300)
    seen = Counter(w for i, t, _ in rows if i % 10 for w in words_of(t))
    total = sum(seen.values())
    assert (model.n_tokens, model.n_words) == (total, len(seen))
    # Words have vectors of their own also beyond the listed ones.
    assert len(model.vectors.items) > len(model.listed) == 300
    got = {r.doc_id: r for r in model.score(docs).collect()}
    assert len(got) == len(rows)
    classes = {w: model.own.get(w, lm.ending_class(w)) for w in seen}
    by_class, within, vectors = np.exp(model.log_next), model.within(), model.vectors
    unknown_next = model.unknown_next()

    def known_chance(far, near, before, w):
        single = vectors.per_count(np.array([before]), np.array([vectors.item(w)]))[0]
        return seen[w] * (by_class[far, near, classes[w]] * within[classes[w]] + single) / 2

    unknown_chance = lambda far, near, before: (unknown_next[far, near] + vectors.unknown[before]) / 2
    for i, text, _ in rows:
        words, far, near, before, score = words_of(text), 0, 0, vectors.item(lm.END), 0.0
        for w in words:
            score += math.log10(known_chance(far, near, before, w) if w in seen else unknown_chance(far, near, before))
            far, near, before = near, classes.get(w, lm.ending_class(w)), vectors.item(w)
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in seen for w in words))
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score == pytest.approx(score)
    # Better than word frequencies on texts it has not seen.
    held = [got[i] for i, _, _ in rows if i % 10 == 0 and i < 900]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.97
    # All known words and one unknown word share a chance of one.
    for far, near, before in [(0, 0, 0), (5, 70, 299), (3, 2, 310)]:
        known = sum(known_chance(far, near, before, w) for w in seen)
        assert known + unknown_chance(far, near, before) == pytest.approx(1)


def test_words_of_one_ending_differ_by_the_word_before(spark):
    rng = random.Random(3)
    # Made-up texts: "york" only follows "new" and "work" only follows "hard", among many other words.
    other = ["".join(rng.choices("abcdefg", k=3)) for _ in range(150)]
    texts = [" ".join(rng.choice(["new york", "hard work", *rng.choices(other, k=6)]) for _ in range(60)) for _ in range(600)]
    model = lm.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    tried = spark.createDataFrame(enumerate(["new york", "new work", "hard work", "hard york"]), "doc_id long, text string")
    new_york, new_work, hard_work, hard_york = (r.score for r in model.score(tried).orderBy("doc_id").collect())
    assert new_york > new_work + 0.5 and hard_work > hard_york + 0.5


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = lm.train(docs.limit(0)).score(docs).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.base_score) for r in got] == [(3, 0, 0.0), (1, 0, 0.0)]
    assert all(math.isfinite(r.score) for r in got)
    assert lm.train(docs).score(docs.where(F.lit(False))).count() == 0
