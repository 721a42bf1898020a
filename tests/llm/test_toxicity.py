"""Restoring and scoring, over texts with rude and disguised words made up for the test."""

import random

import numpy as np
import pytest

from floorcast.llm import toxicity

RUDE = ["idiot", "stupid", "loser", "worthless"]
PLAIN = ("the of and to in is that it for on was with as are this be at by from have or one had not but what all were "
         "when there can an your which their said if do will each about how up out them then she many some so these "
         "would other into has more her two like him see time could no make than first been its who now people my made "
         "over did down only way find use may water long little very after words called just where most know").split()


def disguised(rng, word):
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join(word)
    if kind == 1:
        swaps = {"i": "1", "o": "0", "e": "3", "s": "5", "t": "7"}
        return "".join(swaps.get(c, c) for c in word)
    at = rng.randrange(len(word))
    return word[:at] + word[at] * rng.randrange(3, 6) + word[at + 1:]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    rows = []
    for i in range(2400):
        words = [rng.choice(PLAIN) for _ in range(rng.randrange(20, 200))]
        toxic = i % 6 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in corpus], "doc_id long, text string, score string")
    labels = spark.createDataFrame([*((i, x) for i, _, x in corpus if i % 4), (2, None), (99999, 1)], "doc_id long, toxic int")
    return toxicity.fit(docs, labels)


def test_disguised_words_are_restored(model):
    rng = random.Random(4)
    restore = toxicity.Restorer(model.characters)
    tried = [(w, disguised(rng, w)) for w in RUDE * 60]
    right = np.mean([restore(f"this is {d}, so") == f"this is {w}, so" for w, d in tried])
    assert right > 0.85


def test_spaced_words_with_symbols_are_restored(model):
    restore = toxicity.Restorer(model.characters)
    for hidden, word in [("s t u p ! d", "stupid"), ("i d ! o t", "idiot"), ("$ t u p i d", "stupid"), ("w h o", "who"), ("n 0 w", "now")]:
        assert restore(f"this is {hidden}, so") == f"this is {word}, so"
    for text in ["1 2 3", "5 + 3", "a b c"]:
        assert restore(text) == text


def test_ordinary_text_stays(model):
    restore = toxicity.Restorer(model.characters)
    for text in ["", "the people will see 1234 555-2186", "all been good, too", "a b c", " ".join(PLAIN)]:
        assert restore(text) == text


def test_held_out_texts(spark, corpus, model):
    rng = random.Random(6)
    rows = [(i, t, None) for i, t, _ in corpus if i % 4 == 0]
    hidden = [(10000 + n, f"the people will {disguised(rng, RUDE[n % 4])} see", None) for n in range(100)]
    odd = [(20000, None, None), (20001, "", None), (20002, "a " * 50000, None), (20003, "x" * 100000, None)]
    docs = spark.createDataFrame(rows + hidden + odd, "doc_id long, text string, score string")
    got = {r.doc_id: r.score for r in model.score(docs).collect()}
    assert len(got) == len(rows + hidden + odd)
    assert all((got[i] >= 0.3) == (i % 6 == 0) for i, _, _ in rows)
    assert np.mean([got[i] >= 0.3 for i, _, _ in hidden]) > 0.85
    assert all(0 <= got[i] < 0.3 for i, _, _ in odd)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = {r.score for r in toxicity.fit(docs, none).score(docs).collect()}
    assert len(scores) == 1 and max(scores) < 0.1
    assert toxicity.fit(docs.limit(0), none).score(docs.limit(0)).count() == 0
