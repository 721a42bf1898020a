"""Missing, very large and repeated ids: no operator may fail, change an id or lose a text.  All texts are made up."""

import os

import pytest

import corpus_pipeline
from floorcast.llm import (exact_dedup, language_model, mixing, piece_sampling, repeated_text, simhash, token_counts,
                           toxicity)
from floorcast.session import new_work_dir

LARGE = 2**60 + 1
SHARED = "a long passage that stands in more than one of these texts, word for word"
ROWS = [(None, f"first text without an id {SHARED}", "en", "a"), (None, "second text without an id, on other matters", "en", "b"),
        (LARGE, f"a text with a large id {SHARED}", None, "a"), (7, "one of two texts under id seven about rivers", "en", None),
        (7, "the other text under id seven which speaks of mountains", "en", "b"), (8, "plain words about nothing much", "en", "a"),
        (8, "plain words about nothing much", "en", "a"), (9, None, None, None)]
IDS = {None, 7, 8, 9, LARGE}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")


def ids(result):
    return {r.doc_id for r in result.select("doc_id").collect()}


def test_every_operator_returns_the_ids_as_they_are(spark, docs):
    assert ids(language_model.train(docs).score(docs)) == IDS
    labels = spark.createDataFrame([(7, 1), (8, 0)], "doc_id long, toxic int")
    assert ids(toxicity.fit(docs, labels).score(docs)) == IDS
    assert ids(simhash.near_duplicates(docs)) == IDS
    assert ids(mixing.mix(docs)) == IDS
    found = repeated_text.without_repeats(docs)
    assert ids(found) == IDS and {r.doc_id for r in found.where("n_removed > 0").collect()} == {None}
    if os.environ.get("TOKENIZER_DIR"):
        assert ids(piece_sampling.sample_pieces(docs)) == IDS
        totals = token_counts.TokenTotals(spark, new_work_dir(spark, "t"))
        totals.commit("first", docs)
        assert sum(r.documents for r in totals.totals().collect()) == 6


def test_no_filter_loses_a_text(spark, docs):
    texts = {t or "" for _, t, _, _ in ROWS}
    for kept in (exact_dedup.keep_unique(docs, exact_dedup.DigestIndex(spark, new_work_dir(spark, "t"), 4)),
                 simhash.keep_one_of_each(docs)):
        rows = kept.collect()
        assert {r.text or "" for r in rows} == texts and len(rows) == len(texts) and kept.columns == docs.columns
    mixed = corpus_pipeline.mixed_by_source(spark, docs, "").collect()
    assert {r.text for r in mixed} <= texts and {r.doc_id for r in mixed} <= IDS


def test_a_source_of_low_quality_texts_is_mixed_whole_over_many_slots(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_ROWS", 100)
    low = spark.range(5000).selectExpr("id AS doc_id", "'@@@@ #### 1234 5678' AS text", "'a' AS source")
    taken = mixing.mix(low)
    assert taken.selectExpr("sum(taken)").first()[0] == 5000 * 4
