"""Delta-maintained totals against counting anew, over rows made up for the test."""

from collections import defaultdict

from floorcast.llm.token_counts import TokenTotals, default_ranks, encoding
from floorcast.session import new_work_dir

SCHEMA = "doc_id long, source string, lang string, text string, tokens string"


def counted(docs):
    tokenizer, out = encoding(default_ranks()), defaultdict(lambda: [0, 0, 0])
    for source, lang, text in docs.values():
        for i, n in enumerate((1, len(text or ""), len(tokenizer.encode_ordinary(text or "")))):
            out[source, lang][i] += n
    return {k: tuple(v) for k, v in out.items()}


def totals(rollup):
    return {(r.source, r.lang): (r.documents, r.characters, r.tokens) for r in rollup.totals().collect()}


def test_batches(spark):
    rollup = TokenTotals(spark, new_work_dir(spark, "t"))
    assert totals(rollup) == {}
    state = {i: (["a", "b", None][i % 3], "en" if i % 2 else None, f"text number {i}" * (i % 5)) for i in range(60)}
    state |= {100: ("a", "en", None), 101: ("a", "en", ""), 102: ("b", "de", "long word " * 20000)}
    frame = lambda rows: spark.createDataFrame([(i, *row, "x") for i, row in rows], SCHEMA)
    assert rollup.commit("one", frame([*state.items(), (5, state[5])]))
    assert totals(rollup) == counted(state)
    revised = {5: ("new", "fr", "moved"), 6: state[6], 200: ("a", "en", "added")}
    gone = spark.createDataFrame([(7,), (8,), (999,)], "doc_id long")
    assert rollup.commit("two", frame(revised.items()), deleted=gone)
    state = {k: v for k, v in (state | revised).items() if k not in (7, 8)}
    assert totals(rollup) == counted(state)
    # Repeating a committed batch, in a new session's object, changes nothing.
    assert not TokenTotals(spark, rollup.path).commit("two", frame(revised.items()), deleted=gone)
    assert totals(rollup) == counted(state)
    assert rollup.commit("three", frame([]))
    assert totals(rollup) == counted(state)
    assert rollup.version() == 3 and sum(r.documents for r in rollup.totals(1).collect()) == 63
    # Totals of a commit that broke off before it was listed don't count, and are written again.
    rollup.totals(1).write.parquet(f"{rollup.path}/totals/version=4")
    assert totals(rollup) == counted(state)
    assert rollup.commit("four", frame([]), deleted=spark.createDataFrame([(200,)], "doc_id long"))
    del state[200]
    assert totals(rollup) == counted(state)
