"""Exact de-duplication against brute force, over rows made up for the test."""

import hashlib
from collections import defaultdict

from floorcast.llm.exact_dedup import DigestIndex, keep_unique
from floorcast.session import new_work_dir

SCHEMA = "doc_id long, text string, kept_id string"
ROWS = [(1, "a", "x"), (2, "a", None), (3, None, "y"), (4, "", None), (5, "A", "z"), (6, "long " * 20000, None),
        (7, "long " * 20000, None), (8, " a", None), (5, "A", "z")]


def test_one_row_per_document(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = DigestIndex(spark, new_work_dir(spark, "t"), 4).deduplicate(docs).collect()
    groups = defaultdict(list)
    for i, text, _ in ROWS:
        groups[text or ""].append(i)
    want = sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in ROWS)
    assert sorted(map(tuple, got)) == want


def test_later_batches_meet_the_index(spark):
    path = new_work_dir(spark, "t")
    DigestIndex(spark, path, 4).deduplicate(spark.createDataFrame(ROWS, SCHEMA)).count()
    index = DigestIndex(spark, path, 4)
    later = index.deduplicate(spark.createDataFrame([(20, "a", None), (21, "new", None), (22, "new", None)], SCHEMA))
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in later.collect()) == [(20, 2, False), (21, 22, False), (22, 22, True)]
    assert index.entries().count() == 6
    assert "SortMergeJoin" in later._jdf.queryExecution().toString()


def test_kept_rows_and_empty_table(spark):
    kept = keep_unique(spark.createDataFrame(ROWS, SCHEMA), DigestIndex(spark, new_work_dir(spark, "t"), 4))
    assert kept.columns == ["doc_id", "text", "kept_id"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 7, 8]
    none = spark.createDataFrame([], SCHEMA)
    assert DigestIndex(spark, new_work_dir(spark, "t"), 4).deduplicate(none).count() == 0
