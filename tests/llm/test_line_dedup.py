"""Dropping shared lines against brute force, over texts made up for the test."""

from collections import defaultdict

from floorcast.llm import line_dedup

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
MENU, NOTE = "Home | About us | Contact", "Überall Rechte vorbehalten – ÄÖÜ"


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def brute_force(docs):
    def age(doc):
        return (doc[0] is not None, doc[0] or 0)
    holders = defaultdict(set)
    for doc in docs:
        for line in (doc[1] or "").split("\n"):
            holders[key(line)].add(doc[:2])
    out = []
    for doc in docs:
        lines = (doc[1] or "").split("\n")
        kept = [l for l in lines if len(key(l)) < 20 or len(holders[key(l)]) < 3 or max(holders[key(l)], key=age) == doc[:2]]
        out.append((doc[0], len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    docs = [(i, f"{MENU}\nOwn line number {i} of this text\n  {MENU.upper()}\t\n{NOTE}\nshort", i) for i in range(300)]
    docs += [(1000, None, 0), (1001, "", 0), (1002, "\n\n", 0), (1003, MENU, 1), (1003, MENU, 1), (None, MENU, 2),
             (1004, "\n".join(f"line {i} of a long document {i % 150}" for i in range(4000)), 0),
             (1005, "\n".join(f"line {i} of a long document {i % 150}" for i in range(3, 4000, 3)), 0),
             (1006, "\n".join(f"LINE {i} of a long document {i % 150}\r" for i in range(0, 4000, 6)), 0),
             (2**60 + 1, NOTE + "\n" + NOTE, 0), (1007, "exactly twenty chars\nnineteen characters", 0),
             (1008, "exactly twenty chars\nnineteen characters", 0), (1009, "exactly twenty chars \nnineteen characters", 0)]
    # "kept" clashes with a column of the result.
    table = spark.createDataFrame(docs, "doc_id long, text string, kept long").repartition(4)
    got = line_dedup.with_kept_text(table, line_dedup.keep_bitmaps(table))
    assert sorted((tuple(r) for r in got.select("doc_id", "n_lines", "n_dropped", "kept").collect()), key=str) == brute_force(docs)
    plan = got._jdf.queryExecution().toString()
    assert "Python" not in plan and "InPandas" not in plan and "InArrow" not in plan


def test_equal_ids_with_other_texts_are_other_documents(spark):
    docs = spark.createDataFrame([(1, f"{MENU}\n{i}") for i in range(4)], "doc_id long, text string")
    got = line_dedup.with_kept_text(docs, line_dedup.keep_bitmaps(docs)).collect()
    assert sorted(r.n_dropped for r in got) == [0, 1, 1, 1]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.with_kept_text(none, line_dedup.keep_bitmaps(none)).count() == 0
