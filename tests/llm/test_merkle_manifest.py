"""The Merkle manifest against a tree built in memory, over rows made up for the test."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from floorcast.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    fields = [row[0], row[1], row[2], row[3], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def climb(levels, i, node, proof):
    for nodes in levels[:-1]:
        run = i - i % 16
        left, right = nodes[run:i], nodes[i + 1:run + 16]
        proof += left + right
        node, i = digest("".join(left + [node] + right)), i // 16
    return node


def brute_force(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append((row[0] is not None, row[0] or 0, leaf(row, row[4]), row))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([l for _, _, l, _ in sorted(by_source[s], key=lambda r: r[:3])]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    out = []
    for place, source in enumerate(names):
        for i, (_, _, own, row) in enumerate(sorted(by_source[source], key=lambda r: r[:3])):
            changed = row[0] is not None and row[0] % 3 == 0 and row[4] is not None
            proof = []
            subroot = climb(trees[source], i, leaf(row, row[4].lower()) if changed else own, proof)
            folded = climb(top, place, subroot, proof)
            out.append((row[0], own, trees[source][-1][0], digest("".join(proof)), folded))
    return sorted(out, key=str), top[-1][0]


def manifest_of(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return merkle_manifest.build(docs, {"text": F.lower("text")}, F.col("doc_id") % 3 == 0)


def rows_of(manifest):
    return sorted(((r.doc_id, r.leaf, r.subroot, r.proof_sha256, r.own_root)
                   for r in manifest.versions().collect()), key=str)


def test_equals_a_tree_in_memory(spark):
    rows = [(i, "big", "en", i, f"Text {i}", "") for i in range(merkle_manifest.BLOCK + 4)]
    rows += [(i + 10000, f"s{i % 20}", None, None, "É" * i, "") for i in range(60)]
    rows += [(20000, None, "en", 1, None, ""), (20001, None, "en", 1, "", ""), (20002, "", "x", 2, "Long " * 20000, ""),
             (None, "big", "en", 1, "No id", ""), (30000, "one", "en", 1, "Alone", ""), (5, "big", "en", 5, "Text 5", ""),
             (5, "big", "en", 5, "Other", ""), (2**60 + 1, "big", "en", 5, "Last", "")]
    manifest = manifest_of(spark, rows)
    want, root = brute_force(rows)
    assert manifest.root == root
    assert rows_of(manifest) == want


def test_single_row_and_empty_table(spark):
    one = manifest_of(spark, [(1, "a", None, 1, "Text", "")])
    assert one.versions().first().ancestors == [] and one.versions().first().leaf == one.root
    assert one.versions().first().own_root == one.root
    # Changing the only row changes the root itself.
    changed = manifest_of(spark, [(3, "a", None, 1, "Text", "")]).versions().first()
    assert changed.own_root == leaf((3, "a", None, 1), "text") != changed.leaf
    none = manifest_of(spark, [])
    assert none.root is None and none.versions().count() == 0
