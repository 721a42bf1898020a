"""Fingerprints and components against brute force, over rows made up for the test."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from floorcast.llm.components import connected_components
from floorcast.llm.simhash import fingerprint, keep_one_of_each, near_duplicates, near_links


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, near):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and near(a, b):
                    label[a], changed = label[b], True
    return label


def test_fingerprints():
    for text in [None, "", " \t", "One", "One two", "É Été x y z\x0bA b", "a " * 70000, "the quick brown fox jumps over"]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_components_of_documents(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("alpha beta gamma delta eps zeta eta theta iota kappa".split()) + str(rng.randrange(40))
    texts = [None, "", "  ", "x", "X"]
    for _ in range(12):
        base = [word() for _ in range(150)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(150)] = word()
            texts.append(" ".join(copy))
    rows = [(1000 - 3 * i, t, "f") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    bits = {i: plain_fingerprint(t) for i, t, _ in rows}
    want = components(sorted(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{bits[i]:016x}", want[i]) for i in bits}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_every_link_is_found(spark):
    rng = random.Random(5)
    rows, near = [], []
    for i in range(400):
        bits = rng.getrandbits(64)
        other = bits
        for b in rng.sample(range(64), rng.choice([1, 2, 3, 3, 3, 4])):
            other ^= 1 << b
        rows += [(2 * i, bits), (2 * i + 1, other)]
        near += [(2 * i, 2 * i + 1)] if (bits ^ other).bit_count() <= 3 else []
    signed = [(i, b - (1 << 64) if b >> 63 else b) for i, b in rows]
    found = near_links(spark.createDataFrame(signed, "id long, bits long")).collect()
    assert {tuple(sorted((r.a, r.b))) for r in found} == set(near)


def test_long_chain(spark):
    links = spark.range(500).select(((F.col("id") * 7919) % 501).alias("a"), (((F.col("id") + 1) * 7919) % 501).alias("b"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {n: 0 for n in range(1, 501)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
