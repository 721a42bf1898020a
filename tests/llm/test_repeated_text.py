"""Repeated passages against brute force, over texts made up for the test."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorcast.llm import repeated_text


def by_brute_force(rows):
    first = {}
    texts = {i: (t or "").encode() for i, t in rows}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 49):
            first.setdefault(texts[i][at:at + 50], i)
    out = set()
    for i, text in texts.items():
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = b"\x01" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (n and gone[n - 1]) for n, g in enumerate(gone))
        out.add((i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up(seed, n=250):
    rng = random.Random(seed)
    words = [rng.choice("abcdefgh") * rng.randrange(1, 3) + rng.choice(["é", "x", "yz", "\x00"]) for _ in range(60)]
    line = lambda: " ".join(rng.choice(words) for _ in range(rng.randrange(3, 40)))
    shared, rows = [line() for _ in range(25)], []
    for i in range(n):
        text = " ".join(rng.choice(shared) if rng.random() < 0.4 else line() for _ in range(rng.randrange(1, 6)))
        if i % 9 == 0 and rows:
            text = rng.choice(rows)[1]
        if i % 7 == 0:
            text = text.replace("a", "b", 1)
        rows.append((i * 3 % n, text))
    return rows + [(1000, None), (1001, ""), (1002, "a " * 900), (1003, "a " * 500), (1004, "z" * 49), (1005, "z" * 49), (1006, "z" * 50), (1007, "z" * 50)]


@pytest.mark.parametrize("seed, block, part", [(1, 1 << 21, 3 << 20), (2, 1500, 4000), (3, 300, 20000)])
def test_against_brute_force(spark, monkeypatch, seed, block, part):
    monkeypatch.setattr(repeated_text, "SET_BYTES", part)
    rows = list(dict(made_up(seed)).items())
    docs = spark.createDataFrame([(i, t, b"x") for i, t in rows], "doc_id long, text string, kept binary").repartition(5)
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block)
    got = {tuple(r)[:5] for r in repeated_text.without_repeats(docs).collect()}
    assert got == by_brute_force(rows)


@pytest.mark.parametrize("common", [1, 20])
def test_common_grams_against_brute_force(spark, monkeypatch, common):
    for name, value in (("COMMON", common), ("COUNTED", 1), ("BLOCK_BYTES", 3000), ("SET_BYTES", 9000)):
        monkeypatch.setattr(repeated_text, name, value)
    rows = list(dict(made_up(4)).items())
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {tuple(r)[:5] for r in repeated_text.without_repeats(docs).collect()} == by_brute_force(rows)


def test_no_set_grows_with_a_common_line(spark, monkeypatch):
    for name, value in (("COMMON", 200), ("COUNTED", 1), ("BLOCK_BYTES", 20_000), ("SET_BYTES", 30_000)):
        monkeypatch.setattr(repeated_text, name, value)
    rng = random.Random(5)
    other = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=150))
    # Too short to be removed, so that it stands in another string in every document.
    rows = [(i, f"{other()} all rights are reserved by the owners of this on{other()}") for i in range(3000)]
    dealt = repeated_text.dealt_strings(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    size = F.octet_length(F.coalesce("strings", "common", "settled"))
    sizes = [r.size for r in dealt.groupBy("set").agg(F.sum(size).alias("size")).collect()]
    assert max(sizes) < 1.5 * np.median(sizes)


def test_passage_cut_anywhere_is_not_written_window_by_window(spark, monkeypatch):
    for name, value in (("COMMON", 200), ("COUNTED", 1), ("BLOCK_BYTES", 5000), ("SET_BYTES", 30_000)):
        monkeypatch.setattr(repeated_text, name, value)
    rng = random.Random(6)
    passage = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300))
    rows = [(i, passage[rng.randrange(100):rng.randrange(200, 300)]) for i in range(3000)]
    dealt = repeated_text.dealt_strings(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert dealt.where("common is not null").count() == 0 < dealt.where("strings is not null").count()


def test_interleaving_equals_sorting():
    rng = np.random.default_rng(1)
    strings = [bytes(rng.integers(97, 100, rng.integers(1, 30)).astype(np.uint8)) for _ in range(60)]
    shard = lambda own: repeated_text.Shard(np.frombuffer(b"".join(own), np.uint8), np.r_[0, np.cumsum([len(s) for s in own])])
    left, right = shard(strings[:30]), shard(strings[30:])
    side, common = repeated_text.interleave(left, right, 12)
    suffixes = sorted((s[i:], k >= 30) for k, s in enumerate(strings) for i in (*range(len(s) + 1), len(s)))
    cut = [s[:12] for s, _ in suffixes]
    assert np.sum(common < 12) >= len(set(cut))
    merged = {False: iter(left.order), True: iter(right.order)}
    texts = {False: b"\0\0".join(strings[:30]) + b"\0\0", True: b"\0\0".join(strings[30:]) + b"\0\0"}
    read = [texts[bool(s)][next(merged[bool(s)]):].split(b"\0")[0][:12] for s in side]
    assert read == cut


def test_empty_table(spark):
    assert repeated_text.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
