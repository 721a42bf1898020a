"""Score texts with a log-bilinear language model trained on the corpus.

Two log-bilinear models share the work.  In the first, words have vectors of
their own: the score of the next word is linear in its vector and in that of the
word before it.  Its vocabulary grows with the square root of the corpus; only
the rarer rest is grouped by ending.  The second looks further back but coarsely:
it predicts the class of the next word from the classes of the two before it,
and a word's chance within its class is its share of the class's count.  A
word's chance is the mean of both.

Both are trained by noise-contrastive estimation on counts of all training
texts.  Spark gathers the pairs of words and fits the vectors of one side at a
time: with the other side fixed, each word needs only its own pairs.

Chances of words that training never saw come from the words it saw once, so
the probabilities of all known words and one unknown word add up to one.

The counts of the most frequent words are listed to every task; all others meet
theirs in a join, so the corpus may hold more words than fit any machine.  The
vectors go to every task: two million words and 400 MB at a trillion tokens.

Defined results for unusual input: null and empty texts are a single end token;
rows that repeat an id, or equal texts without one, are scored
as one text each and added up; without training texts every token is unknown;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.llm.text import as_given, staged, with_ids

# The end of a text; no word holds a space.
END = b" "
OWN_CLASS, ENDINGS = 64, 40
CLASSES = OWN_CLASS + ENDINGS
LISTED = 200_000
SMOOTHING = 0.1
# Words with vectors of their own, times the square root of the training tokens.
VOCABULARY = 2
VECTOR, NOISE = 24, 10.0
PAIRS_AT_ONCE = 400_000


def tokens(text: str | None) -> list[bytes]:
    """Words of a text, ASCII letters lower-cased, and its end."""
    # bytes.lower() and bytes.split() know only ASCII letters and white space.
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def ending_class(word: bytes) -> int:
    return OWN_CLASS + crc32(word[-2:]) % ENDINGS


def word_counts(docs: DataFrame) -> DataFrame:
    """word (binary) and n over all whole texts, ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        packed = lambda: pa.record_batch({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})
        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text.as_py()))
                if len(seen) > 500_000:
                    yield packed()
                    seen.clear()
        yield packed()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def run_counts(docs: DataFrame, own: dict[bytes, int], items: dict[bytes, int]) -> DataFrame:
    """Counts of runs: three classes in a row, and two items from ``CLASSES ** 3`` on.

    A text begins as if two ends stood before it.
    """
    width = len(items) + ENDINGS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total = WordPlaces(own, items), np.zeros(CLASSES ** 3, np.int64)
        waiting, held = [], 0

        def pairs() -> pd.DataFrame:
            seen, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pd.DataFrame({"run": seen + CLASSES ** 3, "n": n})

        for batch in batches:
            if len(known) > 500_000:
                known = WordPlaces(own, items)
            for text in batch["text"]:
                item, classes = np.divmod(np.array([known[END], known[END], *map(known.__getitem__, tokens(text))]), CLASSES)
                np.add.at(total, (classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:], 1)
                waiting.append(item[1:-1] * width + item[2:])
                held += len(waiting[-1])
                if held > 2_000_000:
                    yield pairs()
                    waiting, held = [], 0
        if waiting:
            yield pairs()
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"run": seen, "n": total[seen]})

    return docs.select("text").mapInPandas(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


class WordPlaces(dict):
    """Item and class of words as one number; remembers the words it has looked up."""

    def __init__(self, own: dict[bytes, int], items: dict[bytes, int]):
        super().__init__()
        self.own, self.items = own, items

    def __missing__(self, word: bytes) -> int:
        ending = ending_class(word)
        item = self.items.get(word, len(self.items) + ending - OWN_CLASS)
        self[word] = found = item * CLASSES + self.own.get(word, ending)
        return found


def fit_word_vectors(pairs: DataFrame, share: np.ndarray, tokens_of: np.ndarray, rounds: int = 3, steps: int = 4,
                     seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of each item as the word before and as the next word, from counts (before, next, n).

    Their product is how much likelier than its ``share`` the next item is, as a logarithm.
    """
    rng = np.random.default_rng(seed)
    sides = {"before": np.zeros((len(share), VECTOR), np.float32),
             "next": rng.normal(0, 0.3, (len(share), VECTOR)).astype(np.float32)}
    parts = pairs.count() // PAIRS_AT_ONCE + 1
    for turn in range(2 * rounds):
        one, other = ("before", "next") if turn % 2 == 0 else ("next", "before")
        shared = pairs.sparkSession.sparkContext.broadcast((sides[one], sides[other], share, tokens_of))

        def fit(rows: pd.DataFrame) -> pd.DataFrame:
            moving, fixed, share, tokens_of = shared.value
            rows = rows.sort_values([one, other])
            own, first, row = np.unique(rows[one], return_index=True, return_inverse=True)
            partner, n = fixed[rows[other]], rows["n"].to_numpy(np.float32)
            vectors, weight = moving[own], tokens_of[own].astype(np.float32)[:, None]
            scale, axes = np.linalg.eigh((fixed * share[:, None]).T @ fixed)
            draw = np.random.default_rng([turn, int(own[0])])
            for _ in range(steps):
                fakes = fixed[draw.choice(len(share), 1000, p=share)]
                real = n / (1 + np.exp(np.einsum("ij,ij->i", partner, vectors[row]) - np.log(NOISE)))
                slope = np.add.reduceat(partner * real.astype(np.float32)[:, None], first)
                slope -= (weight * NOISE / len(fakes)) / (1 + np.exp(np.log(NOISE) - vectors @ fakes.T)) @ fakes
                # All items see much the same partners, so one curvature serves them all.
                move = (slope @ axes) / (2 * weight * np.maximum(scale, 0) + 5) @ axes.T
                move /= np.maximum(1, np.linalg.norm(move, axis=1, keepdims=True))
                vectors = (vectors + move).astype(np.float32)
            return pd.DataFrame({"item": own, "vector": [v.tobytes() for v in vectors]})

        found = pairs.groupBy((F.col(one) % parts).alias("part")).applyInPandas(fit, "item long, vector binary").toPandas()
        if len(found):
            sides[one] = sides[one].copy()
            sides[one][found["item"]] = np.frombuffer(b"".join(found["vector"]), np.float32).reshape(-1, VECTOR)
    return sides["before"], sides["next"]


def totals_after(spark: SparkSession, before: np.ndarray, following: np.ndarray, share: np.ndarray,
                 unknown: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the scores after each item add up to, and the chance of an unknown word there."""
    shared = spark.sparkContext.broadcast((before, following, share, unknown))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, following, share, unknown = shared.value
        step = max(1, min(100, 20_000_000 // len(share)))
        for batch in batches:
            for at in range(0, len(batch), step):
                item = batch["id"].to_numpy()[at:at + step]
                score = np.exp(before[item] @ following.T)
                whole = score @ share
                yield pd.DataFrame({"item": item, "whole": whole, "unknown": score @ (share * unknown) / whole})

    rows = spark.range(len(share)).mapInPandas(add_up, "item long, whole double, unknown double").toPandas().sort_values("item")
    return rows["whole"].to_numpy(), rows["unknown"].to_numpy()


@dataclass(frozen=True)
class WordVectors:
    """The model of single words; ``rest`` counts the tokens of each item."""

    items: dict[bytes, int]
    before: np.ndarray
    following: np.ndarray
    share: np.ndarray
    rest: np.ndarray
    unknown_share: np.ndarray
    whole: np.ndarray
    unknown: np.ndarray

    def item(self, word: bytes) -> int:
        return self.items.get(word, len(self.items) + ending_class(word) - OWN_CLASS)

    def per_count(self, near: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Chance of known words after the items ``near``, divided by the words' counts."""
        score = np.exp(np.einsum("ij,ij->i", self.before[near], self.following[item]))
        return score * self.share[item] / self.whole[near] * (1 - self.unknown_share[item]) / np.maximum(self.rest[item], 1)


def train_word_vectors(pairs: DataFrame, items: dict[bytes, int], once: np.ndarray) -> WordVectors:
    """``once`` counts the words seen once of each ending."""
    width = len(items) + ENDINGS
    seen = pairs.groupBy("next").agg(F.sum("n").alias("n")).toPandas()
    rest = np.zeros(width)
    rest[seen["next"]] = seen["n"]
    share = (rest + 0.5) / (rest.sum() + 0.5 * width)
    unknown = np.zeros(width)
    unknown[len(items):] = np.where(rest[len(items):] > 0, np.minimum((once + 0.5) / (rest[len(items):] + 1), 0.5), 1)
    before, following = fit_word_vectors(pairs, share, rest)
    return WordVectors(items, before, following, share, rest, unknown,
                       *totals_after(pairs.sparkSession, before, following, share, unknown))


def fit_log_bilinear(counts: np.ndarray, size: int = 24, noise: float = 20.0, steps: int = 300, rate: float = 0.05,
                     seed: int = 1) -> np.ndarray:
    """Log probabilities [second last, last, next] fitted to counts of class triples.

    Noise comes from the classes' own frequencies; as these are few, its part
    of the objective is summed over them instead of drawn.
    """
    total = counts.sum()
    share = (counts.sum(axis=(0, 1)) + 0.5) / (total + 0.5 * CLASSES)
    rng = np.random.default_rng(seed)
    values = {"vectors": rng.normal(0, 0.1, (CLASSES, size)), "far": np.eye(size) * 0.1, "near": np.eye(size) * 0.1,
              "bias": np.log(share)}
    moment, square = ({k: np.zeros_like(v) for k, v in values.items()} for _ in range(2))
    counts = (counts / max(total, 1)).astype(np.float32)
    fakes = (noise * counts.sum(axis=2, keepdims=True) * share).astype(np.float32)
    offset = np.log(noise * share)

    def scores() -> tuple[np.ndarray, np.ndarray]:
        vectors = values["vectors"]
        return vectors @ values["far"] @ vectors.T, vectors @ values["near"] @ vectors.T + values["bias"]

    for step in range(1, steps + 1):
        far, near = scores()
        real = 1 / (1 + np.exp(-(far[:, None] + (near - offset)[None]).astype(np.float32)))
        push = counts - (counts + fakes) * real
        to_far, to_near = push.sum(axis=1, dtype=np.float64), push.sum(axis=0, dtype=np.float64)
        v = values["vectors"]
        slopes = {"far": v.T @ to_far @ v, "near": v.T @ to_near @ v, "bias": to_near.sum(axis=0),
                  "vectors": sum(t @ v @ values[k].T + t.T @ v @ values[k] for k, t in (("far", to_far), ("near", to_near)))}
        for k, slope in slopes.items():
            moment[k] = 0.9 * moment[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope ** 2
            values[k] = values[k] + (rate * moment[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-10)
    far, near = scores()
    score = far[:, None] + near[None]
    top = score.max(axis=2, keepdims=True)
    return score - top - np.log(np.exp(score - top).sum(axis=2, keepdims=True))


@dataclass(frozen=True)
class LanguageModel:
    """``listed``: count of each frequent word; ``own``: class of each word that has its own."""

    counts: DataFrame
    listed: dict[bytes, int]
    own: dict[bytes, int]
    n_tokens: int
    n_words: int
    class_tokens: np.ndarray
    unknown_share: np.ndarray
    log_next: np.ndarray
    vectors: WordVectors

    def within(self) -> np.ndarray:
        """Chance of known words within each class, divided by their counts."""
        return (1 - self.unknown_share) / np.maximum(self.class_tokens, 1)

    def unknown_next(self) -> np.ndarray:
        """Chance of an unknown word after each pair of classes, by the classes alone."""
        return np.exp(self.log_next) @ self.unknown_share

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id, n_tokens, n_known, base_score (smoothed frequencies) and score (this model), in log10."""
        parts = {k: getattr(self, k) for k in ("listed", "own", "vectors")}
        shared = docs.sparkSession.sparkContext.broadcast(
            parts | {"next": np.exp(self.log_next), "unknown": self.unknown_next(), "within": self.within()})
        whole = self.n_tokens + SMOOTHING * (self.n_words + 1)
        # A row for each text, and one for each of its words that isn't listed: how often it
        # comes, and what it adds to the score if it turns out to be known or unknown.
        columns = "doc_id long, word binary, times long, n_tokens long, n_known long, base double, score double, if_known double, if_unknown double"
        names = [c.split()[0] for c in columns.split(", ")]

        def first_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            m = shared.value
            index = {w: i for i, w in enumerate(m["listed"])}
            listed_n = np.array([*m["listed"].values(), 0], dtype=np.float64)
            vectors, within = m["vectors"], m["within"]
            listed_class = np.array([m["own"].get(w) or ending_class(w) if w != END else 0 for w in m["listed"]] + [0])
            listed_item = np.array([vectors.item(w) for w in m["listed"]] + [0])
            listed_log, start = np.log10(np.maximum(listed_n, 1)), vectors.item(END)
            base_log = np.log10((listed_n + SMOOTHING) / whole)
            for batch in batches:
                rows = []
                for n, (i, text) in enumerate(zip(batch["doc_id"], batch["text"])):
                    words = tokens(text)
                    at = np.array([index.get(w, -1) for w in words])
                    classes, items = listed_class[at], listed_item[at]
                    rare = np.flatnonzero(at < 0)
                    rare_words = [words[r] for r in rare]
                    if len(rare):
                        classes[rare] = [0 if w == END else m["own"].get(w) or ending_class(w) for w in rare_words]
                        items[rare] = [vectors.item(w) for w in rare_words]
                    before = np.r_[0, 0, classes]
                    far, near = before[:-2], before[1:-1]
                    before = np.r_[start, items[:-1]]
                    # Chances divided by the words' counts, which rare words meet only in the join.
                    chance = np.log10((m["next"][far, near, classes] * within[classes] + vectors.per_count(before, items)) / 2)
                    found = at >= 0
                    # No word is a line feed and a number: this key spreads the rows of texts over the join.
                    rows.append(([i], [b"\n%d" % n], [0], [len(words)], [int(found.sum())], [base_log[at[found]].sum()],
                                 [chance[found].sum() + listed_log[at[found]].sum()], [0.0], [0.0]))
                    if len(rare):
                        place: dict[bytes, int] = {}
                        group = np.array([place.setdefault(w, len(place)) for w in rare_words])
                        k, zero = len(place), np.zeros(len(place))
                        times = np.bincount(group, minlength=k)
                        unknown = np.log10((m["unknown"][far[rare], near[rare]] + vectors.unknown[before[rare]]) / 2)
                        rows.append(([i] * k, list(place), times, zero, zero, zero, zero,
                                     np.bincount(group, chance[rare], k), np.bincount(group, unknown, k)))
                    if len(rows) > 2000:
                        yield _frame(rows, names)
                        rows = []
                if rows:
                    yield _frame(rows, names)

        n = F.coalesce("n", F.lit(0))
        rare_known = (F.col("times") > 0) & (n > 0)
        told = with_ids(docs).select("doc_id", "text").mapInPandas(first_part, columns).join(self.counts, "word", "left")
        return as_given(told.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(rare_known, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("base") + F.col("times") * F.log10((n + SMOOTHING) / whole)).alias("base_score"),
            F.sum(F.col("score") + F.when(F.col("times") == 0, 0.0)
                  .when(rare_known, F.col("if_known") + F.col("times") * F.log10(F.greatest(n, F.lit(1))))
                  .otherwise(F.col("if_unknown"))).alias("score")))


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    columns = []
    for name, parts in zip(names, zip(*rows)):
        columns.append([w for p in parts for w in p] if name == "word" else np.concatenate(parts))
    frame = pd.DataFrame(dict(zip(names, columns)))
    return frame.astype({c: "int64" for c in ("doc_id", "times", "n_tokens", "n_known")})


def least_listed(counts: DataFrame, listed: int) -> int:
    """The smallest count that at most ``listed`` words reach."""
    sizes = counts.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    fits = sizes["n"][sizes["count"].cumsum() <= listed]
    return int(fits.min()) if len(fits) else np.iinfo(np.int64).max


def train(docs: DataFrame, listed: int = LISTED) -> LanguageModel:
    """Learn from all whole texts of ``docs``; ``listed`` bounds the words whose counts every task is given."""
    counts = staged(word_counts(docs), "word_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    vocabulary = int(VOCABULARY * total.tokens ** 0.5)
    frequent = counts.where(F.col("n") >= least_listed(counts, max(listed, vocabulary))).toPandas()
    frequent["word"] = frequent["word"].map(bytes)
    frequent = frequent.sort_values(["n", "word"], ascending=[False, True])
    words = frequent["word"].tolist()
    own = {END: 0} | {w: i for i, w in enumerate([w for w in words[:OWN_CLASS] if w != END][:OWN_CLASS - 1], 1)}
    several = int((frequent["n"] > 1).sum())
    items = {w: i for i, w in enumerate(words[:min(several, vocabulary)])}
    runs = staged(run_counts(docs, own, items), "run_counts")
    triples = runs.where(F.col("run") < CLASSES ** 3).toPandas()
    pair, width = F.col("run") - CLASSES ** 3, len(items) + ENDINGS
    pairs = runs.where(pair >= 0).select(F.floor(pair / width).alias("before"), (pair % width).alias("next"), "n")
    table = np.zeros(CLASSES ** 3)
    table[triples["run"]] = triples["n"]
    table = table.reshape((CLASSES,) * 3)
    once = _once_seen(counts, own)
    class_tokens = table.sum(axis=(0, 1))
    unknown = (once + 0.5) / (class_tokens + 1)
    unknown[:OWN_CLASS] = 0
    unknown[class_tokens == 0] = 1
    # A class of words all seen once still leaves them half of its chance.
    unknown = np.where(class_tokens > 0, np.minimum(unknown, 0.5), unknown)
    return LanguageModel(counts, dict(zip(words[:listed], frequent["n"].tolist())), own, total.tokens, total.words,
                         class_tokens, unknown, fit_log_bilinear(table),
                         train_word_vectors(pairs, items, once[OWN_CLASS:]))


def _once_seen(counts: DataFrame, own: dict[bytes, int]) -> np.ndarray:
    """How many words of each class were seen once."""
    ending = F.crc32(F.expr("substring(word, greatest(length(word) - 1, 1), 2)")) % ENDINGS
    rows = counts.where("n = 1").groupBy(ending.alias("ending")).count().collect()
    once = np.zeros(CLASSES)
    for row in rows:
        once[OWN_CLASS + row["ending"]] = row["count"]
    return once
