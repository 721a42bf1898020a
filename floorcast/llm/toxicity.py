"""Score texts for toxicity after undoing deliberate misspelling.

Writers hide words from filters as ``1d10t``, ``i d i o t`` or ``idiooot``.  Such
spans are read as a lattice of the characters that may be meant, and a Viterbi
search picks the reading that a character language model and the cost of each
disguise make likeliest.  The restored text is then scored by a logistic model
over its words and word beginnings.

The language model counts every text.  The classifier is fitted on at most
``sample`` labelled documents, chosen by a hash of their id; labels beyond that
bound are not needed, as the words that mark toxic texts are few.

Defined results for unusual input: null and empty texts get the score of a text
without any marked word; labels that are null are left out; with no labelled
rows every score is the same and low; repeated rows get equal scores.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.llm.text import staged

# Characters written for a letter, and the letters they may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
# Costs in natural log units.
SWAP_COST, REPEAT_COST, KEEP_REPEAT_COST, GAP_COST = 1.0, 1.0, 4.0, 6.0

SYMBOLS = "".join(re.escape(c) for c in STANDS_FOR)
# Single characters set apart by spaces or marks.
APART = re.compile(rf"(?<![\w{SYMBOLS}])(?:[^\W_]|[{SYMBOLS}])(?:[ .\-_*](?:[^\W_]|[{SYMBOLS}])){{2,}}(?![\w{SYMBOLS}])")
# Symbols among letters, or a letter three times or more.
DISGUISED = re.compile(rf"[^\W\d_]*(?:[^\W\d_][{SYMBOLS}]|[{SYMBOLS}][^\W\d_])[\w{SYMBOLS}]*"
                       r"|[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*")
TRIPLE = re.compile(r"(.)\1\1")
WORD = re.compile(r"[^\W\d_]+")
MARKS = ".,;:?()\"'"
BEGINNINGS = (4, 5, 6)

# A term without meaning reaches this gain once in e^12 times.
LEAST_GAIN = 12

CLASSES = 28  # a boundary, a to z, any other letter
ORDER = 4


def _class_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.int32)
    table[ord("a"):ord("z") + 1] = range(1, 27)
    table[0x80:] = 27
    return table


def character_grams(docs: DataFrame) -> DataFrame:
    """Counts of runs of four character classes over all whole texts."""
    table = _class_table()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES ** ORDER, dtype=np.int64)
        for batch in batches:
            data = np.frombuffer(" ".join(t for t in batch["text"] if t).lower().encode("utf-8", "surrogatepass"), np.uint8)
            for at in range(0, len(data), 1 << 20):
                classes = table[data[at:at + (1 << 20) + ORDER - 1]]
                if len(classes) >= ORDER:
                    gram = classes[:-3]
                    for i in range(1, ORDER):
                        gram = gram * CLASSES + classes[i:len(classes) - 3 + i]
                    total += np.bincount(gram, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "n": total[seen]})

    return (docs.select("text").mapInPandas(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


class CharacterModel:
    """Probability of a character after three others, backing off to shorter contexts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        full = np.zeros(CLASSES ** ORDER)
        full[grams] = counts
        full = full.reshape((CLASSES,) * ORDER)
        chance = np.full(CLASSES, 1 / CLASSES)
        for order in range(1, ORDER + 1):
            seen = full.sum(axis=tuple(range(ORDER - order)))
            chance = (seen + 5 * chance) / (seen.sum(axis=-1, keepdims=True) + 5)
        self.log = np.log(chance).astype(np.float32)

    @staticmethod
    def classes(text: str) -> list[int]:
        return [ord(c) - 96 if "a" <= c <= "z" else 27 if c.isalpha() else 0 for c in text]


def lattice(span: str) -> list[list[tuple[str, float]]]:
    """For each position of ``span`` the texts that may be meant, with their costs."""
    apart = APART.fullmatch(span) is not None
    places = []
    for run in re.finditer(r"(.)\1*", span[::2] if apart else span, re.DOTALL):
        char, n = run.group(1), len(run.group())
        meant = [(char, 0.0)] + [(c, SWAP_COST) for c in STANDS_FOR.get(char, "")]
        if n > 1:
            # Doubled letters are ordinary; longer runs are rarely meant.
            meant = [(c * k, cost + (REPEAT_COST if k < n else 0.0 if n == 2 else KEEP_REPEAT_COST))
                     for c, cost in meant for k in {1, 2, min(n, 3)}]
        if apart:
            meant += [(" " + c, cost + GAP_COST) for c, cost in meant]
        places.append(meant)
    return places


def restore_span(span: str, model: CharacterModel) -> str:
    """Likeliest reading of one disguised span (Viterbi over its lattice)."""
    paths = {(0, 0, 0): (0.0, None)}
    log = model.log
    for place in [*lattice(span), [(" ", 0.0)]]:
        following: dict = {}
        for context, (cost, text) in paths.items():
            for meant, own in place:
                state, total = context, cost + own
                for c in CharacterModel.classes(meant):
                    total -= float(log[state][c])
                    state = (*state[1:], c)
                if state not in following or total < following[state][0]:
                    following[state] = (total, (text, meant))
        paths = following
    cost, chain = min(paths.values(), key=lambda x: x[0])
    read = []
    while chain:
        chain, meant = chain
        read.append(meant)
    word = "".join(reversed(read[1:]))
    # Three characters apart often stand for themselves: a word must be likelier than characters drawn by chance.
    if len(span) == 5 and APART.fullmatch(span) and not (word.isalpha() and cost < 4 * math.log(CLASSES)):
        return span
    return word


class Restorer:
    """Restores texts; remembers its readings, as the same words come again and again."""

    def __init__(self, model: CharacterModel, remembered: int = 200_000):
        self.model, self.remembered, self.known = model, remembered, {}

    def __call__(self, text: str) -> str:
        """The whole text in lower case with every disguised span restored."""
        return DISGUISED.sub(self._span, APART.sub(self._span, text.lower()))

    def _span(self, match: re.Match) -> str:
        return restore_span(match.group(), self.model)

    def features(self, text: str) -> set[str]:
        """Features of the restored text, found word by word."""
        text = text.lower()
        found: set[str] = set()
        for token in {*text.split(), *(m.group() for m in APART.finditer(text))}:
            own = self.known.get(token)
            if own is None:
                if len(self.known) >= self.remembered:
                    self.known.clear()
                word = token.strip(MARKS)
                if not word.isalpha() or TRIPLE.search(word):
                    word = self(token)
                own = self.known[token] = self.wanted(features(word))
            if own:
                found.update(own)
        return found

    def wanted(self, found: set[str]) -> tuple[str, ...]:
        return tuple(found)


class MarkFinder(Restorer):
    """Finds only the features that a model has weights for."""

    def __init__(self, model: CharacterModel, marks: dict[str, float]):
        super().__init__(model)
        self.marks = marks.keys()

    def wanted(self, found: set[str]) -> tuple[str, ...]:
        return tuple(found & self.marks)


def features(text: str) -> set[str]:
    """Words of a restored text, and the beginnings of longer words, marked by a hyphen."""
    words = (text,) if text.isalpha() else WORD.findall(text)
    return {*words, *(w[:n] + "-" for w in words for n in BEGINNINGS if len(w) > n)}


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function that scores a list of texts and remembers the words it has met."""
        finder = MarkFinder(self.characters, self.weights)

        def score(texts: list[str | None]) -> list[float]:
            sums = (self.bias + sum(self.weights[f] for f in sorted(finder.features(t or ""))) for t in texts)
            return [1 / (1 + math.exp(-max(-30, min(30, s)))) for s in sums]

        return score

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score (0 to 1) of every whole text."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            score = shared.value.scorer()
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(score(batch.column(1).to_pylist()), pa.float64())], ["doc_id", "score"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, score double")

    def below(self, docs: DataFrame, limit: float) -> DataFrame:
        """The rows of ``docs``, with all their columns, whose texts score less than ``limit``."""
        shared = docs.sparkSession.sparkContext.broadcast(self)
        text_at = docs.columns.index("text")

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            score = shared.value.scorer()
            for batch in batches:
                yield batch.filter(pa.array([s < limit for s in score(batch.column(text_at).to_pylist())], pa.bool_()))

        return docs.mapInArrow(keep, docs.schema)


def fit(docs: DataFrame, labels: DataFrame, sample: int = 10_000, terms: int = 4096) -> ToxicityModel:
    """Learn from all ``docs`` how texts are written, and from a sample of ``labels`` (doc_id, toxic) what marks toxic ones.

    ``sample`` bounds the labelled documents used, ``terms`` the words kept.
    """
    counts = character_grams(docs).toPandas()
    characters = CharacterModel(counts["gram"].to_numpy(), counts["n"].to_numpy())
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    shared = docs.sparkSession.sparkContext.broadcast(characters)

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restore = Restorer(shared.value)
        for batch in batches:
            for i, toxic, text in zip(batch["doc_id"], batch["toxic"], batch["text"]):
                own = restore.features(text or "")
                yield pd.DataFrame({"doc_id": i, "toxic": toxic, "term": [*own, ""]})

    used = staged(docs.select("doc_id", "text").join(chosen, "doc_id").mapInPandas(
        words, "doc_id long, toxic int, term string"), "toxicity")
    by_term = used.groupBy("term").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    total = by_term.where("term = ''").first()
    if total is None or not 0 < total.bad < total.n:
        return ToxicityModel(characters, {}, 3.0 if total is not None and total.bad else -3.0)
    # Terms far more frequent in toxic texts than chance allows, strongest first.
    expected = F.col("n") * (total.bad / total.n)
    gain = F.when(F.col("bad") > expected, F.col("bad") * F.log(F.col("bad") / expected) - F.col("bad") + expected)
    ranked = by_term.where((F.col("term") != "") & (gain > LEAST_GAIN)).orderBy(gain.desc(), "term").limit(terms)
    pairs = used.join(F.broadcast(ranked.select("term")), "term", "left_semi").select("doc_id", "term").toPandas()
    truth = used.where("term = ''").select("doc_id", "toxic").toPandas().sort_values("doc_id")
    rows = np.searchsorted(truth["doc_id"].to_numpy(), pairs["doc_id"].to_numpy())
    names, columns = np.unique(pairs["term"].to_numpy(dtype=object), return_inverse=True)
    weights, bias = logistic_fit(rows, columns, truth["toxic"].to_numpy(dtype=float), len(names))
    return ToxicityModel(characters, dict(zip(names.tolist(), weights.tolist())), bias)


def logistic_fit(rows: np.ndarray, columns: np.ndarray, truth: np.ndarray, width: int,
                 penalty: float = 1e-4, steps: int = 400, rate: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model over present features (row, column), by Adam on all rows."""
    values, moment, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    values[-1] = -2.0
    for step in range(1, steps + 1):
        score = values[-1] + np.bincount(rows, values[columns], len(truth))
        off = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - truth
        slope = np.append(np.bincount(columns, off[rows], width), off.sum()) / len(truth)
        slope[:-1] += penalty * values[:-1]
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        values -= rate / math.sqrt(step) * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        # Terms were chosen because they speak for toxicity; none may speak against it.
        values[:-1] = np.maximum(values[:-1], 0)
    return values[:-1], float(values[-1])
