"""A toxicity classifier that does not hold a group's name against a text.

A logistic regression scores a text by the words and character five-grams that
it holds. Where a labelled sentence names a group of people, the name is swapped
for another group's and the change of the score is penalised, so the model
learns from what is said, not from whom it is said about.

The model is fitted on at most ``max_texts`` labelled texts, chosen by a hash of
their ids; every text is scored as a whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.runtime import ship_package

MAX_TEXTS = 20_000
MAX_FEATURES = 4096
GRAM = 5
# Weights of the score changes and of the squared weights in the loss.
SWAP_PENALTY = 10.0
RIDGE = 1e-4
# Standard deviations by which a feature's toxic share must stand out.
STANDS_OUT = 4.0

# Names of groups of people; those of one tuple can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "locals", "natives"), ("disabled", "blind", "deaf"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)

_WORD = re.compile(r"[^\W_]+")
_SENTENCE = re.compile(r"[^.!?\n]+")


def word_features(word: str) -> list[str]:
    """The word itself and its character five-grams, with marked ends."""
    ended = f"^{word}$"
    return [f"={word}", *{ended[i : i + GRAM] for i in range(len(ended) - GRAM + 1)}]


@dataclass
class ToxicityModel:
    """Feature weights and the score of a text without any of them."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -4.0
    _known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def present(self, text: str | None) -> set[str]:
        """The model's features in ``text``."""
        found: set[str] = set()
        known, weights = self._known, self.weights
        for word in set(_WORD.findall(text.lower())) if text else ():
            hit = known.get(word)
            if hit is None:
                if len(known) > 500_000:
                    known.clear()
                hit = known[word] = tuple(f for f in word_features(word) if f in weights)
            if hit:
                found.update(hit)
        return found

    def score(self, text: str | None) -> float:
        """The estimated probability that ``text`` is toxic."""
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[f] for f in sorted(self.present(text))))))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = (Counter(), Counter())
    texts = [0, 0]

    def rows() -> pa.RecordBatch:
        names = list(seen[0] | seen[1])
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([s[n] for n in names], pa.int64()) for s in seen)], ["feature", "clean", "toxic"])

    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1)):
            words = set(_WORD.findall((text.as_py() or "").lower()))
            seen[toxic.as_py()].update({f for w in words for f in word_features(w)})
            texts[toxic.as_py()] += 1
            if len(seen[0]) + len(seen[1]) > 1_000_000:
                yield rows()
                seen = (Counter(), Counter())
    yield rows()


def _swapped(sentence: str, others: dict[str, str]) -> str:
    return _WORD.sub(lambda m: others.get(m[0], m[0]), sentence)


def _matrix_rows(model: ToxicityModel, others: dict[str, str]):
    place = {f: i for i, f in enumerate(model.weights)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, changes = [], []
            for value in batch.column(0):
                text = (value.as_py() or "").lower()
                held.append([place[f] for f in model.present(text)])
                own = []
                for sentence in _SENTENCE.findall(text):
                    if not others.keys().isdisjoint(_WORD.findall(sentence)):
                        before, after = model.present(sentence), model.present(_swapped(sentence, others))
                        if before != after:
                            own.append([*(place[f] + 1 for f in before - after), *(-place[f] - 1 for f in after - before)])
                changes.append(own)
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.int32())), batch.column(1), pa.array(changes, pa.list_(pa.list_(pa.int32())))], ["held", "toxic", "changes"])

    return run


class _Sparse:
    """A matrix given by the columns and values of each row."""

    def __init__(self, rows: list[list[int]], columns: int, signed: bool = False):
        self.shape = (len(rows), columns)
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        flat = np.array([x for r in rows for x in r], np.int64)
        self.column = np.abs(flat) - 1 if signed else flat
        self.value = np.sign(flat).astype(float) if signed else np.ones(len(flat))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * errors[self.row], self.shape[1])

    def norm(self) -> float:
        """The largest eigenvalue of the matrix times itself, about."""
        v = np.ones(self.shape[1])
        for _ in range(20):
            v = self.back(self.times(v))
            size = np.sqrt(v @ v)
            if size == 0:
                return 0.0
            v /= size
        return 1.2 * float(size)


def _fit(texts: _Sparse, toxic: np.ndarray, swaps: _Sparse, penalty: float, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated gradient descent on the mean log loss, the
    mean squared score change of the swaps, and the squared weights."""
    n, m = max(1, len(toxic)), max(1, swaps.shape[0])
    step = 1 / (0.25 * (texts.norm() / n + 1) + 2 * penalty * swaps.norm() / m + RIDGE)
    weights, bias = np.zeros(texts.shape[1]), float(np.log((toxic.sum() + 1) / (n - toxic.sum() + 1)))
    ahead, ahead_bias = weights, bias
    for k in range(steps):
        error = 1 / (1 + np.exp(-texts.times(ahead) - ahead_bias)) - toxic
        slope = texts.back(error) / n + 2 * penalty * swaps.back(swaps.times(ahead)) / m + RIDGE * ahead
        new, new_bias = ahead - step * slope, ahead_bias - step * error.sum() / n
        pull = k / (k + 3)
        ahead, ahead_bias = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic",
    identity_terms: tuple = IDENTITY_TERMS, swap_penalty: float = SWAP_PENALTY, max_texts: int = MAX_TEXTS,
) -> ToxicityModel:
    """Learn from the texts that ``labels`` marks 0 or 1.

    About ``max_texts`` labelled ids are used, all if there are fewer. Equal texts
    count once. Null labels and null texts are left out. Without labelled texts
    the model finds nothing toxic.
    """
    spark = documents.sparkSession
    ship_package(spark)
    usable = labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull()).select(id_column, F.col(label).cast("int").alias("toxic"))
    share = min(1.0, max_texts / max(1, usable.count()))
    # A bounded number of ids, so they can go to every task.
    some = F.broadcast(usable.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < share * 1_000_000))
    texts = documents.select(id_column, F.col(text).alias("text")).where("text is not null").join(some, id_column).select("text", "toxic")
    texts = texts.groupBy(F.xxhash64("text").alias("hash")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).select("text", "toxic").persist()
    n, n_toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic:
        texts.unpersist()
        return ToxicityModel()
    rate = n_toxic / n
    counted = texts.mapInArrow(_count_features, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    expected = (F.col("clean") + F.col("toxic")) * rate
    apart = F.abs(F.col("toxic") - expected) / F.sqrt(expected * (1 - rate) + 0.5)
    chosen = counted.withColumn("apart", apart).where(F.col("apart") >= STANDS_OUT).orderBy(F.desc("apart"), "feature").limit(MAX_FEATURES)
    names = [r["feature"] for r in chosen.select("feature").collect()]
    others = {term: group[(i + 1) % len(group)] for group in identity_terms for i, term in enumerate(group)}
    model = ToxicityModel(dict.fromkeys(names, 0.0))
    rows = texts.mapInArrow(_matrix_rows(model, others), "held array<int>, toxic int, changes array<array<int>>").toArrow()
    texts.unpersist()
    swaps = [change for own in rows["changes"].to_pylist() for change in own]
    weights, bias = _fit(_Sparse(rows["held"].to_pylist(), len(names)), rows["toxic"].to_numpy().astype(float), _Sparse(swaps, len(names), signed=True), swap_penalty)
    return ToxicityModel({f: float(w) for f, w in zip(names, weights)}, float(bias))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", to: str = "toxicity") -> DataFrame:
    """``documents`` with the score of each text, from 0 to 1, in column ``to``.
    Null and empty texts get the score of a text without any known feature."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(ToxicityModel(model.weights, model.bias))

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64")

    return documents.withColumn(to, scores(F.col(text)))
