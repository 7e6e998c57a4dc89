"""Quality filtering by weak supervision.

Each rule looks at one trait of a text and votes good or bad, or abstains.
Expectation-maximisation estimates from all documents' votes how far each rule
can be trusted, without labels, and the posterior probability that a text is
good decides. Vote patterns are counted in Spark; their number is
bounded by the number of rules, so the estimation itself is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.llm.words import hash_words, split_words, window_hashes
from loadstar.runtime import new_run_dir, ship_package

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5

_SPACES = " \t\n\v\f\r"
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))

# Each rule's trait, and the bounds beyond which it votes bad or good; between
# them, and where the trait is undefined, it abstains.
RULES = {
    "symbols_per_word": (0.10, 0.02),
    "repeated_share": (0.20, 0.05),
    "capital_share": (0.50, 0.20),
    "exclamations_per_word": (0.30, 0.05),
    "repeated_line_share": (0.30, 0.05),
    "commonest_word_share": (0.25, 0.12),
    "long_word_share": (0.20, 0.05),
    "digit_share": (0.30, 0.05),
}

_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(text: str | None) -> dict[str, float]:
    """Counts of ``text`` and the traits that the rules look at.

    ``n_repeat_words`` counts the words inside five-word windows that occur more
    than once, first occurrences included; ``n_dup_lines`` the lines with a word
    that equal an earlier line.
    """
    words = split_words(text)
    n = len(words)
    if not n:
        return dict.fromkeys(_STATISTICS, 0) | {"base_failed": True} | dict.fromkeys(RULES)
    hashes = hash_words(words)
    windows = window_hashes(hashes, WINDOW)
    repeated = 0
    if len(windows) > 1:
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[which] > 1)
        covered = np.zeros(n, bool)
        for k in range(WINDOW):
            covered[starts + k] = True
        repeated = int(covered.sum())
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    dup_lines = len(lines) - len(set(lines))
    raw = text.encode("utf-8", "surrogatepass")
    upper = len(raw) - len(raw.translate(None, _UPPER))
    letters = upper + len(raw) - len(raw.translate(None, _LOWER))
    chars = len(text) - sum(map(text.count, _SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lengths = np.fromiter(map(len, words), np.int64, n)
    common = int(np.unique(hashes, return_counts=True)[1].max())
    return {
        "n_words": n, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines, "n_repeat_words": repeated,
        "base_failed": n < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * n,
        "symbols_per_word": symbols / n,
        "repeated_share": repeated / n,
        "capital_share": upper / letters if letters else None,
        "exclamations_per_word": text.count("!") / n,
        "repeated_line_share": dup_lines / len(lines),
        "commonest_word_share": common / n if n >= 30 else None,
        "long_word_share": float((lengths > 30).mean()),
        "digit_share": sum(map(text.count, "0123456789")) / chars,
    }


def vote(traits: dict[str, float]) -> str:
    """One character per rule: ``-`` for bad, ``+`` for good, ``0`` for none."""
    values = [(traits[name], *bounds) for name, bounds in RULES.items()]
    return "".join("0" if x is None else "-" if x > bad else "+" if x <= good else "0" for x, bad, good in values)


def fit_votes(patterns: dict[str, int], rounds: int = 3000) -> dict[str, float]:
    """The probability that a text is good, for each pattern of votes, from the
    number of texts that have it.

    Bad texts differ in their defects, so there is one class of good texts and,
    for each rule, one of texts with its defect. Expectation-maximisation finds
    the classes' shares and how often each rule votes bad in each. A rule
    condemns at least half of the texts with its own defect. Its errors hit texts
    of every kind alike, so it condemns good texts as often as those with the
    other defect that it condemns least. A noisy rule alone thus condemns no text.
    """
    votes = np.array([[{"-": -1, "0": 0, "+": 1}[c] for c in p] for p in patterns]).reshape(len(patterns), len(RULES))
    counts = np.array(list(patterns.values()), float)
    bad, good = (votes == -1).astype(float), (votes == 1).astype(float)
    start = np.vstack([np.full(len(RULES), 0.002), np.full((len(RULES), len(RULES)), 0.05) + 0.85 * np.eye(len(RULES))])
    least = np.vstack([np.full(len(RULES), 1e-4), np.full((len(RULES), len(RULES)), 1e-3) + 0.499 * np.eye(len(RULES))])
    condemns, shares = start, np.array([0.8, *[0.2 / len(RULES)] * len(RULES)])
    for _ in range(rounds):
        chance = np.log(shares) + bad @ np.log(condemns).T + good @ np.log(1 - condemns).T
        belief = np.exp(chance - chance.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
        weight = belief * counts[:, None]
        shares = (weight.sum(axis=0) + 1) / (counts.sum() + len(shares))
        condemns = np.clip((weight.T @ bad + start) / (weight.T @ (bad + good) + 1), least, 0.999)
        # Defects that hardly any text has say nothing about errors.
        telling = (weight.sum(axis=0)[1:, None] >= 10) & ~np.eye(len(RULES), dtype=bool)
        errors = np.where(telling, condemns[1:], np.inf).min(axis=0)
        condemns[0] = np.clip(np.where(np.isfinite(errors), errors, start[0]), least[0], 0.999)
    return dict(zip(patterns, belief[:, 0].tolist())) if patterns else {}


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_statistics(value.as_py()) for value in batch.column(1)]
        columns = [batch.column(0), *(pa.array([x[name] for x in found], pa.int64()) for name in _STATISTICS)]
        columns += [pa.array([x["base_failed"] for x in found], pa.bool_()), pa.array([vote(x) for x in found], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["id", *_STATISTICS, "base_failed", "votes"])


def judge_quality(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its statistics, ``base_failed`` (too few words, or too many
    repeated ones), ``votes``, ``quality`` (the posterior probability that the
    text is good) and ``kept``. Null and empty texts have no words and fail."""
    spark = documents.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "quality")
    schema = ", ".join(["id long", *(f"{name} long" for name in _STATISTICS), "base_failed boolean", "votes string"])
    documents.select(F.col(id_column).cast("long").alias("id"), text).mapInArrow(_measure, schema).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    patterns = {r["votes"]: r["n"] for r in measured.where("n_words > 0").groupBy("votes").agg(F.count("*").alias("n")).collect()}
    # At most one row for each way that the rules can vote.
    verdicts = spark.createDataFrame(list(fit_votes(patterns).items()), "votes string, quality double")
    judged = measured.join(F.broadcast(verdicts), "votes", "left").fillna(0.0, ["quality"])
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).select(
        F.col("id").alias(id_column), *_STATISTICS, "base_failed", "kept", "votes", "quality"
    )
