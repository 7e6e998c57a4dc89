"""Spelling forms against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from loadstar.llm import spellings

# Made-up words with misspelt copies; odd ones are short, long, accented or made of one letter.
FREQUENT = ["station", "stations", "nations", "weather", "señoras", "aaaaaa", "aaaaaaa", "x" * 300, "brother", "bother", "tested", "tester"]


def edits(word, rng):
    k, letter = rng.randrange(len(word)), rng.choice("abestñü")
    return rng.choice([word[:k] + word[k + 1 :], word[:k] + letter + word[k:], word[:k] + letter + word[k + 1 :]])


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(counts):
    rows = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if is_near(word, other))
        form = near[0] if near and -near[0][0] >= 5 * n else None
        rows[word] = (form and form[1], n, len(near), form and -form[0])
    def root(word):
        return root(rows[word][0]) if rows[word][0] else word
    return {(w, f, root(w), *rest) for w, (f, *rest) in rows.items()}


@pytest.mark.parametrize("branch_words", [100_000, 3])
def test_forms_equal_all_pairs(spark, monkeypatch, branch_words):
    monkeypatch.setattr(spellings, "BRANCH_WORDS", branch_words)
    rng = random.Random(4)
    words = [w for w in FREQUENT for _ in range(rng.choice([40, 200]))]
    for word in rng.choices(FREQUENT, k=150):
        words += [edits(word, rng)] * rng.choice([1, 5, 8])
    words += [edits(edits(w, rng), rng) for w in FREQUENT for _ in range(3)] + ["short"] * 9 + [None, ""]
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 6 and n >= 5}
    got = spellings.spelling_forms(spark.createDataFrame([(w,) for w in words], "word string").repartition(5))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, got.collect())) == expected(counts)


def test_runs_of_letters(spark):
    texts = ["An Élan, déjà-vu; ÀB", None, "", "日本 1a2", "x" * 5000]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    got = spellings.letter_runs(docs, keep=("doc_id",)).collect()
    runs = [(k, re.sub("[A-Z]", lambda m: m[0].lower(), r)) for k, t in enumerate(texts) for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(map(tuple, got)) == sorted(runs)


def test_no_words(spark):
    assert spellings.spelling_forms(spark.createDataFrame([], "word string")).count() == 0
