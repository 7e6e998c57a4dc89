"""Collocations against counts of every phrase."""

import random
import re
from collections import Counter

import pytest

from loadstar.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n string, words string"


def ranked(rows, least, inside, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        counter = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counter.update(tuple(words[k : k + size]) for size in range(1, 5) for k in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= inside * f[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in hidden:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


def sentences(rng, n):
    # Made-up sentences: a small vocabulary, set phrases, odd marks and white space.
    words = "the of sea\x01 sea a b c ab bank river über 日本 New York city".split(" ")
    fixed = ["New York City", "once upon a time", "of the", "by the way of"]
    for _ in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randrange(30))]
        yield "".join(p + rng.choice([" "] * 9 + ["  ", "\t", ", ", ".\n", "!\r\n", ";", "\x0b"]) for p in parts)


@pytest.mark.parametrize("held", [400_000, 50])
def test_collocations_equal_counts_of_all_phrases(spark, monkeypatch, held):
    monkeypatch.setattr(phrases, "_HELD", held)
    rng = random.Random(7)
    rows = [(t, rng.choice(["en", "en", "de", None, "und"])) for t in sentences(rng, 700)]
    rows += [(None, "en"), ("", None), (" \t\n.", "xx"), ("word " * 5000, "long"), ("a b c d", "")]
    rows += rows[:50]
    docs = spark.createDataFrame([(k, *r, "clash", "clash") for k, r in enumerate(rows)], SCHEMA).repartition(6)
    for least, inside, top in ((30, 80, 2000), (4, 60, 25)):
        got = phrases.collocations(docs, least=least, inside=inside, top=top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert set(map(tuple, got.collect())) == ranked(rows, least, inside, top)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
