"""Replacement of personal data and secrets by surrogates of the same kind.

E-mail addresses, phone, card and network numbers and secrets are found by
pattern, as are names after a title or with a known first name. Every other
mention of a word of such a name in the same text is found too. Each gets a surrogate that looks like it: digits stand for
digits, vowels for vowels of the same script, capitals stay capitals, valid card
numbers stay valid, and a known first name gives way to one of the same gender.

A surrogate is a keyed permutation of all strings of its shape. The same value
therefore gets the same surrogate in every document, and two values never share
one, without a table of all values. Values that would fall among the known first
names are permuted again until they don't. ``surrogate_collisions`` checks
distinctness over whole tables.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.runtime import ship_package

FIRST_NAMES = {
    "female latin": "anna maria julia laura sarah emma lena clara alice helen sophie carmen lucia ines marta".split(),
    "male latin": "john peter paul thomas david martin lukas simon robert henry louis carlos diego pablo jorge".split(),
    "female cyrillic": "анна мария елена ольга наталья ирина татьяна светлана".split(),
    "male cyrillic": "иван пётр алексей дмитрий сергей андрей николай михаил".split(),
}
_GENDER = {first: group for group, names in FIRST_NAMES.items() for first in names}

# Characters that can stand for each other.
_CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "çñßš", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщьъ", "αειουωη", "βγδζθκλμνξπρστφχψ"]
_HEX = ["0123456789", "abcdef"]

# A word of a name, without the ending of a possessive; further ones begin with a capital.
_NAME_WORD = r"(?:[\w-]|'(?!s\b)(?=\w))+"
_NEXT_NAME = rf" [A-ZА-ЯЁÀ-Ý]{_NAME_WORD}"
_FIRST_NAME = "|".join(form for first in _GENDER for form in (first.capitalize(), first.upper()))

_PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"\bAKIA[0-9A-Z]{12,}|(?i:\b(?:password|passwd|token|secret|api_?key)\b\s*[=:]\s*[\"']?)(?P<value>[\w+/.-]{6,})",
    "name": rf"\b(?:(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sr|Sra|Г-н|Г-жа)\.? (?P<name>[^\W\d_]{_NAME_WORD}(?:{_NEXT_NAME}){{0,2}})|(?P<untitled>(?:{_FIRST_NAME})(?:{_NEXT_NAME}){{1,2}}))",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "card": r"(?<![\w+])(?:\d[ -]?){12,18}\d(?!\w)",
    "phone": r"(?<![\w.])(?:(?:\+|00)[1-9]\d{7,14}|(?:(?:\+|00)\d{1,3}[ .-]?(?:\(0\))?\d|0\d)(?:[ .-]\d{2}){4}|\+?\(?\d{1,4}\)?[ .-]?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]?\d{2,4})(?!\w)",
}
_FOUND = {kind: re.compile(pattern) for kind, pattern in _PATTERNS.items()}
# A text without one of these can't match the pattern.
_NEEDS = {"email": ("@",), "ip": (".",), "secret": ("AKIA", "=", ":")}
# Characters that are permuted at once.
_PART = 200
_DIGIT_RUN = re.compile(r"\d{2}")


def _round(key: bytes, shape: str, k: int, value: int, below: int) -> int:
    text, width = f"{shape}|{k}|{value:x}".encode(), max(16, below.bit_length() // 8 + 9)
    if width > 64:
        return int.from_bytes(hashlib.shake_256(len(key).to_bytes(4, "big") + key + text).digest(width), "big")
    return int.from_bytes(hashlib.blake2b(text, key=key, digest_size=width).digest(), "big")


def permute(value: int, size: int, key: bytes, shape: str) -> int:
    """A keyed permutation of the numbers below ``size`` that leaves none in place.

    A Feistel network over the next square, repeated until it ends below ``size``,
    puts the numbers in a secret order. Each gives way to the next one in it.
    """
    side = math.isqrt(size - 1) + 1
    while True:  # the number's place in that order
        left, right = divmod(value, side)
        for k in reversed(range(6)):
            left, right = (right - _round(key, shape, k, left, side)) % side, left
        value = left * side + right
        if value < size:
            break
    value = (value + 1) % size
    while True:  # the number at the next place
        left, right = divmod(value, side)
        for k in range(6):
            left, right = right, (left + _round(key, shape, k, right, side)) % side
        value = left * side + right
        if value < size:
            return value


def same_shape(text: str, key: bytes, classes: list[str] = _CLASSES) -> str:
    """A keyed permutation of the strings shaped like ``text``. Upper and lower
    case forms of one string get forms of one surrogate. Long strings are taken in
    parts, each under a key that depends on the parts before it."""
    if len(text) > _PART:
        parts = []
        for start in range(0, len(text), _PART):
            parts.append(same_shape(text[start : start + _PART], key, classes))
            key = hashlib.blake2b(text[start : start + _PART].lower().encode("utf-8", "surrogatepass"), key=key, digest_size=32).digest()
        return "".join(parts)
    low = [c.lower() if len(c.lower()) == 1 else c for c in text]
    kinds = [next((i for i, letters in enumerate(classes) if c in letters), -1) for c in low]
    value, size = 0, 1
    for c, kind in zip(low, kinds):
        if kind >= 0:
            value, size = value * len(classes[kind]) + classes[kind].index(c), size * len(classes[kind])
    if size == 1:
        return text
    shape = "".join(c if kind < 0 else f"<{kind}>" for c, kind in zip(low, kinds))
    value = permute(value, size, key, shape)
    out = list(text)
    for at in range(len(text) - 1, -1, -1):
        if kinds[at] >= 0:
            value, place = divmod(value, len(classes[kinds[at]]))
            letter = classes[kinds[at]][place]
            out[at] = letter.upper() if text[at] != low[at] and len(letter.upper()) == 1 else letter
    return "".join(out)


def _check_digit(digits: str) -> int:
    """The digit that makes a card number valid."""
    doubled = [int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _cased(new: str, old: str) -> str:
    return new.upper() if old.isupper() and len(old) > 1 else new.capitalize() if old[:1].isupper() else new


def _name(word: str, key: bytes) -> str:
    group = _GENDER.get(word.lower())
    if group:
        names = FIRST_NAMES[group]
        return _cased(names[permute(names.index(word.lower()), len(names), key, group)], word)
    new = same_shape(word, key)
    while new.lower() in _GENDER:
        new = same_shape(new, key)
    return new


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The surrogate of ``value``, an entity of ``kind``."""
    if kind == "name":
        return " ".join(_name(word, key) for word in value.split(" "))
    if kind == "email":
        return same_shape(value, key) + ".example"
    if kind == "ip":
        parts = [int(x) for x in value.split(".")]
        if max(parts) > 255:
            return same_shape(value, key)
        number = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "ip")
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "card":
        digits = "".join(filter(str.isdigit, value))
        off = (int(digits[-1]) - _check_digit(digits[:-1])) % 10
        body = same_shape(digits[:-1], key)
        new = iter(body + str((_check_digit(body) + off) % 10))
        return "".join(next(new) if c.isdigit() else c for c in value)
    if kind == "secret" and re.fullmatch("[0-9a-f]+", value):
        return same_shape(value, key, _HEX)
    return same_shape(value, key)


def find_entities(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the entities in ``text``, in order; where two
    overlap, the kind that ``_PATTERNS`` names first stands."""
    if not text:
        return []
    taken: list[tuple[int, int, str]] = []
    digits = _DIGIT_RUN.search(text) is not None
    for kind, pattern in _FOUND.items():
        if not any(n in text for n in _NEEDS[kind]) if kind in _NEEDS else kind != "name" and not digits:
            continue
        for match in pattern.finditer(text):
            start, end = match.span(match.lastgroup or 0)
            if all(end <= s or start >= e for s, e, _ in taken):
                taken.append((start, end, kind))
    words = {word for start, end, kind in taken if kind == "name" for word in text[start:end].split(" ") if word[0].isupper()}
    if words:
        forms = sorted({form for word in words for form in (word, word.upper(), word.capitalize())}, key=len, reverse=True)
        for match in re.finditer(rf"\b(?:{'|'.join(map(re.escape, forms))})\b", text):
            start, end = match.span()
            if all(end <= s or start >= e for s, e, _ in taken):
                taken.append((start, end, "name"))
    return sorted(taken)


def replace_entities(text: str | None, key: bytes) -> tuple[str | None, list[dict]]:
    """``text`` with surrogates, and what was replaced: kind, place and length in
    the new text, and a keyed fingerprint of the original."""
    out, entities, at, length = [], [], 0, 0
    for start, end, kind in find_entities(text):
        new = surrogate(kind, text[start:end], key)
        out += [text[at:start], new]
        length += start - at
        print_ = hashlib.blake2b(text[start:end].lower().encode(), key=key, digest_size=16).hexdigest()
        entities.append({"kind": kind, "start": length, "length": len(new), "original": print_})
        length, at = length + len(new), end
    return (text if not out else "".join(out) + text[at:]), entities


def pseudonymise(documents: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``documents`` with surrogates in ``text``, and a column ``entities`` that
    lists them. Null and empty texts have none. The key decides the surrogates;
    whoever holds it can undo them, so it must be kept as secret as the data."""
    ship_package(documents.sparkSession)
    names = documents.columns
    at = names.index(text)
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32()), ("original", pa.string())]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "entities")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, entities = zip(*(replace_entities(value.as_py(), key) for value in batch.column(at))) if len(batch) else ((), ())
            columns = {name: column for name, column in zip(names, batch.columns)} | {text: pa.array(texts, pa.string()), "entities": pa.array(entities, kinds)}
            columns["entities"] = columns.pop("entities")
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return documents.mapInArrow(run, f"{schema}, entities array<struct<kind: string, start: int, length: int, original: string>>")


def surrogate_collisions(replaced: DataFrame, text: str = "text") -> DataFrame:
    """Surrogates in a ``pseudonymise`` result that stand for more than one
    original, ``(kind, surrogate, n_originals)``; none are expected."""
    entities = replaced.select(text, F.explode("entities").alias("e")).select("e.kind", F.lower(F.expr(f"substring(`{text}`, e.start + 1, e.length)")).alias("surrogate"), "e.original")
    return entities.groupBy("kind", "surrogate").agg(F.count_distinct("original").alias("n_originals")).where("n_originals > 1")
