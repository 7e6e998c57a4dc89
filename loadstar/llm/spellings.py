"""Spelling variants: words that differ by one character from a far more frequent one.

Words lie in a trie of letter counts. Letters are dealt to a few groups, and a
word's path is its length, then how many of its letters each group holds. One
inserted, deleted or replaced letter changes that path little: at most one group
holds one more, and at most one holds one less. A depth-first search from the
root therefore follows, at each level, the same count and, while its budget of
one surplus and one deficit lasts, the next lower and higher ones. The words at
the leaves that it reaches are compared letter by letter.

The top levels of the trie deal its branches to tasks. A word is sent to the
branches that its budget allows. A branch with many words is split, and each
part gets all words that ask for it, so no task holds more than a set number.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.runtime import new_run_dir, ship_package

# Latin letters, once A-Z are lower-cased.
LETTERS = r"[a-zÀ-ÿ]+"
# Groups of letters; the first ones, with the length, name a branch.
GROUPS = 12
BRANCH_GROUPS = 2
# Words that a task holds at most of a branch.
BRANCH_WORDS = 100_000
# Words and questions that a task gets on average.
TASK_ROWS = 50_000
_BATCH = 20_000


def letter_runs(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each maximal run of Latin letters in the texts as a row with ``word``, A-Z
    lower-cased, and the columns ``keep`` of its document. Null texts have none."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return documents.select(*keep, F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


def letter_counts(word: str) -> list[int]:
    """How many letters of ``word`` each group holds."""
    counts = [0] * GROUPS
    for letter in word:
        counts[ord(letter) % GROUPS] += 1
    return counts


def _moves(top: list[int]) -> Iterator[list[int]]:
    """The top counts of words that hold one letter more than ``top`` or the
    other way round: the letter falls into one of these groups or a later one."""
    yield top
    for k in range(len(top)):
        yield [*top[:k], top[k] + 1, *top[k + 1 :]]


def branches_to_ask(word: str) -> list[list[int]]:
    """Branches that may hold a near word that is longer, or as long and not in
    an earlier branch; so one of two near words always asks for the other."""
    top, size = letter_counts(word)[:BRANCH_GROUPS], len(word)
    longer = [[size + 1, *counts] for counts in _moves(top)]
    replaced = [[size, *(c + more[k] - top[k] - (less == k) for k, c in enumerate(top))] for more in _moves(top) for less in range(len(top) + 1)]
    return longer + [b for b in map(list, {tuple(b) for b in replaced}) if b >= [size, *top] and min(b) >= 0]


def one_edit_apart(word: str, other: str) -> bool:
    """Whether ``other``, at least as long as ``word``, is one insertion or replacement away."""
    for k, letter in enumerate(word):
        if letter != other[k]:
            return word[k + (len(word) == len(other)) :] == other[k + 1 :]
    return len(other) == len(word) + 1


class CountTrie:
    """Words of one branch by the counts of the groups that don't name it."""

    def __init__(self):
        self.root: dict = {}

    def add(self, word: str, entry: tuple) -> None:
        """Put ``entry`` at the leaf of ``word``."""
        node = self.root
        *path, last = letter_counts(word)[BRANCH_GROUPS:]
        for count in path:
            node = node.setdefault(count, {})
        node.setdefault(last, []).append(entry)

    def candidates(self, counts: list[int], branch: list[int]) -> Iterator[tuple]:
        """Entries of ``branch`` whose letter counts are within the budget of ``counts``."""
        # A longer word has one letter more and lacks none.
        surplus, deficit = int(sum(counts) == branch[0]), 1
        for mine, theirs in zip(counts, branch[1:]):
            surplus -= max(mine - theirs, 0)
            deficit -= max(theirs - mine, 0)
        if surplus < 0 or deficit < 0:
            return
        stack = [(self.root, BRANCH_GROUPS, surplus, deficit)]
        while stack:
            node, level, surplus, deficit = stack.pop()
            if level == GROUPS:
                yield from node
                continue
            count = counts[level]
            if count in node:
                stack.append((node[count], level + 1, surplus, deficit))
            if surplus and count - 1 in node:
                stack.append((node[count - 1], level + 1, 0, deficit))
            if deficit and count + 1 in node:
                stack.append((node[count + 1], level + 1, surplus, 0))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word in its own branch, and as a question to those it has to ask."""
    for whole in batches:
        for start in range(0, len(whole), _BATCH):
            rows: list[tuple] = []
            for word, n in zip(*(c.to_pylist() for c in whole.slice(start, _BATCH).columns)):
                rows.append(([len(word), *letter_counts(word)[:BRANCH_GROUPS]], False, word, n))
                rows.extend((branch, True, word, n) for branch in branches_to_ask(word))
            kinds = (pa.list_(pa.int32()), pa.bool_(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["branch", "asks", "word", "n"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words, from branches whose own words come before the questions."""
    kinds, names = (pa.string(), pa.int64(), pa.string(), pa.int64()), ["word", "n", "near", "near_n"]
    place, trie, found = None, CountTrie(), []
    for batch in batches:
        for branch, part, asks, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            if (branch, part) != place:
                place, trie = (branch, part), CountTrie()
            if not asks:
                trie.add(word, (word, n))
                continue
            counts = letter_counts(word)
            own = branch == [len(word), *counts[:BRANCH_GROUPS]]
            for near, near_n in trie.candidates(counts, branch):
                # Words of one branch ask for each other; one of the two is enough.
                if (not own or word < near) and one_edit_apart(word, near):
                    found.append((word, n, near, near_n))
                    found.append((near, near_n, word, n))
            if len(found) >= _BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)
                found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)


def near_words(counted: DataFrame, folder: str) -> DataFrame:
    """All pairs of words of ``counted`` (``word``, ``n``) that differ by one
    character, in both directions: ``word``, ``n``, ``near``, ``near_n``."""
    spark = counted.sparkSession
    ship_package(spark)
    counted.select("word", "n").mapInArrow(_place, "branch array<int>, asks boolean, word string, n bigint").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    parts = placed.where("not asks").groupBy("branch").agg(F.ceil(F.count("*") / BRANCH_WORDS).alias("parts"))
    own_part = F.array(F.pmod(F.xxhash64("word"), F.col("parts")))
    dealt = placed.join(parts, "branch").withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(own_part)))
    tasks = 1 + placed.count() // TASK_ROWS
    ordered = dealt.select("branch", "part", "asks", "word", "n").repartition(tasks, "branch", "part").sortWithinPartitions("branch", "part", "asks")
    return ordered.mapInArrow(_search, "word string, n bigint, near string, near_n bigint")


def _last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each step doubles the
    distance covered; as counts grow by a factor along a chain, a few will do."""
    spark, step = forms.sparkSession, 0
    state = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        state.write.parquet(f"{folder}/roots/{step}")
        state = spark.read.parquet(f"{folder}/roots/{step}")
        if state.where("moved").isEmpty():
            return state.drop("moved")
        further = state.select(F.col("word").alias("root"), F.col("root").alias("further"))
        state = state.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        step += 1


def spelling_forms(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of each distinct word among ``words`` (column ``word``, one
    row per occurrence) with ``min_length`` characters and ``min_count`` occurrences.

    Two words are near if they differ by one inserted, deleted or replaced
    character. A word's ``form`` is its most frequent near word (the first in
    code-point order of several), if that is at least ``ratio`` times as frequent;
    else null. ``root`` is where following forms ends, the word itself without
    one. ``n``, ``n_near`` and ``form_n`` are its occurrences, its near words and
    the occurrences of its form. Null words don't count; no words give no rows.
    """
    spark = words.sparkSession
    folder = new_run_dir(spark, "spelling_forms")
    long_enough = words.select("word").where(F.char_length("word") >= min_length)
    long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).write.parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")

    near = near_words(counted, folder)
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= F.col("n") * ratio
    joined = counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")
    )
    joined.write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _last_forms(forms.where("form is not null"), folder)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
