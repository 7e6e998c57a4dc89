"""Phrase collocations: runs of words that occur together far more often than apart.

Counts are streams of phrases in a fixed order. In prefix order (compared from
the first word on) a phrase comes right after the phrases that it begins with,
and in suffix order (from the last word back) after those that it ends with.
Reading a stream once, in step with the counts last seen for each length, gives
a phrase the counts of all its beginnings or endings. Nothing is looked up.

The same order counts the phrases: windows of words, sorted, hold all
occurrences of a phrase in one run. Streams are dealt to tasks by ranges; a run
that a range or a batch of rows cuts is added up at the end.

Most windows hold a pair of words that is too rare to matter. Windows therefore
begin only where a frequent pair begins, and end where the next pair isn't. A
bitmap tells these pairs; its size has a bound, and where it errs, it lets more
windows through, which changes no count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstar.llm.words import hash_words, mix, window_hashes
from loadstar.runtime import new_run_dir, ship_package

LONGEST = 4
# One table turns A-Z to lower case, each mark that ends a piece to a newline, and tabs to spaces.
_PREPARED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
# Words in the windows that a task holds before it passes them on.
_HELD = 400_000
# Pairs whose hashes a task counts at once.
_PAIRS = 4_000_000
# Bits of the bitmap for each frequent pair, and at most in all (16 MB).
_BITS_EACH, _MOST_BITS = 64, 2**27


def _columns(size: int) -> list[str]:
    return [f"w{k}" for k in range(1, size + 1)]


def _words(text: bytes | None) -> list[bytes]:
    """The words of ``text``, each piece followed by empty ones, so that no window spans two pieces."""
    words: list[bytes] = []
    gap = [b""] * (LONGEST - 1)
    for piece in (text or b"").translate(_PREPARED).split(b"\n"):
        if found := piece.split():
            words += found
            words += gap
    return words


def _pairs(lang: str, words: list[bytes]) -> np.ndarray:
    """A hash of each pair of neighbours."""
    return window_hashes(hash_words(words) ^ mix(hash_words([lang.encode()])), 2)


def _frequent_windows(lang: str, words: list[bytes], bitmap: np.ndarray) -> Iterator[tuple[bytes, ...]]:
    """Windows of frequent pairs."""
    slots = _pairs(lang, words) & np.uint64(len(bitmap) * 8 - 1)
    may = (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
    may = np.concatenate([may, np.zeros(LONGEST, bool)])
    at = np.flatnonzero(may)
    text = np.array(words + [b""] * LONGEST, object)
    columns, goes_on = [text[at]], np.ones(len(at), bool)
    for k in range(1, LONGEST):
        goes_on = goes_on & may[at + k - 1]
        columns.append(np.where(goes_on, text[at + k], b""))
    return zip(*columns)


def _as_rows(counters: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    """Counted windows, without those that begin between pieces."""
    for lang, counter in counters.items():
        windows = [(w, n) for w, n in counter.items() if w[0]]
        for start in range(0, len(windows), 50_000):
            part, counts = zip(*windows[start : start + 50_000])
            columns = [pa.array(c, pa.binary()).cast(pa.string()) for c in zip(*part)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part)), *columns, pa.array(counts, pa.int64())], ["lang", *_columns(len(columns)), "n"])


def _run_totals(batches: Iterator[pa.RecordBatch], size: int, least: int) -> Iterator[pa.RecordBatch]:
    """The totals of runs of equal first words in a sorted stream of windows, for
    each number of words: those of ``least`` or more, and of runs at the ends of a
    batch, which may go on beyond it."""
    for batch in batches:
        rows, counts = len(batch), batch.column("n").to_numpy()
        if not rows:
            continue

        def differs(name: str) -> np.ndarray:
            column = batch.column(name)
            return pc.not_equal(column.slice(1), column.slice(0, rows - 1)).to_numpy(zero_copy_only=False)

        begins = np.concatenate([[True], differs("lang")])
        for depth, name in enumerate(_columns(size), 1):
            begins[1:] |= differs(name)
            starts = np.flatnonzero(begins)
            totals = np.add.reduceat(counts, starts)
            kept = totals >= least
            kept[[0, -1]] = True
            first = batch.take(pa.array(starts[kept]))
            words = [first.column(c) if k < depth else pa.array([""] * len(first)) for k, c in enumerate(_columns(size))]
            out = pa.RecordBatch.from_arrays([first.column("lang"), *words, pa.array(totals[kept])], ["lang", *_columns(size), "n"])
            # A window that ends before this word was counted at its last one.
            yield out.filter(pc.not_equal(first.column(name), ""))


def _counted(windows: DataFrame, size: int, least: int, folder: str) -> DataFrame:
    """Phrases that begin ``windows`` (a table under ``folder`` afterwards)
    ``least`` times or more: ``lang``, ``words``, ``n``."""
    spark, columns = windows.sparkSession, _columns(size)
    windows.write.parquet(f"{folder}/windows")
    # Languages share few words, so the first word sorts most.
    order = ["w1", "lang", *columns[1:]]
    stream = spark.read.parquet(f"{folder}/windows").repartitionByRange(*order).sortWithinPartitions(*order)
    totals = stream.mapInArrow(lambda batches: _run_totals(batches, size, least), windows.schema)
    whole = totals.groupBy("lang", *columns).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    whole.select("lang", F.array_remove(F.array(*columns), "").alias("words"), "n").write.parquet(f"{folder}/counted")
    return spark.read.parquet(f"{folder}/counted")


def _pair_bitmap(texts: DataFrame, least: int, folder: str) -> np.ndarray:
    """A bitmap of the pairs of neighbours that occur ``least`` times or more, of at most ``_MOST_BITS`` bits."""

    def totals(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        pairs = np.concatenate(held)
        held.clear()
        pairs.sort()
        starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.empty(0, np.int64)
        # In small batches, as both sides hold a whole one.
        for at in range(0, len(starts), 50_000):
            part = starts[at : at + 50_001]
            counts = np.diff(part, append=len(pairs)) if at + 50_000 >= len(starts) else np.diff(part)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[part[: len(counts)]].view(np.int64)), pa.array(counts)], ["pair", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.uint64)]
        for batch in batches:
            for lang, body in zip(batch.column("lang").to_pylist(), batch.column("body")):
                words = _words(body.as_py())
                if words:
                    held.append(_pairs(lang, words))
                if sum(map(len, held)) > _PAIRS:
                    yield from totals(held)
                    held = [np.empty(0, np.uint64)]
                elif len(held) > 1000:
                    held = [np.concatenate(held)]
        yield from totals(held)

    spark = texts.sparkSession
    texts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("pair").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    size = min(_MOST_BITS, 1 << max(16, (pairs.count() * _BITS_EACH).bit_length()))
    slot = F.col("pair").bitwiseAND(F.lit(size - 1))
    bit = F.call_function("shiftleft", F.lit(1), (slot % 8).cast("int"))
    rows = pairs.groupBy(F.floor(slot / 8).alias("at")).agg(F.bit_or(bit).cast("smallint").alias("bits")).toArrow()
    bitmap = np.zeros(size // 8, np.uint8)
    bitmap[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return bitmap


def count_phrases(texts: DataFrame, least: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to four words that occur ``least`` times or more within
    pieces, by language (``lang``, ``words``, ``n``), and the number of all words
    of each (``lang``, ``total``). ``texts`` has ``lang`` and the texts as binary ``body``."""
    spark = texts.sparkSession
    ship_package(spark)

    def windows(size: int, bitmap=None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counters: dict[str, Counter] = defaultdict(Counter)
            for batch in batches:
                for lang, body in zip(batch.column("lang").to_pylist(), batch.column("body")):
                    words = _words(body.as_py())
                    if words:
                        counters[lang].update(_frequent_windows(lang, words, bitmap.value) if bitmap else zip(*(words[k:] for k in range(size))))
                    if sum(map(len, counters.values())) * size > _HELD:
                        yield from _as_rows(counters)
                        counters.clear()
            yield from _as_rows(counters)

        return texts.mapInArrow(run, ", ".join(["lang string", *(f"{c} string" for c in _columns(size)), "n bigint"]))

    alone = _counted(windows(1), 1, least, f"{folder}/words")
    totals = spark.read.parquet(f"{folder}/words/windows").groupBy("lang").agg(F.sum("n").alias("total"))
    bitmap = spark.sparkContext.broadcast(_pair_bitmap(texts, least, folder))
    together = _counted(windows(LONGEST, bitmap), LONGEST, least, f"{folder}/phrases")
    return alone.unionByName(together.where(F.size("words") > 1)), totals


def _with_parts(phrases: DataFrame, order: Column, to: str) -> DataFrame:
    """``phrases`` with an array ``to`` of the counts of what each begins with
    in ``order``, one word first."""
    ranged = phrases.withColumn("_order", order).repartitionByRange("lang", "_order").withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = range(1, LONGEST)
    place = F.struct("lang", "_order")

    def of(k: int, value: Column) -> Column:
        return F.when(F.size("words") == k, value)

    # What a range begins with was last seen in an earlier one: one row a range.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy("_range").agg(*(F.max_by(of(k, F.col("n")), of(k, place)).alias(f"_end{k}") for k in sizes))
    ends = ends.select("_range", *(F.last(f"_end{k}", ignorenulls=True).over(before).alias(f"_end{k}") for k in sizes))
    within = Window.partitionBy("_range").orderBy("lang", "_order").rowsBetween(Window.unboundedPreceding, 0)
    seen = F.array(*(F.coalesce(F.last(of(k, F.col("n")), ignorenulls=True).over(within), f"_end{k}") for k in sizes))
    return ranged.join(F.broadcast(ends), "_range").withColumn(to, seen).drop("_range", "_order", *(f"_end{k}" for k in sizes))


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, inside: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    A phrase occurs ``a`` times, ``least`` or more. Cut in two, its parts occur
    ``l`` and ``r`` times, and it scores 2,000,000 * a / (l + r), rounded down, at
    the cut where that is lowest (the first of several). Phrases inside a longer
    one that occurs ``inside`` percent as often are left out. ``n`` is the number
    of words of the language. Equal scores rank by ``a``, then by the phrase.

    Words lie between spaces and tabs, and no phrase spans a line end or one of
    ``.,;:!?``. Null texts are empty; a null language is ``und``. No texts give no rows.
    """
    folder = new_run_dir(documents.sparkSession, "collocations")
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("body"))
    counted, totals = count_phrases(texts, least, folder)
    begun = _with_parts(counted, F.col("words"), "begins")
    _with_parts(begun, F.reverse("words"), "ends").where(F.size("words") > 1).write.parquet(f"{folder}/parts")
    phrases = documents.sparkSession.read.parquet(f"{folder}/parts").withColumn("size", F.size("words"))

    # A phrase inside a longer one is also inside one with a single word more, which is no rarer.
    longer = phrases.where("size > 2")
    swallowed = [
        longer.where(F.col("n") * 100 >= F.get(part, F.col("size") - 2) * inside).select("lang", F.slice("words", start, F.col("size") - 1).alias("words"))
        for part, start in (("begins", 1), ("ends", 2))
    ]
    left = phrases.join(swallowed[0].unionByName(swallowed[1]), ["lang", "words"], "left_anti")

    def cut(k: Column) -> Column:
        l, r = F.get("begins", k - 1), F.get("ends", F.col("size") - k - 1)
        score = F.call_function("div", F.col("n").cast("decimal(20,0)") * F.lit(2_000_000), (l + r).cast("decimal(20,0)"))
        return F.struct(score.alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    scored = left.withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), F.col("size") - 1), cut)))
    named = scored.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
