"""Removal of lines that other documents, or the same one, hold already,
exactly or nearly, by DataFrame operations alone.

Lines are compared in lower case and without outer spaces. A MinHash signature
of each line's character shingles gives index keys, each made of two minima.
Each line is compared with the centre of each of its keys by the exact Jaccard
similarity of their character shingles, and similar lines are joined by a
distributed union-find. Where a key still joins several components, each line is
compared with the most similar of a few others, and then those outside the
centre's component with all: so a centre that is unlike both of two near copies
doesn't keep them apart, and a large group of near copies is mostly one component
before its lines meet each other. Bitmaps reject nearly all pairs that are not
similar. Each component keeps one line: the first of the document with the
smallest id.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstar.llm.components import connected_components
from loadstar.runtime import new_run_dir

SIMILARITY = 0.8
# Characters of a shingle when lines are compared, and of one in the signature.
SHINGLE = 5
SIGNED_SHINGLE = 10
HASHES = 6
# Minima that make up the keys. Any four of six shared minima share a pair.
PAIRS = [(0, 2), (0, 4), (2, 4), (1, 3), (1, 5), (3, 5)]
# Longs in the bitmap of a line's shingles.
BITMAP_LONGS = 16
# Lines of a key that all others are compared with before any two are.
CENTRES = 8

# Points at equal distances on the circle of 64-bit hashes. The first shingle
# hash from a point on is that point's minimum. The last point's arc runs over
# the highest hash to the lowest.
_POINTS = [(2 * k + 1) * 2**63 // HASHES - 2**63 for k in range(HASHES)]
_STARTS = [-(2**63), *_POINTS]


def _units(line: str) -> Column:
    """The line's UTF-16 bytes. Each cut of these takes the same short time;
    cutting text counts its characters from the start."""
    return F.encode(line, "UTF-16BE")


def _starts(units: Column, size: int) -> Column:
    """Where shingles of ``size`` characters begin: at every character; a shorter line is one shingle."""
    return F.sequence(F.lit(1), F.greatest(F.octet_length(units) - (2 * size - 1), F.lit(1)), F.lit(2))


def _shingles_of(lines: DataFrame, size: int) -> DataFrame:
    """A row for each shingle of ``lines`` (``hash``, ``units``): ``hash`` and the ``shingle``'s hash."""
    each = lines.select("hash", "units", F.explode(_starts(F.col("units"), size)).alias("at"))
    return each.select("hash", F.xxhash64(F.substring(F.col("units"), F.col("at"), F.lit(2 * size))).alias("shingle"))


def _with_keys(lines: DataFrame) -> DataFrame:
    """The index ``keys`` of each ``hash`` of ``lines``: one for each of ``PAIRS``."""
    shingle = F.col("shingle")

    def first(k: int) -> Column:
        within = shingle >= _STARTS[k]
        return F.min(F.when(within & (shingle < _STARTS[k + 1]) if k < HASHES else within, shingle)).alias(f"a{k}")

    found = _shingles_of(lines, SIGNED_SHINGLE).groupBy("hash").agg(*map(first, range(HASHES + 1)))
    # An arc without hashes takes the next one's; past the last, the circle starts anew.
    minima = [F.coalesce(*(f"a{(k + i) % (HASHES + 1)}" for i in range(HASHES + 1))).alias(f"m{k - 1}") for k in range(1, HASHES + 1)]
    return found.select("hash", *minima).select("hash", F.array(*[F.xxhash64(F.lit(i * HASHES + j), f"m{i}", f"m{j}") for i, j in PAIRS]).alias("keys"))


def _shingle_set(name: str) -> Column:
    """Hashes of a line's shingles. The array around ``name`` hands the same bytes
    to all cuts; a column would be copied for each."""
    cut = F.transform(F.array(name), lambda units: F.transform(_starts(units, SHINGLE), lambda at: F.xxhash64(F.substring(units, at, F.lit(2 * SHINGLE)))))
    return F.array_distinct(F.get(cut, F.lit(0)))


def _similar(pairs: DataFrame) -> DataFrame:
    """``pairs`` whose shingles reach the Jaccard similarity."""
    # Rows made by inline are complete: Spark doesn't work out the sets anew for each use.
    sets = pairs.select("a", "b", F.inline(F.array(F.struct(_shingle_set("a_units").alias("one"), _shingle_set("b_units").alias("two")))))
    sized = sets.select("a", "b", F.size(F.array_intersect("one", "two")).alias("shared"), (F.size("one") + F.size("two")).alias("both"))
    return sized.where(F.col("shared") * (1 + SIMILARITY) >= SIMILARITY * F.col("both") - 1e-9).select("a", "b")


def _sketches(lines: DataFrame) -> DataFrame:
    """The number of each line's shingles, and a bitmap that tells in each bit
    whether an odd number of them fall on it."""
    each = lines.select("hash", F.explode(_shingle_set("units")).alias("shingle"))
    shingle = F.col("shingle")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), shingle.bitwiseAND(F.lit(63)).cast("int"))
    part = F.shiftright(shingle, 6).bitwiseAND(F.lit(BITMAP_LONGS - 1))
    bits = [F.call_function("bit_xor", F.when(part == k, bit).otherwise(F.lit(0).cast("long"))).alias(f"b{k}") for k in range(BITMAP_LONGS)]
    found = each.groupBy("hash").agg(F.count("*").alias("n"), *bits)
    return found.select("hash", "n", F.array(*(f"b{k}" for k in range(BITMAP_LONGS))).alias("bits"))


def _differing(one: str, two: str) -> Column:
    """In how many bits the bitmaps of two lines differ: in no more than the lines in shingles."""
    return reduce(add, (F.bit_count(F.col(f"{one}.bits")[k].bitwiseXOR(F.col(f"{two}.bits")[k])) for k in range(BITMAP_LONGS)))


def _may_be_similar(one: str, two: str) -> Column:
    """Whether the bitmaps of two lines allow the similarity."""
    return _differing(one, two) * (1 + SIMILARITY) <= (1 - SIMILARITY) * (F.col(f"{one}.n") + F.col(f"{two}.n")) + 1e-9


def repeated_lines(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines to remove: ``(id_column, line_no, kept_id, kept_line_no)``,
    with the place of the line that stays for each. Line numbers start at 0.

    Blank lines are never removed; null and empty texts have none to remove. A
    null id sorts before all others. Rows that repeat an id are taken as one
    document, so the same line in both stays or goes in both.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "repeated_lines")
    # Texts are split anew where they are needed: a copy of them would take as much disk as the documents.
    split = (
        documents.select(F.col(id_column).alias("id"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
        .withColumn("line", F.lower(F.trim("line")))
        .where(F.regexp_like("line", F.lit(r"\S")))
        .withColumn("hash", F.xxhash64("line"))
    )
    split.select("id", "line_no", "hash").write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    _with_keys(split.select("hash", _units("line").alias("units"))).write.parquet(f"{folder}/keys")

    # Keys of several lines, with the centre of each: the line whose keys most lines share.
    keyed = spark.read.parquet(f"{folder}/keys").select(F.explode("keys").alias("key"), "hash")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    keyed.join(sizes, "key").write.parquet(f"{folder}/sized")
    sized = spark.read.parquet(f"{folder}/sized").withColumn("weight", F.sum("size").over(Window.partitionBy("hash")))
    heads = sized.groupBy("key").agg(F.max(F.struct("weight", "hash")).alias("most")).select("key", F.col("most.hash").alias("head"))
    sized.select("key", "hash").join(heads, "key").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    # One text for each line that shares a key.
    places = lines.groupBy("hash").agg(F.min(F.struct("id", "line_no")).alias("place"))
    places.write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    chosen = places.join(shared.select("hash").distinct(), "hash", "left_semi").select("hash", "place.id", "place.line_no")
    texts = split.alias("l").join(chosen.alias("c"), F.expr("l.hash = c.hash and l.id <=> c.id and l.line_no = c.line_no")).select("l.hash", "l.line").dropDuplicates(["hash"])

    # What comparisons need of each.
    texts.select("hash", _units("line").alias("units")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    _sketches(texts).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    one, two = (texts.select(F.col("hash").alias(x), F.col("units").alias(f"{x}_units")) for x in "ab")

    def compare(pairs: DataFrame, step: int, found: DataFrame | None = None) -> DataFrame:
        """Verify pairs ``(a, b)`` on the whole lines; the components of all links so
        far. Those ``found`` before stand for the links of earlier steps."""
        pairs.distinct().write.parquet(f"{folder}/pairs/step={step}")
        pairs = spark.read.parquet(f"{folder}/pairs/step={step}")
        if found is not None and pairs.isEmpty():
            return found
        _similar(pairs.join(one, "a").join(two, "b")).write.parquet(f"{folder}/links/step={step}")
        links = spark.read.parquet(f"{folder}/links/step={step}")
        if found is not None:
            links = links.unionByName(found.select(F.col("hash").alias("a"), F.col("component").alias("b")))
        return connected_components(links, "a", "b").withColumnRenamed("node", "hash")

    # Each line with the centres of its keys.
    one_sketch, two_sketch = (sketches.select(F.col("hash").alias(x), F.struct("n", "bits").alias(y)) for x, y in (("a", "one"), ("b", "two")))
    near = shared.where("head <> hash").select(F.col("head").alias("a"), F.col("hash").alias("b")).distinct()
    found = compare(near.join(one_sketch, "a").join(two_sketch, "b").where(_may_be_similar("one", "two")).select("a", "b"), 0)

    def apart(found: DataFrame) -> DataFrame:
        """The lines of keys that still join several components, with these (``line``)."""
        placed = shared.join(found, "hash", "left").select("key", "head", "hash", F.coalesce("component", "hash").alias("component"))
        several = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("key")
        return placed.join(several, "key", "left_semi").join(sketches, "hash").select("key", "head", F.struct("hash", "component", "n", "bits").alias("one"))

    # Each line of these with the most similar of a few others that its keys join it with.
    still = apart(found)
    some = still.withColumn("turn", F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("one.hash")))).where(F.col("turn") <= CENTRES)
    across = still.join(some.select("key", F.col("one").alias("two")), "key").where("one.component <> two.component").where(_may_be_similar("one", "two"))
    best = across.groupBy("one.hash").agg(F.min_by("two.hash", _differing("one", "two")).alias("b"))
    found = compare(best.select(F.least("hash", "b").alias("a"), F.greatest("hash", "b").alias("b")), 1, found)

    # What is still outside the component of its key's centre, with all others.
    still = apart(found)
    main = still.where("one.hash = head").select("key", F.col("one.component").alias("main"))
    still = still.join(main, "key").select("key", "one", F.expr("one.component <> main").alias("outside"))
    across = still.where("outside").select("key", "one").join(still.withColumnRenamed("one", "two"), "key")
    across = across.where("one.component <> two.component and (one.hash < two.hash or not outside)").where(_may_be_similar("one", "two"))
    found = compare(across.select(F.least("one.hash", "two.hash").alias("a"), F.greatest("one.hash", "two.hash").alias("b")), 2, found)

    # The first place of each component stays.
    grouped = places.join(found, "hash", "left").select("hash", "place", F.coalesce("component", "hash").alias("component"))
    kept = grouped.groupBy("component").agg(F.min("place").alias("kept"))
    grouped.select("hash", "component").join(kept, "component").select("hash", "kept").write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")
    return (
        lines.select("id", "line_no", "hash").join(kept, "hash")
        .where(~(F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("line_no") == F.col("kept.line_no"))))
        .select(F.col("id").alias(id_column), "line_no", F.col("kept.id").alias("kept_id"), F.col("kept.line_no").alias("kept_line_no"))
    )


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without the lines that ``repeated_lines`` names. A document
    that loses all its lines with content goes; one that had none stays as it
    is, as does one whose id is null."""
    gone = repeated_lines(documents, id_column, text).groupBy(F.col(id_column).alias("_gone_id")).agg(F.collect_set("line_no").alias("_gone"))
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    shorter = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return (
        documents.join(gone, documents[id_column] == F.col("_gone_id"), "left")
        .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(shorter))
        .where(F.col("_gone").isNull() | F.regexp_like(text, F.lit(r"\S")))
        .select(*documents.columns)
    )
