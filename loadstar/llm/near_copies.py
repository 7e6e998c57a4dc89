"""Exact similarity join of documents on their word shingles.

Two documents link when their sets of distinct five-word shingles have a
Jaccard similarity of at least 0.75. Pairs are found through short signatures
and then verified on the whole texts:

1. *Token classes.* A shingle that a thousandth of all documents hold is
   frequent; the rest are rare. Each task counts the shingles of its documents
   and reports those above that share, so the frequent ones are found in one
   pass and their number is bounded by the share, not by the data.
2. *Prefixes.* Shingle hashes order the shingles at random. Of two similar
   documents' rare shingles at least ``j`` are shared, where ``j`` follows from
   the threshold and from how many of a document's shingles are frequent. A
   prefix of ``p`` rare shingles then misses all shared ones with a chance of
   ``(1 - j) ** p``; each prefix is extended until that is below 1e-12. Rare
   shingles are indexed one by one.
3. *Combinations.* Documents that consist mostly of frequent shingles are also
   indexed by combinations of two neighbouring frequent ones.
4. *Centres.* Each index entry compares its documents with one of them: the one
   that shares its entries with most others. Of a large group of near copies this
   is the text that the others derive from, so it joins nearly all of them.
5. *Verification.* Documents that share an entry but are not in one component by
   then are compared with each other, so no link between components is missed.
   Bitmaps that bound the number of shingles in which two documents differ drop
   most of these pairs inside the join; the whole texts decide on the others.

Documents with equal shingle sets count as one throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from loadstar.llm.components import connected_components
from loadstar.llm.words import mix, shingle_set
from loadstar.runtime import new_run_dir, ship_package

SIMILARITY_PERCENT = 75
# Shingles in more than this share of documents (and fewer of them, down to
# half the share) are the frequent class.
FREQUENT_SHARE = 1 / 1000
MISS_CHANCE = 1e-12
# Shingles that a task gathers before it counts them.
COUNTED_AT_ONCE = 4_000_000
# Frequent shingles of a document that are combined. Of two similar documents
# at least 0.625 of them are shared, so each further pair is shared with a chance
# of over 0.18 and all are missed with one below MISS_CHANCE.
COMBINED = 144
# Longs in the bitmap of a document's shingles.
BITMAP_LONGS = 16
# Preceding entries of a document that are looked at to take each pair once.
EARLIER_KEYS = 8


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays) if arrays else np.empty(0, np.int64)))


def _count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    size = 0

    def counted() -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts >= max(2, FREQUENT_SHARE / 2 * len(held))
        return pa.RecordBatch.from_arrays([pa.array(_signed(tokens[often])), pa.array(counts[often])], ["token", "n"])

    for batch in batches:
        for text in batch.column(0):
            held.append(shingle_set(text.as_py()))
            size += len(held[-1])
            if size >= COUNTED_AT_ONCE:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def frequent_shingles(documents: DataFrame, text: str) -> np.ndarray:
    """Sorted hashes of the shingles in over ``FREQUENT_SHARE`` of the documents.

    Each of them is above half that share in what some task counts, and a share
    can only be held by so many shingles: at most 2 / share times the mean
    number of shingles in a document come to the caller.
    """
    total = documents.count()
    found = (
        documents.select(text)
        .mapInArrow(_count_frequent, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= max(2.0, FREQUENT_SHARE / 2 * total))
        .select("token")
        .toArrow()
    )
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def index_keys(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The index entries of one document: a prefix of its rare shingles, and
    combinations of frequent ones where these prevail."""
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        is_frequent = frequent[at] == shingles
        rare, often = shingles[~is_frequent], shingles[is_frequent]
    else:
        rare, often = shingles, shingles[:0]
    t = SIMILARITY_PERCENT / 100
    keys = []
    if len(rare):
        shared = max(0.25, t - (1 - t) * len(often) / len(rare))
        keys.append(rare[: math.ceil(math.log(MISS_CHANCE) / math.log(1 - shared))])
    if len(often) > 2 * len(rare):
        chosen = often[:COMBINED]
        keys.append(mix(chosen[:-1] * np.uint64(3) + chosen[1:]) if len(chosen) > 1 else chosen)
    return np.concatenate(keys) if keys else shingles[:0]


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """For each of the bits, whether an odd number of shingles falls on it. Two
    documents differ in at least as many shingles as their bitmaps do in bits."""
    odd = np.bincount((shingles % np.uint64(64 * BITMAP_LONGS)).astype(np.int64), minlength=64 * BITMAP_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        for batch in batches:
            sizes, sets, keys, bits = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                sets.append(xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None)
                keys.append(_signed(index_keys(shingles, common)))
                bits.append(parity_bitmap(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), _lists(keys), _lists(bits)],
                ["id", "n", "same", "keys", "bits"],
            )

    return run


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose whole texts reach the similarity."""
    last, last_set = None, None
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            if last is None or a.as_py() != last:
                last = a.as_py()
                last_set = shingle_set(last)
            other = shingle_set(b.as_py())
            both = len(np.intersect1d(last_set, other, assume_unique=True))
            keep.append(100 * both >= SIMILARITY_PERCENT * (len(last_set) + len(other) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _may_be_similar(a: str, b: str) -> Column:
    """Whether sizes and bitmaps of two documents allow the similarity."""
    differing = reduce(add, (F.bit_count(F.col(f"{a}.bits")[k].bitwiseXOR(F.col(f"{b}.bits")[k])) for k in range(BITMAP_LONGS)))
    both = F.col(f"{a}.n") + F.col(f"{b}.n")
    return (F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * SIMILARITY_PERCENT) & (
        differing * (100 + SIMILARITY_PERCENT) <= both * (100 - SIMILARITY_PERCENT)
    )


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of candidate pairs ``(a, b)``, those whose texts are similar."""
    text_a, text_b = (texts.select(F.col("id").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab")
    return pairs.join(text_b, "b").join(text_a, "a").select("a", "b", "a_text", "b_text").mapInArrow(_verify, "a long, b long")


def near_copy_components(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id_column, n_shingles, component_id)`` for every row of ``documents``.

    ``component_id`` is the smallest id reachable through links. Texts that are
    null or have no words have no shingles and link with nothing, not even with
    each other. Rows that repeat an id are linked like any others; a row whose
    id is null keeps its shingle count and takes its group's component, or null.
    Other columns of ``documents`` are neither read nor returned.
    """
    spark: SparkSession = documents.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "near_copies")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(rows, "text"))
    rows.mapInArrow(_signatures(frequent), "id long, n long, same long, keys array<long>, bits array<long>").write.parquet(f"{folder}/signatures")
    signatures = spark.read.parquet(f"{folder}/signatures")

    # One document stands for all with the same set of shingles.
    classes = signatures.where("same is not null").groupBy("same").agg(F.min("id").alias("first"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    firsts = classes.where("first is not null").select(F.col("first").alias("id"), "same")
    signatures.join(firsts, ["id", "same"], "left_semi").select("id", F.explode("keys").alias("key")).distinct().write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")

    # Entries of several documents, with what a comparison needs.
    shared = keys.join(keys.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1"), "key")
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    weights = shared.groupBy("id").agg(F.sum("holders").alias("weight"))
    sketches = signatures.join(firsts, ["id", "same"], "left_semi").select("id", "n", "bits").join(weights, "id").dropDuplicates(["id"])
    sketches.write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    def compare(pairs: DataFrame, step: int) -> DataFrame:
        """Verify pairs; the components of all links so far."""
        pairs.select(F.least("one.id", "two.id").alias("a"), F.greatest("one.id", "two.id").alias("b")).distinct().write.parquet(f"{folder}/pairs/step={step}")
        _similar(spark.read.parquet(f"{folder}/pairs/step={step}"), rows).write.parquet(f"{folder}/links/step={step}")
        return connected_components(spark.read.parquet(f"{folder}/links"), "a", "b")

    # Each document with the centres of its entries.
    centres = shared.join(sketches.select("id", "weight"), "id").groupBy("key").agg(F.max(F.struct("weight", "id")).alias("centre"))
    near = shared.join(centres, "key").select("id", F.col("centre.id").alias("centre")).where("id <> centre").distinct()
    one, two = (sketches.select(F.col("id").alias(x), F.struct("id", "n", "bits").alias(y)) for x, y in (("id", "one"), ("centre", "two")))
    found = compare(near.join(one, "id").join(two, "centre").where(_may_be_similar("one", "two")), 0)

    # Entries that still join several components: their documents across these.
    placed = shared.join(found.withColumnRenamed("node", "id"), "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    several = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("key")
    # A pair is taken from the first entry that it shares: those that share an
    # earlier one nearby are left to that.
    before = Window.partitionBy("id").orderBy("key").rowsBetween(-EARLIER_KEYS, -1)
    still = (
        placed.join(several, "key", "left_semi").withColumn("earlier", F.collect_list("key").over(before))
        .join(sketches, "id").select("key", F.struct("id", "component", "n", "bits", "earlier").alias("one"))
    )
    across = still.join(still.withColumnRenamed("one", "two"), "key").where("one.id < two.id and one.component <> two.component")
    found = compare(across.where(_may_be_similar("one", "two") & ~F.arrays_overlap("one.earlier", "two.earlier")), 1)

    members = classes.join(found.withColumnRenamed("node", "first"), "first", "left").select("same", F.coalesce("component", "first").alias("component_id"))
    return signatures.join(members, "same", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def drop_near_copies(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near copies: that with the
    smallest id (any one, where rows repeat it). Documents without words stay,
    as do rows without an id."""
    groups = near_copy_components(documents, id_column, text)
    copies = groups.where(F.col("component_id") != F.col(id_column)).select(id_column).distinct()
    return documents.join(copies, id_column, "left_anti").select(*documents.columns)
