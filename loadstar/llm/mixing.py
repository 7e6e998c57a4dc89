"""Mixing sources to target weights by weighted fair queueing, by DataFrame
operations alone.

The words of each source are queued in random order, its documents once and
then once more. An entry's virtual finish time is the number of words queued up
to its end, divided by the source's target. All entries are put in order of
their finish times and taken until the budget is spent, so every source is
served in proportion to its target at any point of the order.

No queue is summed in one task: documents are dealt to slices of the random
order, slices are summed, and running totals are carried over from slice to
slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstar.llm.words import WORD_PATTERN
from loadstar.runtime import new_run_dir

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET_SHARE = 1.5
MOST_COPIES = 2
# Documents of a slice, about.
SLICE = 5000
_SEED = 20


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, budget_share: float = BUDGET_SHARE) -> DataFrame:
    """``(source, source_size, target)`` in words, for rows of ``(source, size)``.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``budget_share`` of all words in proportion. A target ends at ``MOST_COPIES``
    times the source's size; what is over goes to the others by weight. One row
    per source is ordered here, not the documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    at = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), at.cast("int") + 1)).withColumn("most", MOST_COPIES * F.col("source_size"))
    # The sources that end first are those with the least room per weight.
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(budget_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    # The level rises as long as the next source ends below it, then falls.
    shared = F.max("level").over(everything) * F.col("weight")
    return weighed.withColumn("level", level).select("source", F.col("source_size").cast("long").alias("source_size"), F.least("most", shared).alias("target"))


def taken_words(documents: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", weights: tuple = WEIGHTS, budget_share: float = BUDGET_SHARE) -> DataFrame:
    """What the mix takes of each document: ``(id_column, size, source_size,
    target, copies, taken)``, with ``taken = copies * size`` words.

    ``copies`` is 0 to ``MOST_COPIES``. Texts that are null or without words have
    size 0 and are kept once, as they cost nothing. The order depends on ids
    alone, so a rerun takes the same documents; rows that repeat an id are
    queued one after the other.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "mixing")
    (
        documents.select(
            F.col(id_column).alias("id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.col(id_column), F.lit(_SEED)).alias("turn"),
        ).write.parquet(f"{folder}/sizes")
    )
    sizes = spark.read.parquet(f"{folder}/sizes")
    slices = max(1, sizes.count() // SLICE)
    sizes = sizes.withColumn("slice", F.floor((F.shiftrightunsigned("turn", 32) / F.lit(2.0**32)) * slices))
    source_targets(sizes, weights, budget_share).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")

    # Words queued before each slice of a source, and within it.
    queued = sizes.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = queued.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    within = Window.partitionBy("source", "slice").orderBy("turn", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sizes.withColumn("queued", F.sum("size").over(within)).alias("s")
    (
        placed.join(starts.alias("t"), F.expr("s.source <=> t.source and s.slice = t.slice"))
        .select("id", "size", "turn", "source_size", "target", (F.col("start") + F.col("queued")).alias("queued"))
        .write.parquet(f"{folder}/queue")
    )
    queue = spark.read.parquet(f"{folder}/queue")

    # The finish time at which the budget is spent: first its slice, then its entry.
    finish = [(F.col("queued") + k * F.col("source_size")) / F.col("target") for k in range(MOST_COPIES)]
    entries = queue.where("size > 0 and target > 0").select("turn", "size", F.explode(F.array(*finish)).alias("finish"))
    entries = entries.withColumn("part", F.floor(F.col("finish") * slices))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    parts = entries.groupBy("part").agg(F.sum("size").alias("words"))
    spent = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = parts.select("part", F.coalesce(F.sum("words").over(spent), F.lit(0)).alias("before")).where(F.col("before") <= budget).orderBy(F.desc("part")).first()
    end = (0.0, 0)
    if last is not None:
        so_far = Window.orderBy("finish", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        fits = entries.where(F.col("part") == last["part"]).withColumn("spent", F.sum("size").over(so_far) + last["before"]).where(F.col("spent") <= budget)
        final = fits.orderBy(F.desc("finish"), F.desc("turn")).first()
        end = (final["finish"], final["turn"]) if final else (last["part"] / slices, -(2**63))
    in_time = [((f < end[0]) | ((f == end[0]) & (F.col("turn") <= end[1]))).cast("int") for f in finish]
    copies = F.when(F.col("size") == 0, 1).when(F.col("target") > 0, sum(in_time[1:], in_time[0])).otherwise(0)
    return queue.withColumn("copies", copies).select(
        F.col("id").alias(id_column), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", weights: tuple = WEIGHTS, budget_share: float = BUDGET_SHARE) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as it is taken. Rows
    that repeat an id, or have none, are taken as often as the one of them that
    is taken most."""
    taken = taken_words(documents, id_column, text, source, weights, budget_share)
    copies = taken.where("copies > 0").groupBy(F.col(id_column).alias("id")).agg(F.max("copies").alias("copies"))
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("row_id"))  # no column can clash
    return (
        rows.join(copies, F.col("row_id").eqNullSafe(F.col("id")))
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )
