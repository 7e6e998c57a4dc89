"""Aggregates over a global order, computed without a single-task window.

A window with no ``partitionBy`` sends every row to one task. Here the rows
are range-partitioned on the order column instead; each partition is scanned
on its own, and only one summary row per partition (a bounded, broadcast
table) carries information across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstar.runtime import checkpoint_root

_PID = "__range_part"


def min_over_later(
    df: DataFrame, order_col: str, value_col: str, out_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``out_col``: the least ``value_col`` among rows with a strictly
    greater ``order_col`` (null for the last row). ``order_col`` must be unique.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without a fixed count, adaptive execution may merge neighbouring ranges,
    # which keeps them in order. Range bounds come from sampling;
    # checkpointing fixes them so that a recomputed task sees the same ids.
    ranged = df.repartitionByRange(num_partitions, order_col) if num_partitions else df.repartitionByRange(order_col)
    ranged = ranged.withColumn(_PID, F.spark_partition_id()).checkpoint()
    later_in_part = Window.partitionBy(_PID).orderBy(F.col(order_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = ranged.withColumn("__within", F.min(value_col).over(later_in_part))
    per_part = ranged.groupBy(_PID).agg(F.min(value_col).alias("__part_min"))
    # One row per range partition: a proven bound, so broadcasting is safe.
    later_parts = per_part.withColumn(
        "__later_parts",
        F.min("__part_min").over(Window.orderBy(F.col(_PID).desc()).rowsBetween(Window.unboundedPreceding, -1)),
    ).select(_PID, "__later_parts")
    return (
        within.join(F.broadcast(later_parts), _PID)
        .withColumn(out_col, F.least(F.col("__within"), F.col("__later_parts")))
        .drop(_PID, "__within", "__later_parts")
    )


def with_running_count(df: DataFrame, order: list[str], to: str, counted: Column | None = None) -> DataFrame:
    """``df`` with ``to``: how many rows for which ``counted`` holds (all, without
    it) there are up to and including each row in the order of ``order``.

    Rows lie in range partitions, each counted by itself from what those before
    it hold (one number a partition), so equal leading keys are spread like any
    other rows. Rows that tie in ``order`` get consecutive places in no set order.
    """
    checkpoint_root(df.sparkSession)
    # The id holds the partition above bit 33 and the row's place in it below.
    # Checkpointed, as another run may draw other ranges.
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn(_PID, F.shiftright("__place", 33))
    if counted is None:
        here, total = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1)) + 1, F.count("*")
    else:
        within = Window.partitionBy(_PID).orderBy("__place").rowsBetween(Window.unboundedPreceding, 0)
        here, total = F.count_if(counted).over(within), F.count_if(counted)
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(_PID).agg(total.alias("__total")).select(_PID, F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before"))
    return placed.withColumn(to, here).join(F.broadcast(before), _PID).withColumn(to, F.col(to) + F.col("__before")).drop(_PID, "__place", "__before")


def latest_before(events: DataFrame, states: DataFrame, by: str, event: tuple[str, str], state: tuple[str, str]) -> DataFrame:
    """For each event the last state with the same ``by`` and a time not after its
    own: the id of the event and of that state, null if there is none.

    ``event`` and ``state`` name each side's unique id and its time; of states at
    one time the greatest id counts. Both sides are put into one order. The number
    of states up to an event is then the number of the state it follows, so
    neither a busy ``by`` nor a long wait puts rows together in one task.
    """
    (event_id, event_time), (state_id, state_time) = event, state
    both = states.select(F.col(by).alias("by"), F.col(state_time).alias("time"), F.lit(0).alias("side"), F.col(state_id).alias("id")).unionByName(
        events.select(F.col(by).alias("by"), F.col(event_time).alias("time"), F.lit(1).alias("side"), F.col(event_id).alias("id"))
    )
    counted = with_running_count(both, ["by", "time", "side", "id"], "n", F.col("side") == 0)
    followed = counted.where("side = 0").select("n", F.col("by").alias("state_by"), F.col("id").alias(f"state_{state_id}"))
    asked = counted.where("side = 1").select("n", "by", F.col("id").alias(f"event_{event_id}"))
    return asked.join(followed, "n", "left").select(f"event_{event_id}", F.when(F.col("by").eqNullSafe(F.col("state_by")), F.col(f"state_{state_id}")).alias(f"state_{state_id}"))


def number_runs(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """Runs of rows of one ``key`` that follow each other in ``order`` with equal
    ``values`` (two nulls are equal): the first row of each run, with ``run`` (from 1
    for each key), ``n_rows``, and ``next``, a struct of ``order`` where the key's
    next run starts, null for its last.

    Rows are numbered over all keys and compared with the row of the number
    before, so a key with very many rows is no more work for one task than others.
    """
    numbered = with_running_count(df, [key, *order], "__n")
    before = numbered.select((F.col("__n") + 1).alias("__n"), F.struct(key, *values).alias("__before"))
    changed = ~F.struct(key, *values).eqNullSafe(F.col("__before"))
    starts = with_running_count(numbered.join(before, "__n", "left").where(F.col("__before").isNull() | changed).drop("__before"), ["__n"], "__run")
    n_rows = numbered.count()
    following = starts.select((F.col("__run") - 1).alias("__run"), F.col("__n").alias("__until"), F.struct(key, *order).alias("__next"))
    firsts = starts.groupBy(key).agg(F.min("__run").alias("__first"))
    same = F.col(f"__next.{key}") == F.col(key)
    return (
        starts.join(following, "__run", "left").join(firsts, key)
        .withColumn("run", F.col("__run") - F.col("__first") + 1)
        .withColumn("n_rows", F.coalesce("__until", F.lit(n_rows + 1)) - F.col("__n"))
        .withColumn("next", F.when(same, F.struct(*(F.col(f"__next.{c}").alias(c) for c in order))))
        .drop("__n", "__run", "__until", "__next", "__first")
    )
