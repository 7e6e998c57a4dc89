"""Incremental jobs on Structured Streaming.

Each job reads a folder of Parquet files as a stream (new files are new
input), processes micro-batches, and keeps its progress in a checkpoint, so a
stopped job resumes where it left off. Output is written per micro-batch
into a folder named after the batch id with overwrite, so a batch that is
replayed after a failure replaces its own output instead of adding to it.
Together with the checkpoint this gives exactly-once results.

``trigger(availableNow=True)`` processes what has landed and stops, which is
how a scheduled incremental load runs; the same code runs continuously with a
processing-time trigger.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstar.functions import errors
from loadstar.operators import merge
from loadstar.operators.joins import small_side
from loadstar.plans import landing
from loadstar.plans.changes import REQUIRED
from loadstar.sinks.versions import KeyedTable

# New files that a micro-batch takes at most.
MAX_FILES = 1000


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and its per-batch output."""

    checkpoint: str
    output: str


def _source(spark: SparkSession, source_dir: str, schema: StructType, max_files: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def _write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    # Overwrite only this micro-batch's own folder: a replayed batch replaces
    # what its earlier attempt wrote.
    df.write.mode("overwrite").parquet(f"{root}/batch={epoch}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def count_kinds(spark: SparkSession, source_dir: str, paths: StreamPaths, max_files: int = MAX_FILES) -> DataFrame:
    """Count events and distinct users per kind over a stream of activity files.

    Each micro-batch is reduced to (kind, user_id, events) partial counts,
    written under its batch id; partial aggregation makes that output one row
    per pair and map task, whatever a hot user's share. The stream checkpoint
    keeps the read position, so no state store is needed: the counts are the
    sum of the partials. Returns the counts, also written as a table.
    """
    schema = spark.read.parquet(source_dir).schema
    events = _source(spark, source_dir, schema, max_files)
    out = f"{paths.output}/pairs"

    def count_batch(batch: DataFrame, epoch: int) -> None:
        _write_epoch(batch.groupBy("kind", "user_id").agg(F.count(F.lit(1)).alias("n")), out, epoch)

    query = (
        events.writeStream.option("checkpointLocation", f"{paths.checkpoint}/kinds")
        .foreachBatch(count_batch)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    pairs = spark.read.parquet(out).groupBy("kind", "user_id").agg(F.sum("n").alias("n"))
    counts = pairs.groupBy("kind").agg(
        F.sum("n").cast("bigint").alias("n_events"), F.count(F.lit(1)).alias("n_users")
    )
    # Each run writes the current counts (one row per kind) as a new folder.
    counts_path = f"{paths.output}/kind_counts/{uuid.uuid4().hex}"
    counts.write.parquet(counts_path)
    return spark.read.parquet(counts_path)


def classify_error_stream(
    spark: SparkSession, source_dir: str, connections: DataFrame, paths: StreamPaths, max_files: int = MAX_FILES
) -> DataFrame:
    """Classify errors as they are logged and keep running counts per connection.

    Each micro-batch's errors are labelled with the rules of
    :mod:`loadstar.functions.errors` against their connection's backend (a
    small, size-checked broadcast); the labelled rows and the batch's counts
    per connection are written under the batch id. The running counts are the
    sums of the batch counts. Returns the final counts per connection and
    backend.
    """
    schema = spark.read.parquet(source_dir).schema
    logged = _source(spark, source_dir, schema, max_files)
    # The connection table is sized once, not per micro-batch.
    conns = small_side(connections.select(F.col("name").alias("connection"), "backend"))
    rows_out, counts_out = f"{paths.output}/classified", f"{paths.output}/counts"

    def classify_batch(batch: DataFrame, epoch: int) -> None:
        labelled = batch.join(conns, "connection", "left").withColumn(
            "backend", errors.canonical_backend("backend")
        )
        labelled = errors.with_verdict(labelled).select(
            "id", "connection", "backend", "retryable", "rule", "occurred_at"
        )
        _write_epoch(labelled, rows_out, epoch)
        counts = spark.read.parquet(f"{rows_out}/batch={epoch}").groupBy("connection", "backend").agg(
            F.count(F.lit(1)).alias("n_errors"),
            F.count_if(F.col("retryable")).alias("n_retryable"),
            F.count_if(~F.col("retryable")).alias("n_permanent"),
        )
        _write_epoch(counts, counts_out, epoch)

    query = (
        logged.writeStream.option("checkpointLocation", f"{paths.checkpoint}/classified")
        .foreachBatch(classify_batch)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return (
        spark.read.parquet(counts_out)
        .groupBy("connection", "backend")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n_errors", "n_retryable", "n_permanent")])
    )


ORDER_POSITION = ("applied_batch_id", "applied_seq")


def orders_with_positions(table: DataFrame) -> DataFrame:
    """The orders target with the (batch_id, seq) of the change each row holds
    (null for rows no change has touched yet)."""
    return table.withColumns({c: F.lit(None).cast("bigint") for c in ORDER_POSITION if c not in table.columns})


def orders_of_changes(valid_changes: DataFrame) -> DataFrame:
    """Valid changes as rows of the orders target, with their position in the feed."""
    return valid_changes.select(
        "order_id", "customer", "region", "amount", "is_cancelled", "status",
        F.col("arrived_at").alias("loaded_at"),
        F.col("batch_id").alias("applied_batch_id"),
        F.col("seq").alias("applied_seq"),
    )


def order_table(spark: SparkSession, root: str) -> KeyedTable:
    """The orders table kept under ``root``."""
    return KeyedTable(spark, root, "order_id", ORDER_POSITION)


def sync_orders(
    spark: SparkSession,
    source_dir: str,
    orders: DataFrame,
    root: str,
    paths: StreamPaths,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Upsert each micro-batch of a change stream into the orders table under ``root``.

    The table begins as ``orders`` when the folder is new; a later run, in this
    or another process, goes on from where it stands. Each micro-batch is split
    into valid and invalid changes (null key or NOT NULL column; those go to a
    per-batch quarantine). The latest valid change of each key is written beside
    the table's current version, so a micro-batch writes no more than its own
    size. A key takes a change only when it is later than the one it holds, so
    late batches and replays are harmless. Returns the table's rows without the
    position columns.
    """
    table = order_table(spark, root)
    if not table.exists():
        table.publish(orders_with_positions(orders))
    schema = spark.read.parquet(source_dir).schema
    changes = _source(spark, source_dir, schema, max_files)
    quarantine = f"{paths.output}/quarantine"

    def apply_batch(batch: DataFrame, epoch: int) -> None:
        split = merge.split_valid(batch, merge.not_null_rules("order_id", REQUIRED))
        _write_epoch(split.invalid.dropDuplicates(["change_id"]), quarantine, epoch)
        table.change(orders_of_changes(split.valid))

    query = (
        changes.writeStream.option("checkpointLocation", f"{paths.checkpoint}/orders")
        .foreachBatch(apply_batch)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return table.read().drop(*ORDER_POSITION)


def load_landing_stream(
    spark: SparkSession, source_dir: str, paths: StreamPaths, max_files: int = MAX_FILES
) -> DataFrame:
    """Load order CSV drops as they land: each micro-batch of new objects is
    parsed and converted, good lines appended to landed_orders and bad lines
    quarantined, both per batch id, so every file's lines land exactly once.
    Returns the landed rows."""
    schema = spark.read.parquet(source_dir).schema
    objects = _source(spark, source_dir, schema, max_files)
    rows_out = f"{paths.output}/landed_orders"
    staging = f"{paths.output}/staging"

    def load_batch(batch: DataFrame, epoch: int) -> None:
        attempt = f"{staging}/batch={epoch}/{uuid.uuid4().hex}"
        good, quarantine, rejected, per_file = landing.stage_order_drops(batch, attempt)
        _write_epoch(good, rows_out, epoch)
        _write_epoch(quarantine, f"{paths.output}/quarantine", epoch)

    query = (
        objects.writeStream.option("checkpointLocation", f"{paths.checkpoint}/landing")
        .foreachBatch(load_batch)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.schema(landing.LANDED_ORDERS_SCHEMA + ", batch bigint").parquet(rows_out).drop("batch")
