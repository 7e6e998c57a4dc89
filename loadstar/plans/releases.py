"""Change batches that go into the orders table only if they arrived as they were sent.

The sender announces each batch with its number of changes and their total. A
batch that differs, or wasn't announced, is held back whole and may be released by
a later run, when the rest of it or its announcement has come. The table keeps the
position in the feed of each row's last change, so a late release never undoes
newer ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.operators import merge
from loadstar.plans.changes import REQUIRED, arrival_vs_manifest
from loadstar.runtime import new_run_dir
from loadstar.sinks.versions import KeyedTable, VersionedTable
from loadstar.sources.tables import read_table
from loadstar.streaming.jobs import ORDER_POSITION, order_table, orders_of_changes, orders_with_positions

# What a batch may be found to be, and still go in.
AGREES = ("ok", "unknown_total")


@dataclass(frozen=True)
class Release:
    """What a run did: the ledger of batches (``batch_id``, ``status``, ``released``)
    and the changes that the table refuses."""

    ledger: DataFrame
    quarantine: DataFrame


def release_batches(table: KeyedTable, changes: DataFrame, manifest: DataFrame, folder: str) -> Release:
    """Apply the batches of ``changes`` that agree with ``manifest`` to ``table``.

    Batches that an earlier run released are left out. The ledger stands under
    ``folder`` and is published after the table, so a run that stops between the two
    is repeated, which changes nothing. A held batch never blocks later ones.
    """
    spark, book = changes.sparkSession, VersionedTable(changes.sparkSession, f"{folder}/ledger")
    judged = arrival_vs_manifest(changes, manifest).where("status <> 'missing'").select("batch_id", "status", F.col("status").isin(*AGREES).alias("released"))
    done = book.read().where("released") if book.exists() else judged.limit(0)
    judged.join(done, "batch_id", "left_anti").write.parquet(run := new_run_dir(spark, "release"))
    judged = spark.read.parquet(run)

    taken = changes.join(judged.where("released"), "batch_id", "left_semi")
    split = merge.split_valid(taken, merge.not_null_rules("order_id", REQUIRED))
    split.invalid.dropDuplicates(["change_id"]).write.parquet(f"{run}-refused")
    table.change(orders_of_changes(split.valid))
    book.publish(done.unionByName(judged))
    return Release(book.read(), spark.read.parquet(f"{run}-refused"))


def verified_batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned orders after all batches that agree with the sender's totals."""
    folder = new_run_dir(spark, "verified_batch_upsert")
    table = order_table(spark, f"{folder}/table")
    table.publish(orders_with_positions(read_table(spark, data_dir, "clean_orders")))
    release_batches(table, read_table(spark, data_dir, "order_changes"), read_table(spark, data_dir, "batch_manifest"), folder)
    return table.read().drop(*ORDER_POSITION)


VERIFIED_BATCH_UPSERT_SQL = """
WITH one AS (SELECT DISTINCT ON (change_id) * FROM order_changes),
totals AS (SELECT batch_id, count(*) AS n, sum(coalesce(round(amount * 100), 0)) AS cents FROM one GROUP BY batch_id),
released AS (SELECT batch_id FROM totals JOIN batch_manifest USING (batch_id)
             WHERE n = sent_rows AND (sent_amount_cents IS NULL OR sent_amount_cents = cents)),
last AS (SELECT DISTINCT ON (order_id) * FROM one JOIN released USING (batch_id)
         WHERE order_id IS NOT NULL AND customer IS NOT NULL AND region IS NOT NULL AND amount IS NOT NULL AND is_cancelled IS NOT NULL
         ORDER BY order_id, batch_id DESC, seq DESC)
SELECT order_id, customer, region, amount, is_cancelled, status, loaded_at FROM clean_orders WHERE order_id NOT IN (SELECT order_id FROM last)
UNION ALL
SELECT order_id, l.customer, l.region, l.amount, l.is_cancelled, l.status, l.arrived_at FROM last l LEFT JOIN clean_orders c USING (order_id)
"""
