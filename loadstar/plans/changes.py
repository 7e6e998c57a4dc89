"""Jobs over the ordered change feed of the orders target.

The feed (``order_changes``) is applied in ``(batch_id, seq)`` order.
Redelivered copies share a ``change_id`` and are identical, so every job
either de-duplicates on ``change_id`` or uses aggregates that copies cannot
change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.values import to_cents
from loadstar.operators.merge import first_failed_rule, not_null_rules
from loadstar.operators.ordered import min_over_later, number_runs
from loadstar.sources.tables import read_table

APPLY_ORDER = ["batch_id", "seq"]
# Columns of the orders target that a change writes, and those declared NOT NULL.
WRITTEN = ["order_id", "customer", "region", "amount", "is_cancelled", "status"]
REQUIRED = ["customer", "region", "amount", "is_cancelled"]


def latest_change_per_order(changes: DataFrame) -> DataFrame:
    """One row per order: its last change's values and the span of batches.

    ``count_distinct`` is planned as two partial aggregations, so a hot order
    sends one partial count per map task through the final shuffle.
    """
    order = F.struct(*[F.col(c) for c in APPLY_ORDER])
    last = F.max_by(
        F.struct("change_id", "customer", "region", "amount", "is_cancelled", "status"), order
    )
    return (
        changes.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count_distinct("change_id").alias("n_changes"),
            last.alias("last"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .select(
            "order_id",
            "n_changes",
            F.col("last.change_id").alias("last_change_id"),
            "last.customer",
            "last.region",
            "last.amount",
            "last.is_cancelled",
            "last.status",
            "first_batch_id",
            "last_batch_id",
        )
    )


def change_latest_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the change feed to one row per order (its last change)."""
    return latest_change_per_order(read_table(spark, data_dir, "order_changes"))


CHANGE_LATEST_PER_ORDER_SQL = """
WITH c AS (SELECT * FROM order_changes WHERE order_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, seq DESC) AS rn FROM c),
a AS (SELECT order_id, count(DISTINCT change_id) AS n_changes,
             min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
      FROM c GROUP BY order_id)
SELECT a.order_id, a.n_changes, r.change_id AS last_change_id, r.customer, r.region, r.amount,
       r.is_cancelled, r.status, a.first_batch_id, a.last_batch_id
FROM a JOIN r ON a.order_id = r.order_id AND r.rn = 1
"""


def duplicate_deliveries(changes: DataFrame) -> DataFrame:
    """Per batch holding redelivered change rows: rows, distinct changes, extra copies."""
    return (
        changes.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("change_id").alias("n_distinct"))
        .withColumn("n_extra_copies", F.col("n_rows") - F.col("n_distinct"))
        .filter(F.col("n_extra_copies") > 0)
    )


def change_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches that carry redelivered change rows, with the number of extra copies."""
    return duplicate_deliveries(read_table(spark, data_dir, "order_changes"))


CHANGE_DUPLICATE_REPORT_SQL = """
SELECT batch_id, count(*) AS n_rows, count(DISTINCT change_id) AS n_distinct,
       count(*) - count(DISTINCT change_id) AS n_extra_copies
FROM order_changes GROUP BY batch_id HAVING count(*) > count(DISTINCT change_id)
"""


def change_rejections(changes: DataFrame) -> DataFrame:
    """Distinct changes the orders target would refuse, with the first broken rule."""
    reason = first_failed_rule(not_null_rules("order_id", REQUIRED))
    return (
        changes.select("change_id", "batch_id", "seq", "order_id", *REQUIRED)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["change_id"])
        .select("change_id", "batch_id", "seq", "order_id", "reason")
    )


def null_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows that cannot be applied (null key or NOT NULL column), one per change."""
    return change_rejections(read_table(spark, data_dir, "order_changes"))


NULL_KEY_QUARANTINE_SQL = """
SELECT DISTINCT change_id, batch_id, seq, order_id,
  CASE WHEN order_id IS NULL THEN 'null_key'
       WHEN customer IS NULL THEN 'null_customer'
       WHEN region IS NULL THEN 'null_region'
       WHEN amount IS NULL THEN 'null_amount'
       WHEN is_cancelled IS NULL THEN 'null_is_cancelled' END AS reason
FROM order_changes
WHERE order_id IS NULL OR customer IS NULL OR region IS NULL OR amount IS NULL OR is_cancelled IS NULL
"""


def rejections_per_batch(changes: DataFrame) -> DataFrame:
    """Per batch and reason: distinct changes the orders target would refuse."""
    return change_rejections(changes).groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("n_changes"))


def change_rejections_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many changes of each batch cannot be applied, by first broken rule."""
    return rejections_per_batch(read_table(spark, data_dir, "order_changes"))


CHANGE_REJECTIONS_PER_BATCH_SQL = (
    "SELECT batch_id, reason, count(*) AS n_changes FROM (" + NULL_KEY_QUARANTINE_SQL + ") GROUP BY batch_id, reason"
)

_DAY_MICROS = 24 * 3600 * 1_000_000


def lateness_by_arrival_day(changes: DataFrame) -> DataFrame:
    """Per arrival day: changes, late changes, worst lag and out-of-order batches."""
    lag_micros = F.expr("timestampdiff(MICROSECOND, changed_at, arrived_at)")
    distinct = changes.select("change_id", "changed_at", "arrived_at").dropDuplicates(["change_id"])
    per_day = (
        distinct.withColumn("lag", lag_micros)
        .groupBy(F.to_date("arrived_at").alias("arrival_day"))
        .agg(
            F.count(F.lit(1)).alias("n_changes"),
            F.count_if(F.col("lag") > _DAY_MICROS).alias("n_late"),
            (F.max("lag") / F.lit(3600 * 1_000_000.0)).alias("max_lag_hours"),
        )
    )
    batches = changes.groupBy("batch_id").agg(F.min("arrived_at").alias("first_arrival"))
    flagged = min_over_later(batches, "batch_id", "first_arrival", "later_first_arrival")
    out_of_order = (
        flagged.filter(F.col("first_arrival") > F.col("later_first_arrival"))
        .groupBy(F.to_date("first_arrival").alias("arrival_day"))
        .agg(F.count(F.lit(1)).alias("n_out_of_order_batches"))
    )
    return per_day.join(out_of_order, "arrival_day", "left").select(
        "arrival_day",
        "n_changes",
        "n_late",
        "max_lag_hours",
        F.coalesce("n_out_of_order_batches", F.lit(0)).cast("bigint").alias("n_out_of_order_batches"),
    )


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late changes per arrival day, and batches that arrived after a later batch."""
    return lateness_by_arrival_day(read_table(spark, data_dir, "order_changes"))


LATE_CHANGE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT change_id, changed_at, arrived_at FROM order_changes),
day AS (
  SELECT CAST(arrived_at AS DATE) AS arrival_day, count(*) AS n_changes,
         count(*) FILTER (WHERE arrived_at - changed_at > INTERVAL 24 HOUR) AS n_late,
         max(epoch_us(arrived_at) - epoch_us(changed_at)) / 3600000000.0 AS max_lag_hours
  FROM d GROUP BY 1),
b AS (SELECT batch_id, min(arrived_at) AS first_arrival FROM order_changes GROUP BY batch_id),
o AS (
  SELECT CAST(b1.first_arrival AS DATE) AS arrival_day, count(*) AS n_out_of_order_batches
  FROM b b1
  WHERE b1.first_arrival > (SELECT min(b2.first_arrival) FROM b b2 WHERE b2.batch_id > b1.batch_id)
  GROUP BY 1)
SELECT day.arrival_day, n_changes, n_late, max_lag_hours,
       coalesce(o.n_out_of_order_batches, 0) AS n_out_of_order_batches
FROM day LEFT JOIN o ON day.arrival_day = o.arrival_day
"""


def repeated_keys(target: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys the target holds more than once, with rows and distinct value sets.

    Only keys are counted over the whole table (one small column through the
    shuffle, partially aggregated); the rows of the few repeated keys are
    then picked out with a semi join, which adaptive execution turns into a
    broadcast once the repeated keys' measured size allows it, and only they
    are compared value by value.
    """
    values = F.struct(*[F.col(c) for c in ["customer", "region", "amount", "is_cancelled", "status"]])
    counts = target.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
    repeated = target.join(counts.select(key), key, "left_semi")
    distinct = repeated.groupBy(key).agg(F.count_distinct(values).alias("n_distinct_values"))
    return counts.join(distinct, key).select(key, "n_rows", "n_distinct_values")


def target_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids that the merge target holds more than once."""
    return repeated_keys(read_table(spark, data_dir, "clean_orders"))


TARGET_KEY_AUDIT_SQL = """
SELECT order_id, count(*) AS n_rows,
       count(DISTINCT (customer, region, amount, is_cancelled, status)) AS n_distinct_values
FROM clean_orders GROUP BY order_id HAVING count(*) > 1
"""


def arrival_vs_manifest(changes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per batch: what the sender announced against what arrived, and a status."""
    # Copies of a change are identical, so any one of them gives its cents.
    per_change = changes.groupBy("batch_id", "change_id").agg(
        F.first(F.coalesce(to_cents("amount"), F.lit(0))).alias("cents")
    )
    arrived = per_change.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("arrived_rows"), F.sum("cents").alias("arrived_cents")
    )
    sent = manifest.select(
        "batch_id", "sent_rows", F.col("sent_amount_cents").alias("sent_cents"), F.lit(True).alias("listed")
    )
    j = sent.join(arrived, "batch_id", "full_outer")
    arrived_rows = F.coalesce("arrived_rows", F.lit(0)).cast("bigint")
    arrived_cents = F.coalesce("arrived_cents", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("arrived_rows").isNull(), "missing")
        .when(F.col("listed").isNull(), "unannounced")
        .when((F.col("sent_rows") == arrived_rows) & (F.col("sent_cents") == arrived_cents), "ok")
        .when((F.col("sent_rows") == arrived_rows) & F.col("sent_cents").isNull(), "unknown_total")
        .otherwise("mismatch")
    )
    return j.select(
        "batch_id",
        "sent_rows",
        arrived_rows.alias("arrived_rows"),
        "sent_cents",
        arrived_cents.alias("arrived_cents"),
        status.alias("status"),
    )


def batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrived change rows and cents per batch against the sender's manifest."""
    return arrival_vs_manifest(
        read_table(spark, data_dir, "order_changes"), read_table(spark, data_dir, "batch_manifest")
    )


BATCH_RECONCILE_SQL = """
WITH d AS (SELECT DISTINCT change_id, batch_id, amount FROM order_changes),
a AS (SELECT batch_id, count(*) AS arrived_rows,
             sum(coalesce(CAST(round(amount * 100) AS BIGINT), 0)) AS arrived_cents
      FROM d GROUP BY batch_id)
SELECT coalesce(m.batch_id, a.batch_id) AS batch_id, m.sent_rows,
       coalesce(a.arrived_rows, 0) AS arrived_rows, m.sent_amount_cents AS sent_cents,
       CAST(coalesce(a.arrived_cents, 0) AS BIGINT) AS arrived_cents,
       CASE WHEN a.batch_id IS NULL THEN 'missing'
            WHEN m.batch_id IS NULL THEN 'unannounced'
            WHEN m.sent_rows = a.arrived_rows AND m.sent_amount_cents = a.arrived_cents THEN 'ok'
            WHEN m.sent_rows = a.arrived_rows AND m.sent_amount_cents IS NULL THEN 'unknown_total'
            ELSE 'mismatch' END AS status
FROM batch_manifest m FULL OUTER JOIN a ON m.batch_id = a.batch_id
"""


def approx_orders_per_batch(changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per batch: exact rows and a HyperLogLog++ estimate of distinct orders.

    The sketch is merged map-side, so the shuffle carries one small sketch per
    batch and map task whatever the batch's size.
    """
    return changes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("order_id", rsd).alias("approx_orders")
    )


def approx_distinct_keys_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct orders touched per change batch (1% standard error)."""
    return approx_orders_per_batch(read_table(spark, data_dir, "order_changes"))


def version_history(changes: DataFrame) -> DataFrame:
    """Every state that each order went through: a row per run of valid changes that
    leave its values as they are, with where it begins in the feed and where the next one does."""
    values = WRITTEN[1:]
    valid = changes.dropna(subset=["order_id", *REQUIRED]).dropDuplicates(["change_id"]).select(*WRITTEN, *APPLY_ORDER, "changed_at")
    return number_runs(valid, "order_id", APPLY_ORDER, values).select(
        "order_id", F.col("run").alias("version"), *values, F.col("batch_id").alias("from_batch_id"), F.col("seq").alias("from_seq"), "changed_at",
        F.col("next.batch_id").alias("to_batch_id"), F.col("next.seq").alias("to_seq"), F.col("n_rows").alias("n_changes"),
    )


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each order went through in the change feed."""
    return version_history(read_table(spark, data_dir, "order_changes"))


ORDER_VERSION_HISTORY_SQL = """
WITH valid AS (
  SELECT DISTINCT ON (change_id) * FROM order_changes
  WHERE order_id IS NOT NULL AND customer IS NOT NULL AND region IS NOT NULL AND amount IS NOT NULL AND is_cancelled IS NOT NULL),
marked AS (
  SELECT *, row_number() OVER o = 1 OR (lag((customer, region, amount, is_cancelled, coalesce(status, chr(0)))) OVER o)
            IS DISTINCT FROM (customer, region, amount, is_cancelled, coalesce(status, chr(0))) AS starts
  FROM valid WINDOW o AS (PARTITION BY order_id ORDER BY batch_id, seq)),
placed AS (SELECT *, sum(starts::int) OVER (PARTITION BY order_id ORDER BY batch_id, seq) AS version FROM marked),
sized AS (SELECT *, count(*) OVER (PARTITION BY order_id, version) AS n_changes FROM placed)
SELECT order_id, version::bigint, customer, region, amount, is_cancelled, status, batch_id, seq, changed_at,
       lead(batch_id) OVER o, lead(seq) OVER o, n_changes
FROM sized WHERE starts WINDOW o AS (PARTITION BY order_id ORDER BY batch_id, seq)
"""
