"""Merge jobs on the cleaned orders table (``clean_orders``).

Each job computes the table's next state as a lazy DataFrame, writes its side
outputs (quarantined changes, repeated target keys), then publishes the next
version in one atomic step through :class:`~loadstar.sinks.lake_table.LakeTable`.
The registered ``(spark, data_dir)`` functions return the published table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadstar import dialects
from loadstar.functions.errors import canonical_backend
from loadstar.functions.values import to_cents
from loadstar.operators import merge
from loadstar.plans.changes import APPLY_ORDER, REQUIRED, WRITTEN, repeated_keys
from loadstar.runtime import new_run_dir, unique_name, write_report
from loadstar.sinks.lake_table import LakeTable
from loadstar.sources.tables import read_table, table_path

TARGET_COLUMNS = WRITTEN + ["loaded_at"]
# Columns the orders target declares NOT NULL; every publish checks them.
NOT_NULL = ["order_id", *REQUIRED]


@dataclass
class MergeResult:
    """What a merge job produced: the published table and its side outputs."""

    table: DataFrame
    quarantine: DataFrame | None = None
    repeated_keys: DataFrame | None = None
    counts: dict[str, int] = field(default_factory=dict)


def valid_changes(changes: DataFrame) -> merge.Split:
    """Split the feed on the target's rules: a key and the NOT NULL columns."""
    return merge.split_valid(changes, merge.not_null_rules("order_id", REQUIRED))


def _stamped(changes: DataFrame) -> DataFrame:
    # Changed and new rows are stamped with the arrival time of the change
    # that produced them.
    return changes.withColumn("loaded_at", F.col("arrived_at"))


def next_orders_state(target: DataFrame, changes: DataFrame, action_column: str | None = None) -> DataFrame:
    """``target`` after applying every valid change in ``(batch_id, seq)`` order."""
    return merge.upsert(
        target,
        _stamped(valid_changes(changes).valid),
        keys=["order_id"],
        order_by=APPLY_ORDER,
        columns=TARGET_COLUMNS,
        action_column=action_column,
        keys_never_null=True,
    )


def orders_table(spark: SparkSession, data_dir: str, run_dir: str) -> LakeTable:
    """The cleaned orders as a lake table whose next versions go to ``run_dir``.

    The current version is the data folder's ``clean_orders``, which is only read.
    """
    return LakeTable.adopt(spark, unique_name("clean_orders"), f"{run_dir}/table", table_path(data_dir, "clean_orders"))


def _write_quarantine(changes: DataFrame, path: str) -> tuple[DataFrame, Observation]:
    obs = Observation()
    tagged = changes.withColumn(
        "reason", merge.first_failed_rule(merge.not_null_rules("order_id", REQUIRED))
    ).observe(obs, F.count(F.lit(1)).alias("submitted"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    tagged.filter(F.col("reason").isNotNull()).dropDuplicates(["change_id"]).write.parquet(path)
    return changes.sparkSession.read.parquet(path), obs


def apply_change_feed(table: LakeTable, changes: DataFrame, run_dir: str) -> MergeResult:
    """Upsert the change feed into ``table`` and publish the next version.

    Side outputs: invalid changes (with the first broken rule), and order ids
    the target holds more than once. Counts: rows submitted, rejected,
    inserted and updated.
    """
    spark = changes.sparkSession
    quarantine, seen = _write_quarantine(changes, f"{run_dir}/quarantine")
    repeated_path = f"{run_dir}/repeated_keys"
    repeated_keys(table.read()).write.parquet(repeated_path)
    actions = Observation()
    nxt = next_orders_state(table.read(), changes, action_column="merge_action").observe(
        actions,
        F.count_if(F.col("merge_action") == "insert").alias("inserted"),
        F.count_if(F.col("merge_action") == "update").alias("updated"),
    )
    table.publish(nxt.drop("merge_action"), not_null=NOT_NULL)
    counts = {**seen.get, **actions.get}
    write_report(spark, run_dir, **counts)
    return MergeResult(table.read(), quarantine, spark.read.parquet(repeated_path), counts)


def order_change_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ordered change feed to clean_orders and publish the next table."""
    run_dir = new_run_dir(spark, "order_change_upsert")
    table = orders_table(spark, data_dir, run_dir)
    return apply_change_feed(table, read_table(spark, data_dir, "order_changes"), run_dir).table


# The orders target after the feed, as a set-based statement: every order id
# with a valid change takes its last valid change; others keep their rows.
NEXT_ORDERS_STATE_SQL = """
WITH v AS (
  SELECT * FROM order_changes
  WHERE order_id IS NOT NULL AND customer IS NOT NULL AND region IS NOT NULL
    AND amount IS NOT NULL AND is_cancelled IS NOT NULL),
last AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, seq DESC) AS rn FROM v)
  WHERE rn = 1)
SELECT t.order_id, t.customer, t.region, t.amount, t.is_cancelled, t.status, t.loaded_at
FROM clean_orders t WHERE t.order_id NOT IN (SELECT order_id FROM last)
UNION ALL
SELECT l.order_id, l.customer, l.region, l.amount, l.is_cancelled, l.status, l.arrived_at AS loaded_at
FROM last l JOIN clean_orders t ON t.order_id = l.order_id
UNION ALL
SELECT l.order_id, l.customer, l.region, l.amount, l.is_cancelled, l.status, l.arrived_at AS loaded_at
FROM last l WHERE l.order_id NOT IN (SELECT order_id FROM clean_orders)
"""


def totals_per_customer(orders: DataFrame) -> DataFrame:
    """Per customer: orders, cancelled orders and cents of open orders."""
    return orders.groupBy("customer").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("is_cancelled") == 1).alias("n_cancelled"),
        F.coalesce(F.sum(F.when(F.col("is_cancelled") == 0, to_cents("amount"))), F.lit(0))
        .cast("bigint")
        .alias("total_cents"),
    )


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, open and cancelled orders in clean_orders after the feed."""
    state = next_orders_state(
        read_table(spark, data_dir, "clean_orders"), read_table(spark, data_dir, "order_changes")
    )
    return totals_per_customer(state)


CUSTOMER_ORDER_TOTALS_SQL = (
    "WITH s AS (" + NEXT_ORDERS_STATE_SQL + ")\n"
    "SELECT customer, count(*) AS n_orders, count(*) FILTER (WHERE is_cancelled = 1) AS n_cancelled,\n"
    "       CAST(coalesce(sum(CASE WHEN is_cancelled = 0 THEN CAST(round(amount * 100) AS BIGINT) END), 0) AS BIGINT)"
    " AS total_cents\nFROM s GROUP BY customer"
)


def _changes_job(
    spark: SparkSession, data_dir: str, job: str, build: Callable[[DataFrame, DataFrame], DataFrame]
) -> MergeResult:
    run_dir = new_run_dir(spark, job)
    table = orders_table(spark, data_dir, run_dir)
    changes = read_table(spark, data_dir, "order_changes")
    quarantine, seen = _write_quarantine(changes, f"{run_dir}/quarantine")
    table.publish(build(table.read(), valid_changes(changes).valid), not_null=NOT_NULL)
    return MergeResult(table.read(), quarantine, counts=dict(seen.get))


def upsert_amounts(target: DataFrame, valid: DataFrame) -> DataFrame:
    """Matched orders take amount and is_cancelled of their last valid change;
    new orders take those from the last change and the rest from the first."""
    return merge.upsert(
        target,
        _stamped(valid),
        keys=["order_id"],
        order_by=APPLY_ORDER,
        columns=TARGET_COLUMNS,
        update_columns=["amount", "is_cancelled"],
        keys_never_null=True,
    )


def upsert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into clean_orders overwriting only amount and is_cancelled."""
    return _changes_job(spark, data_dir, "upsert_columns", upsert_amounts).table


UPSERT_COLUMNS_SQL = """
WITH v AS (
  SELECT * FROM order_changes
  WHERE order_id IS NOT NULL AND customer IS NOT NULL AND region IS NOT NULL
    AND amount IS NOT NULL AND is_cancelled IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, seq DESC) AS rl,
             row_number() OVER (PARTITION BY order_id ORDER BY batch_id, seq) AS rf FROM v),
last AS (SELECT * FROM r WHERE rl = 1),
first AS (SELECT * FROM r WHERE rf = 1)
SELECT t.order_id, t.customer, t.region, coalesce(l.amount, t.amount) AS amount,
       coalesce(l.is_cancelled, t.is_cancelled) AS is_cancelled, t.status, t.loaded_at
FROM clean_orders t LEFT JOIN last l ON t.order_id = l.order_id
UNION ALL
SELECT l.order_id, f.customer, f.region, l.amount, l.is_cancelled, f.status, f.arrived_at AS loaded_at
FROM last l JOIN first f ON l.order_id = f.order_id
WHERE l.order_id NOT IN (SELECT order_id FROM clean_orders)
"""


def add_absent_orders(target: DataFrame, valid: DataFrame) -> DataFrame:
    """Target rows unchanged, plus each new order from its first valid change."""
    return merge.insert_if_absent(
        target, _stamped(valid), keys=["order_id"], order_by=APPLY_ORDER, columns=TARGET_COLUMNS,
        keys_never_null=True,
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add orders from the feed that clean_orders does not hold yet."""
    return _changes_job(spark, data_dir, "insert_if_absent", add_absent_orders).table


INSERT_IF_ABSENT_SQL = """
WITH v AS (
  SELECT * FROM order_changes
  WHERE order_id IS NOT NULL AND customer IS NOT NULL AND region IS NOT NULL
    AND amount IS NOT NULL AND is_cancelled IS NOT NULL),
first AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id, seq) AS rf FROM v) WHERE rf = 1)
SELECT order_id, customer, region, amount, is_cancelled, status, loaded_at FROM clean_orders
UNION ALL
SELECT order_id, customer, region, amount, is_cancelled, status, arrived_at AS loaded_at
FROM first WHERE order_id NOT IN (SELECT order_id FROM clean_orders)
"""


def _counted_update(table: LakeTable, df_with_flag: DataFrame, flag: str) -> int:
    obs = Observation()
    table.publish(df_with_flag.observe(obs, F.count_if(F.col(flag)).alias("affected")).drop(flag), not_null=NOT_NULL)
    return int(obs.get["affected"])


def open_new_apac(df: DataFrame) -> DataFrame:
    """APAC orders with status 'new' become 'open' and gain 1.00; the rest stay."""
    pred = (F.col("region") == "APAC") & (F.col("status") == "new")
    return merge.update_where(df, pred, {"status": F.lit("open"), "amount": F.col("amount") + F.lit(1.0)})


def update_where_job(spark: SparkSession, data_dir: str) -> MergeResult:
    """Open new APAC orders in clean_orders, publish, and count the affected rows."""
    run_dir = new_run_dir(spark, "update_where")
    table = orders_table(spark, data_dir, run_dir)
    affected = _counted_update(table, open_new_apac(table.read()), "__affected")
    write_report(spark, run_dir, affected=affected)
    return MergeResult(table.read(), counts={"affected": affected})


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open new APAC orders (+1.00 each) and publish; the affected count is reported."""
    return update_where_job(spark, data_dir).table


UPDATE_WHERE_SQL = """
SELECT order_id, customer, region,
       CASE WHEN region = 'APAC' AND status = 'new' THEN amount + 1.0 ELSE amount END AS amount,
       is_cancelled,
       CASE WHEN region = 'APAC' AND status = 'new' THEN 'open' ELSE status END AS status,
       loaded_at
FROM clean_orders
"""


def cancelled_before_february(df: DataFrame):
    """Cancelled orders loaded before 2026-02-01 (null when either is unknown)."""
    return (F.col("is_cancelled") == 1) & (F.col("loaded_at") < F.lit("2026-02-01 00:00:00").cast("timestamp_ntz"))


def delete_where_job(spark: SparkSession, data_dir: str) -> MergeResult:
    """Delete cancelled orders loaded before February 2026, publish, and count them."""
    run_dir = new_run_dir(spark, "delete_where")
    table = orders_table(spark, data_dir, run_dir)
    current = table.read()
    pred = F.coalesce(cancelled_before_february(current), F.lit(False))
    flagged = current.withColumn("__hit", pred)
    obs = Observation()
    kept = flagged.observe(obs, F.count_if(F.col("__hit")).alias("deleted")).filter(~F.col("__hit")).drop("__hit")
    table.publish(kept, not_null=NOT_NULL)
    write_report(spark, run_dir, **obs.get)
    return MergeResult(table.read(), counts={"deleted": int(obs.get["deleted"])})


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete cancelled orders loaded before February 2026; the count is reported."""
    return delete_where_job(spark, data_dir).table


DELETE_WHERE_SQL = """
SELECT * FROM clean_orders
WHERE NOT coalesce(is_cancelled = 1 AND loaded_at < TIMESTAMP '2026-02-01 00:00:00', false)
"""


def apply_many_job(spark: SparkSession, data_dir: str) -> MergeResult:
    """Delete every order some change marks cancelled, publish, and count the rows removed."""
    run_dir = new_run_dir(spark, "apply_many")
    table = orders_table(spark, data_dir, run_dir)
    params = read_table(spark, data_dir, "order_changes").filter(F.col("is_cancelled") == 1).select("order_id")
    current = table.read()
    hit = current.join(
        params.filter(F.col("order_id").isNotNull()).distinct().withColumn("__hit", F.lit(True)), "order_id", "left"
    ).withColumn("__hit", F.coalesce("__hit", F.lit(False)))
    obs = Observation()
    kept = hit.observe(obs, F.count_if(F.col("__hit")).alias("affected")).filter(~F.col("__hit")).drop("__hit")
    table.publish(kept.select(*current.columns), not_null=NOT_NULL)
    write_report(spark, run_dir, **obs.get)
    return MergeResult(table.read(), counts={"affected": int(obs.get["affected"])})


def apply_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every order that some change marks cancelled (one keyed delete per change)."""
    return apply_many_job(spark, data_dir).table


APPLY_MANY_SQL = """
SELECT * FROM clean_orders
WHERE order_id NOT IN (SELECT order_id FROM order_changes WHERE is_cancelled = 1 AND order_id IS NOT NULL)
"""


def open_new_orders(df: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'new' become 'open'."""
    return df.withColumn("status", F.when(F.col("status") == "new", F.lit("open")).otherwise(F.col("status")))


def raise_apac_amounts(df: DataFrame) -> DataFrame:
    """Orders of region exactly 'APAC' have their amount raised by 10%."""
    return df.withColumn(
        "amount", F.when(F.col("region") == "APAC", F.col("amount") * F.lit(1.1)).otherwise(F.col("amount"))
    )


def atomic_order_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open new orders, then raise APAC amounts by 10%, published as one unit."""
    run_dir = new_run_dir(spark, "atomic_order_publish")
    table = orders_table(spark, data_dir, run_dir)
    table.apply([open_new_orders, raise_apac_amounts], not_null=NOT_NULL)
    return table.read()


ATOMIC_ORDER_PUBLISH_SQL = """
SELECT order_id, customer, region,
       CASE WHEN region = 'APAC' THEN amount * 1.1 ELSE amount END AS amount, is_cancelled,
       CASE WHEN status = 'new' THEN 'open' ELSE status END AS status, loaded_at
FROM clean_orders
"""


def upsert_order_prices(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert (o_orderkey, o_orderstatus, o_totalprice) changes into ``orders``, in
    the order of their ``seq``."""
    return merge.upsert(
        orders,
        changes,
        keys=["o_orderkey"],
        order_by=["seq"],
        columns=["o_orderkey", "o_orderstatus", "o_totalprice"],
    )


def status_totals_above(orders: DataFrame, bound: float = 10_000.0) -> DataFrame:
    """Per status: orders above ``bound`` and their total in cents."""
    return (
        orders.filter(F.col("o_totalprice") > bound)
        .groupBy("o_orderstatus")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum(to_cents("o_totalprice")).cast("bigint").alias("total_cents"))
        .orderBy("o_orderstatus")
    )


def merged_status_totals(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert a change set into the orders table, then total orders above 10,000 per status."""
    return status_totals_above(upsert_order_prices(orders, changes))


def merge_statements(connections: DataFrame, target: str = "orders", staging: str = "orders_stage") -> DataFrame:
    """For each SQL dialect among the backends of ``connections``, the one statement
    that merges staged orders into the orders table. Object stores have none."""
    statements = [(name, dialects.merge_from_staging(name, target, staging, WRITTEN, ["order_id"])) for name in dialects.DIALECTS]
    written = connections.sparkSession.createDataFrame(statements, "dialect string, statement string")
    return written.join(connections.select(canonical_backend("backend").alias("dialect")), "dialect", "left_semi")


def dialect_merge_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statement that merges staged orders, for every SQL dialect in use."""
    return merge_statements(read_table(spark, data_dir, "connections"))
