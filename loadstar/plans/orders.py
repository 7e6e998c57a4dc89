"""Queries and copies over the source order table and its cleaned copy.

``source_orders`` is the source system's table (amounts in cents, dirty text);
``clean_orders`` is the lake's cleaned copy (amounts in units). These jobs
clean, copy, reconcile and report on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.functions.values import region_key, strip_whitespace, to_cents
from loadstar.operators.reconcile import reconcile
from loadstar.runtime import new_run_dir, unique_name
from loadstar.sinks.lake_table import LakeTable
from loadstar.sources.tables import read_table

CLEAN_SCHEMA = "order_id bigint, customer string, region string, amount double, is_cancelled int"


def clean_orders_from_source(source: DataFrame, round_amount: bool = True) -> DataFrame:
    """Reshape source rows: upper-case customer, cents to units, a cancelled flag.

    Rows with a non-positive or null amount are dropped. ``is_cancelled`` is 1
    only for a status of exactly 'cancelled'.
    """
    amount = F.col("amount_cents") / F.lit(100)
    if round_amount:
        amount = F.round(amount, 2)
    return source.filter(F.col("amount_cents") > 0).select(
        "order_id",
        F.upper("customer").alias("customer"),
        "region",
        amount.cast("double").alias("amount"),
        F.when(F.col("status") == "cancelled", 1).otherwise(0).cast("int").alias("is_cancelled"),
    )


def clean_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned shape of every source order with a positive amount."""
    return clean_orders_from_source(read_table(spark, data_dir, "source_orders"))


CLEAN_TRANSFORM_SQL = """
SELECT order_id, upper(customer) AS customer, region, round(amount_cents / 100, 2) AS amount,
       CASE WHEN status = 'cancelled' THEN 1 ELSE 0 END AS is_cancelled
FROM source_orders WHERE amount_cents > 0
"""


@dataclass
class CopyResult:
    """A verified copy: the table read back, the quarantine, and both counts."""

    table: DataFrame
    quarantine: DataFrame
    rows_written: int
    rows_expected: int


def copy_clean_orders(source: DataFrame, run_dir: str) -> CopyResult:
    """Copy source orders into a cleaned table and verify the count.

    The target declares customer and region NOT NULL, so rows missing either
    go to a quarantine instead. After the write, the target's row count must
    equal the number of qualifying source rows.
    """
    spark = source.sparkSession
    cleaned = clean_orders_from_source(source, round_amount=False)
    bad = F.col("customer").isNull() | F.col("region").isNull()
    quarantine_path = f"{run_dir}/quarantine"
    cleaned.filter(bad).withColumn(
        "reason", F.when(F.col("customer").isNull(), "null_customer").otherwise("null_region")
    ).write.parquet(quarantine_path)
    table = LakeTable.create(spark, unique_name("orders_clean"), f"{run_dir}/table", spark.createDataFrame([], CLEAN_SCHEMA).schema)
    obs = Observation()
    table.publish(cleaned.filter(~bad), observation=obs)
    expected = source.filter(
        (F.col("amount_cents") > 0) & F.col("customer").isNotNull() & F.col("region").isNotNull()
    ).count()
    written = table.read().count()
    if written != expected or int(obs.get["rows"]) != expected:
        raise RuntimeError(f"copy check failed: target holds {written} rows, source qualifies {expected}")
    return CopyResult(table.read(), spark.read.parquet(quarantine_path), written, expected)


def order_copy_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy source_orders into a cleaned orders table, then verify counts."""
    run_dir = new_run_dir(spark, "order_copy_transform")
    return copy_clean_orders(read_table(spark, data_dir, "source_orders"), run_dir).table


ORDER_COPY_TRANSFORM_SQL = """
SELECT order_id, upper(customer) AS customer, region, amount_cents / 100 AS amount,
       CASE WHEN status = 'cancelled' THEN 1 ELSE 0 END AS is_cancelled
FROM source_orders WHERE amount_cents > 0 AND customer IS NOT NULL AND region IS NOT NULL
"""


def reconcile_by_region(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row counts and cents per stored region on each side of the order copy.

    Source rows count when amount_cents > 0; target cents are amounts x 100
    rounded to integers.
    """
    rows = F.count(F.lit(1))
    out = reconcile(
        source.filter(F.col("amount_cents") > 0),
        target,
        ["region"],
        {"rows": rows, "cents": F.sum("amount_cents")},
        {"rows": rows, "cents": F.sum(to_cents("amount"))},
    )
    return out.select(
        "region",
        "source_rows",
        "target_rows",
        F.col("source_cents").cast("bigint").alias("source_cents"),
        F.col("target_cents").cast("bigint").alias("target_cents"),
        "diff_rows",
        F.col("diff_cents").cast("bigint").alias("diff_cents"),
        "matched",
    )


def copy_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source_orders with clean_orders by region: counts, cents, differences."""
    return reconcile_by_region(read_table(spark, data_dir, "source_orders"), read_table(spark, data_dir, "clean_orders"))


COPY_RECONCILE_SQL = """
WITH s AS (SELECT region, count(*) AS source_rows, sum(amount_cents) AS source_cents
           FROM source_orders WHERE amount_cents > 0 GROUP BY region),
t AS (SELECT region, count(*) AS target_rows, sum(CAST(round(amount * 100) AS BIGINT)) AS target_cents
      FROM clean_orders GROUP BY region)
SELECT coalesce(s.region, t.region) AS region,
       coalesce(source_rows, 0) AS source_rows, coalesce(target_rows, 0) AS target_rows,
       CAST(coalesce(source_cents, 0) AS BIGINT) AS source_cents,
       CAST(coalesce(target_cents, 0) AS BIGINT) AS target_cents,
       coalesce(target_rows, 0) - coalesce(source_rows, 0) AS diff_rows,
       CAST(coalesce(target_cents, 0) - coalesce(source_cents, 0) AS BIGINT) AS diff_cents,
       coalesce(target_rows, 0) = coalesce(source_rows, 0)
         AND coalesce(target_cents, 0) = coalesce(source_cents, 0) AS matched
FROM s FULL OUTER JOIN t ON s.region IS NOT DISTINCT FROM t.region
"""


def region_report(orders: DataFrame, above: float = 10.0) -> DataFrame:
    """Per stored region: orders above ``above`` and their exact rounded total."""
    return (
        orders.filter(F.col("amount") > above)
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            (F.sum(to_cents("amount")) / F.lit(100.0)).alias("total"),
        )
        .orderBy("region")
    )


def quickstart_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders above 10 and their rounded total per region of clean_orders."""
    return region_report(read_table(spark, data_dir, "clean_orders"))


QUICKSTART_REGION_REPORT_SQL = """
SELECT region, count(*) AS n_orders, sum(CAST(round(amount * 100) AS BIGINT)) / 100.0 AS total
FROM clean_orders WHERE amount > 10 GROUP BY region ORDER BY region
"""


def cancel_rates(source: DataFrame) -> DataFrame:
    """Cancellation rate per normalised region (trimmed, upper-cased)."""
    cancelled = F.lower(strip_whitespace("status")) == "cancelled"
    return (
        source.groupBy(region_key("region").alias("region"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(cancelled).alias("n_cancelled"))
        .withColumn("cancel_rate", F.col("n_cancelled") / F.col("n_orders"))
    )


def region_cancel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation rate per normalised region of source_orders."""
    return cancel_rates(read_table(spark, data_dir, "source_orders"))


REGION_CANCEL_RATES_SQL = """
SELECT upper(trim(region)) AS region, count(*) AS n_orders,
       count(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS n_cancelled,
       count(*) FILTER (WHERE lower(trim(status)) = 'cancelled') / count(*) AS cancel_rate
FROM source_orders GROUP BY 1
"""


def amount_summary(orders: DataFrame) -> DataFrame:
    """Count, total, maximum and mean of amounts; on an empty table 0 and nulls."""
    return orders.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("amount").alias("total"),
        F.max("amount").alias("max_amount"),
        (F.sum("amount") / F.count(F.lit(1))).alias("mean_amount"),
    )


def global_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total, maximum and mean order amount over clean_orders."""
    return amount_summary(read_table(spark, data_dir, "clean_orders"))


GLOBAL_AGGREGATE_SQL = """
SELECT count(*) AS n_orders, sum(amount) AS total, max(amount) AS max_amount,
       sum(amount) / count(*) AS mean_amount FROM clean_orders
"""


def largest_orders(orders: DataFrame, region: str = "EMEA", n: int = 10) -> DataFrame:
    """The ``n`` largest orders of ``region``; ties by order_id, then loaded_at.

    ``orderBy(...).limit(n)`` plans as a distributed top-k: each task keeps
    its best ``n`` and only those meet in the final step.
    """
    if n < 0:
        raise ValueError("n must be 0 or more")
    top = (
        orders.filter(F.col("region") == region)
        .orderBy(F.col("amount").desc(), F.col("order_id").asc(), F.col("loaded_at").asc())
        .limit(n)
    )
    # At most n rows remain, so one ordered window over them is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("amount").desc(), F.col("order_id"), F.col("loaded_at")))
    return top.select(rank.cast("int").alias("rank"), "order_id", "customer", "amount")


def sort_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest EMEA orders by amount, largest first."""
    return largest_orders(read_table(spark, data_dir, "clean_orders"))


SORT_LIMIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, order_id, loaded_at) AS INTEGER) AS rank,
       order_id, customer, amount
FROM clean_orders WHERE region = 'EMEA'
ORDER BY amount DESC, order_id, loaded_at LIMIT 10
"""


def amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of amount per stored region.

    ``percentile_approx`` keeps a mergeable sketch per group, so skewed regions
    cost one sketch per map task; rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return (
        orders.groupBy("region")
        .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("q"))
        .select("region", "n_orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of amount per region of clean_orders."""
    return amount_quantiles(read_table(spark, data_dir, "clean_orders"))


def earliest_order(source: DataFrame, customer: str = "C0000042") -> DataFrame:
    """The customer's first order by updated_at, then order_id; no row if none."""
    return (
        source.filter(F.col("customer") == customer)
        .orderBy("updated_at", "order_id")
        .limit(1)
        .select("order_id", "amount_cents", "updated_at")
    )


def first_value(df: DataFrame):
    """The scalar form: the first column of the first row, or None."""
    row = df.first()
    return None if row is None else row[0]


def first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """A customer's earliest source order, or nothing when there is none."""
    return earliest_order(read_table(spark, data_dir, "source_orders"))


FIRST_ROW_SQL = """
SELECT order_id, amount_cents, updated_at FROM source_orders
WHERE customer = 'C0000042' ORDER BY updated_at, order_id LIMIT 1
"""

# A parameterised statement: the values are bound, never formatted into the text.
ORDERS_IN_REGION_ABOVE = (
    "SELECT order_id, customer, amount_cents FROM {source_orders} "
    "WHERE region = :region AND amount_cents > :min_cents"
)
ORDERS_IN_REGION_ABOVE_POSITIONAL = (
    "SELECT order_id, customer, amount_cents FROM {source_orders} WHERE region = ? AND amount_cents > ?"
)


def run_bound_query(spark: SparkSession, sql: str, args, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL with bound values (a dict for ``:name``, a list for ``?``).

    DataFrames passed by keyword are referenced in the text as ``{name}``.
    """
    return spark.sql(sql, args=args, **frames)


def sql_query(spark: SparkSession, data_dir: str, region: str = "EMEA", min_cents: int = 10_000) -> DataFrame:
    """Source orders in a region above an amount, through a bound statement."""
    src = read_table(spark, data_dir, "source_orders")
    return run_bound_query(
        spark, ORDERS_IN_REGION_ABOVE, {"region": region, "min_cents": min_cents}, source_orders=src
    )


SQL_QUERY_SQL = """
SELECT order_id, customer, amount_cents FROM source_orders WHERE region = 'EMEA' AND amount_cents > 10000
"""
