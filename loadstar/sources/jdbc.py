"""Partitioned reads of a database table over JDBC.

Spark splits the read into ``num_partitions`` ranges of a numeric key; each
task opens its own connection and fetches ``fetch_size`` rows at a time, so
memory per task stays bounded. Rows outside the bounds are still read (by the
first and last ranges); the bounds only shape the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.operators.ordered import with_running_count
from loadstar.sources.tables import read_table


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple:
    """Least and greatest key, read with one pushed-down aggregate query."""
    row = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .options(**(properties or {}))
        .load()
        .first()
    )
    # Databases differ in the case of the returned names; take them by position.
    return row[0], row[1]


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int = 8,
    fetch_size: int = 1000,
    bounds: tuple | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` key ranges, ``fetch_size`` rows per round trip."""
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, key, properties)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", fetch_size)
        .options(**(properties or {}))
    )
    if lo is None or hi is None:
        return reader.load()
    return (
        reader.option("partitionColumn", key)
        .option("lowerBound", int(lo))
        .option("upperBound", int(hi) + 1)
        .option("numPartitions", num_partitions)
        .load()
    )


SCAN_PLAN = "range_no int, lower_key bigint, upper_key bigint, n_rows bigint, fetch_size int"


def even_key_ranges(keys: DataFrame, key: str, num_ranges: int = 16, fetch_size: int = 1000) -> DataFrame:
    """Ranges of ``key`` that hold equally many rows each, for as many readers.

    The cuts are keys at exact ranks, so gaps between keys don't matter; the key must
    be unique. The first range has no lower and the last no upper limit, so rows
    added since are read too. Fewer rows than ranges give a range each, no rows one.
    """
    if num_ranges < 1:
        raise ValueError("a scan needs at least one range")
    placed = with_running_count(keys.select(F.col(key).cast("bigint").alias("key")), ["key"], "rank")
    n_rows = placed.count()
    num_ranges = max(1, min(num_ranges, n_rows))
    sizes = [n_rows // num_ranges + (k < n_rows % num_ranges) for k in range(num_ranges)]
    firsts = [sum(sizes[:k]) + 1 for k in range(1, num_ranges)]
    cuts = [None, *(r["key"] for r in placed.where(F.col("rank").isin(firsts)).orderBy("rank").collect()), None]
    rows = [(k + 1, cuts[k], cuts[k + 1], size, fetch_size) for k, size in enumerate(sizes)]
    return keys.sparkSession.createDataFrame(rows, SCAN_PLAN)


def range_predicates(plan: DataFrame, key: str) -> list[str]:
    """The condition that each reader of a plan adds to its query, for ``spark.read.jdbc(predicates=...)``."""
    conditions = []
    for row in plan.orderBy("range_no").collect():
        limits = [f"{key} >= {row['lower_key']}"] * (row["lower_key"] is not None) + [f"{key} < {row['upper_key']}"] * (row["upper_key"] is not None)
        conditions.append(" AND ".join(limits) or "1 = 1")
    return conditions


def jdbc_scan_plan(spark: SparkSession, data_dir: str, num_ranges: int = 16, fetch_size: int = 1000) -> DataFrame:
    """The key ranges in which parallel readers take the source orders."""
    return even_key_ranges(read_table(spark, data_dir, "source_orders"), "order_id", num_ranges, fetch_size)


JDBC_SCAN_PLAN_SQL = """
WITH placed AS (SELECT order_id, ntile(16) OVER (ORDER BY order_id) AS range_no FROM source_orders),
ranges AS (SELECT range_no, min(order_id) AS least, count(*) AS n_rows FROM placed GROUP BY range_no)
SELECT range_no::int, CASE WHEN range_no > 1 THEN least END, lead(least) OVER (ORDER BY range_no), n_rows, 1000 FROM ranges
"""
