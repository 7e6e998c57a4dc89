"""Loads that complete a table: missing orders into the cleaned copy, and master
data in chunks that a later run can resume."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.plans.merges import NOT_NULL
from loadstar.runtime import new_run_dir, unique_name
from loadstar.sinks.lake_table import LakeTable
from loadstar.sources.tables import read_table


def missing_orders(source: DataFrame, held: DataFrame) -> DataFrame:
    """Source orders with a positive amount that ``held`` has no row for, in the
    five columns that a cleaned copy takes from them."""
    cancelled = F.coalesce(F.col("status") == "cancelled", F.lit(False)).cast("int")
    lacking = source.where("amount_cents > 0").join(held.select("order_id"), "order_id", "left_anti")
    return lacking.select("order_id", F.upper("customer").alias("customer"), "region", (F.col("amount_cents") / 100).alias("amount"), cancelled.alias("is_cancelled"))


def add_missing_orders(source: DataFrame, table: LakeTable, folder: str) -> DataFrame:
    """Append the source orders that ``table`` lacks; its other columns take the
    defaults of its definition. Orders without a customer or region go to
    ``folder``/quarantine. Returns the report, also kept there: rows ``added`` and
    ``quarantined``. A second run adds nothing."""
    spark = source.sparkSession
    missing_orders(source, table.read()).write.parquet(f"{folder}/missing")
    missing = spark.read.parquet(f"{folder}/missing")
    complete = F.col("customer").isNotNull() & F.col("region").isNotNull()
    missing.where(~complete).write.parquet(f"{folder}/quarantine")
    table.append(missing.where(complete))
    missing.agg(F.count_if(complete).alias("added"), F.count_if(~complete).alias("quarantined")).write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


def order_copy_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned orders with those of the source that they lacked.

    The given table is only read: the table that takes the append starts as a copy of it.
    """
    folder, held = new_run_dir(spark, "order_copy_catch_up"), read_table(spark, data_dir, "clean_orders")
    table = LakeTable.create(spark, unique_name("clean_orders"), f"{folder}/table", held.schema, defaults={"status": "'new'", "loaded_at": "localtimestamp()"})
    table.publish(held, not_null=NOT_NULL)
    add_missing_orders(read_table(spark, data_dir, "source_orders"), table, folder)
    return table.read()


ORDER_COPY_CATCH_UP_SQL = """
SELECT order_id, customer, region, amount, is_cancelled, status FROM clean_orders
UNION ALL
SELECT order_id, upper(customer), region, amount_cents / 100, coalesce((status = 'cancelled')::int, 0), 'new'
FROM source_orders s
WHERE amount_cents > 0 AND customer IS NOT NULL AND region IS NOT NULL
  AND NOT EXISTS (FROM clean_orders c WHERE c.order_id = s.order_id)
"""

_RUN = "folder string, rows_written bigint, chunks_written bigint, first_bad_key bigint, bad_column string, resume_key bigint, run bigint"


@dataclass(frozen=True)
class ChunkedTable:
    """A table under ``root`` that is loaded in chunks of rows in key order.

    Each run writes a folder of rows and then one row about itself to ``runs``: what
    it wrote and the key at which the next run goes on. Only folders named there
    belong to the table, so a run that stops midway leaves nothing behind.
    """

    spark: SparkSession
    root: str

    def runs(self) -> DataFrame:
        """All runs so far."""
        try:
            return self.spark.read.schema(_RUN).parquet(f"{self.root}/runs")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _RUN)

    def read(self) -> DataFrame:
        """The rows of all runs."""
        folders = [f"{self.root}/{r['folder']}" for r in self.runs().select("folder").collect()]
        return self.spark.read.parquet(*folders)

    def load(self, source: DataFrame, chunk_size: int = 1000) -> DataFrame:
        """Write the whole chunks before the first row with a null in any column,
        or all rows; go on where the last run stopped. Returns this run's row.

        The key is the first column, a number that no other row has. The rows
        aren't numbered: counting those before the bad one tells how many of them
        its chunk holds, and these are its nearest ones. A null key comes before all others.
        """
        if chunk_size < 1:
            raise ValueError("chunk size must be at least 1")
        key, last = source.columns[0], self.runs().orderBy(F.desc("run")).first()
        if last is not None and last["resume_key"] is None:
            raise ValueError(f"{self.root} is complete")
        left = source if last is None else source.where(F.col(key) >= last["resume_key"])
        bad_column = F.coalesce(*(F.when(F.col(c).isNull(), F.lit(c)) for c in source.columns))
        bad = left.where(bad_column.isNotNull()).agg(F.min(F.struct(F.col(key).cast("bigint").alias("key"), bad_column.alias("column"))).alias("first")).first()["first"]
        resume, good = None, left
        if bad is not None:
            before = left.where(F.col(key) < bad["key"])
            in_chunk = before.count() % chunk_size
            # At most a chunk of rows.
            nearest = before.select(key).orderBy(F.desc(key)).limit(in_chunk) if in_chunk else left.where(F.col(key) == bad["key"]) if bad["key"] is not None else left
            resume = nearest.agg(F.min(key)).first()[0]
            good = left.where(F.col(key) < resume) if bad["key"] is not None else left.limit(0)
        folder = f"rows-{uuid.uuid4().hex}"
        good.write.parquet(f"{self.root}/{folder}")
        written = self.spark.read.parquet(f"{self.root}/{folder}").count()
        run = (folder, written, -(-written // chunk_size), bad and bad["key"], bad and bad["column"], resume, last["run"] + 1 if last else 1)
        row = self.spark.createDataFrame([run], _RUN)
        row.write.mode("append").parquet(f"{self.root}/runs")
        return row


def master_data_load(spark: SparkSession, data_dir: str, chunk_size: int = 1000) -> DataFrame:
    """Load customers, suppliers, parts and orders into their own tables; what was written of each, and where to resume."""
    folder, reports = new_run_dir(spark, "master_data_load"), []
    for name in ("customer", "supplier", "part", "orders"):
        run = ChunkedTable(spark, f"{folder}/{name}").load(read_table(spark, data_dir, name), chunk_size)
        reports.append(run.select(F.lit(name).alias("target"), "rows_written", "chunks_written", "first_bad_key", "bad_column", "resume_key"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2]).unionByName(reports[3])
