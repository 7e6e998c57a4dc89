"""Reads of the ``activity`` event table: filters, aggregates and batched reads.

Values may be NaN. Spark orders NaN above every number (``NaN > 50`` is
true), so every comparison here excludes NaN explicitly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstar.functions.values import real_number
from loadstar.runtime import ship_package
from loadstar.sources.tables import read_table


def events_above(activity: DataFrame, kind: str = "purchase", bound: float = 50.0) -> DataFrame:
    """Id and value of events of ``kind`` whose value exceeds ``bound``."""
    return activity.filter(
        (F.col("kind") == kind) & real_number("value") & (F.col("value") > bound)
    ).select("id", "value")


def filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and value of purchase events worth more than 50."""
    return events_above(read_table(spark, data_dir, "activity"))


FILTER_PROJECT_SQL = """
SELECT id, value FROM activity WHERE kind = 'purchase' AND value > 50.0 AND NOT isnan(value)
"""


def totals_per_kind(activity: DataFrame) -> DataFrame:
    """Events per kind and their value total (NaN and null skipped), rounded to 2 places."""
    return (
        activity.groupBy("kind")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.round(F.sum(F.when(real_number("value"), F.col("value"))), 2).alias("total"),
        )
        .orderBy("kind")
    )


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and rounded value total per kind."""
    return totals_per_kind(read_table(spark, data_dir, "activity"))


GROUP_AGGREGATE_SQL = """
SELECT kind, count(*) AS n_events, round(sum(value) FILTER (WHERE NOT isnan(value)), 2) AS total
FROM activity GROUP BY kind ORDER BY kind
"""


def matching_totals(activity: DataFrame, kind: str = "purchase", bound: float = 50.0) -> DataFrame:
    """One row: matching events, their value total and mean (0 when none).

    Each partition is one bounded chunk of the read; partial sums are merged,
    so the answer does not depend on how the table is split.
    """
    hits = events_above(activity, kind, bound)
    return hits.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_value"),
    ).withColumn(
        "mean_value",
        F.when(F.col("n_rows") > 0, F.col("total_value") / F.col("n_rows")).otherwise(F.lit(0.0)),
    )


def activity_chunked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals over purchase events worth more than 50, read in bounded chunks."""
    activity = read_table(spark, data_dir, "activity")
    return matching_totals(activity)


ACTIVITY_CHUNKED_TOTALS_SQL = """
SELECT count(*) AS n_rows, coalesce(sum(value), 0.0) AS total_value,
       CASE WHEN count(*) > 0 THEN sum(value) / count(*) ELSE 0.0 END AS mean_value
FROM activity WHERE kind = 'purchase' AND value > 50 AND NOT isnan(value)
"""


def batch_map(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    batch_size: int = 10_000,
) -> DataFrame:
    """Hand ``fn`` the rows of ``df`` in pandas batches of 1 to ``batch_size`` rows.

    Each row is in exactly one batch; an empty partition yields no batch.
    Batches restart in every partition, so their boundaries are not fixed.
    ``fn`` returns a frame matching ``schema`` for each batch.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for arrow_batch in batches:
            for start in range(0, len(arrow_batch), batch_size):
                yield fn(arrow_batch.iloc[start : start + batch_size])

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def batch_map_rows(
    df: DataFrame,
    fn: Callable[[list[dict]], pd.DataFrame],
    schema: StructType | str,
    batch_size: int = 10_000,
) -> DataFrame:
    """Like :func:`batch_map`, but ``fn`` receives each batch as a list of
    row dicts (column name to value)."""
    return batch_map(df, lambda frame: fn(frame.to_dict("records")), schema, batch_size)


def count_and_sum(batch: pd.DataFrame) -> pd.DataFrame:
    """A batch's row count and its value sum, skipping null and NaN."""
    return pd.DataFrame({"n_rows": [len(batch)], "value_sum": [float(batch["value"].sum(skipna=True))]})


def activity_batch_totals(spark: SparkSession, data_dir: str, batch_size: int = 10_000) -> DataFrame:
    """Row count and value sum of each batch of at most 10,000 activity rows."""
    activity = read_table(spark, data_dir, "activity").select("value")
    return batch_map(activity, count_and_sum, "n_rows bigint, value_sum double", batch_size)


def activity_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity table as stored (Parquet keeps NaN and null apart)."""
    return read_table(spark, data_dir, "activity")
