"""Lake table readers.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reading through ``spark.read.parquet`` keeps filters and column pruning at the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def lake_scan(spark: SparkSession, uri: str, recursive: bool = False) -> DataFrame:
    """Read every Parquet file under a lake path as one table.

    Works on any Hadoop file system URI. With ``recursive`` the folder is
    walked without partition discovery, for folders that are not laid out as
    ``key=value`` partitions.
    """
    reader = spark.read.option("mergeSchema", "false")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(uri)
