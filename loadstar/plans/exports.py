"""Exports and bulk appends: CSV and JSON files, staged loader lines, table loads.

Each job writes in parallel (one file per task) under its run folder and
returns what it reads back, so a result proves the round trip.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.values import nan_to_null
from loadstar.runtime import new_run_dir, unique_name, write_report
from loadstar.sinks import files
from loadstar.sinks.lake_table import LakeTable
from loadstar.sources.tables import read_table

QUERY_LOG_SCHEMA = "id bigint, connection string, sql string, n_params int, logged_at timestamp_ntz"
ERROR_LOG_SCHEMA = (
    "id bigint, connection string, error_type string, sqlstate string, code string, message string, "
    "occurred_at timestamp_ntz"
)
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def query_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the statement log as CSV (nulls and empty strings as empty fields) and read it back."""
    path = f"{new_run_dir(spark, 'query_csv_export')}/csv"
    files.write_csv(read_table(spark, data_dir, "query_log").select(*[c.split()[0] for c in QUERY_LOG_SCHEMA.split(", ")]), path)
    return files.read_csv(spark, path, QUERY_LOG_SCHEMA)


QUERY_CSV_EXPORT_SQL = """
SELECT id, connection, CASE WHEN sql = '' THEN NULL ELSE sql END AS sql, n_params, logged_at FROM query_log
"""


def query_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the error log as JSON lines keeping nulls and non-ASCII text, and read it back."""
    path = f"{new_run_dir(spark, 'query_json_export')}/json"
    files.write_json_lines(read_table(spark, data_dir, "error_log"), path)
    return files.read_json_lines(spark, path, ERROR_LOG_SCHEMA)


QUERY_JSON_EXPORT_SQL = "SELECT * FROM error_log"


def document_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table as CSV with awkward text and read it back unchanged."""
    path = f"{new_run_dir(spark, 'document_csv_roundtrip')}/csv"
    files.write_csv(read_table(spark, data_dir, "documents"), path, empty_as='""')
    return files.read_csv(spark, path, DOCUMENTS_SCHEMA, empty_as_null=False)


DOCUMENT_CSV_ROUNDTRIP_SQL = "SELECT doc_id, text, lang, source, n_chars FROM documents"


@dataclass
class AppendResult:
    """An append's table read back, rows written, and chunks of the reporting unit."""

    table: DataFrame
    rows_written: int
    chunks: int


def append_by_name(df: DataFrame, table: LakeTable, chunk_size: int = 1000) -> AppendResult:
    """Append ``df`` to ``table`` by column name; report rows and chunks.

    Spark commits each task's files once, so a retried task never duplicates
    rows. ``chunk_size`` is the unit the load is reported in (and the JDBC
    batch size where the target is a database).
    """
    if chunk_size < 1:
        raise ValueError("chunk size must be at least 1")
    obs = Observation()
    table.append(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    rows = int(obs.get.get("rows", 0)) if obs.get else 0
    return AppendResult(table.read(), rows, -(-rows // chunk_size))


SOURCE_ORDER_COLUMNS = ["order_id", "customer", "region", "amount_cents", "status", "updated_at"]


def bulk_insert(spark: SparkSession, data_dir: str, chunk_size: int = 1000) -> DataFrame:
    """Append all source_orders rows by name to an empty orders_copy table, read back."""
    source = read_table(spark, data_dir, "source_orders")
    # The target declares the same columns in another order; rows must land by name.
    reordered = source.select(*reversed(SOURCE_ORDER_COLUMNS)).schema
    run_dir = new_run_dir(spark, "bulk_insert")
    table = LakeTable.create(spark, unique_name("orders_copy"), f"{run_dir}/orders_copy", reordered)
    loaded = append_by_name(source, table, chunk_size)
    write_report(spark, run_dir, rows=loaded.rows_written, chunks=loaded.chunks)
    return loaded.table.select(*SOURCE_ORDER_COLUMNS)


BULK_INSERT_SQL = "SELECT order_id, customer, region, amount_cents, status, updated_at FROM source_orders"


def frame_to_spark(spark: SparkSession, frame) -> DataFrame:
    """A Spark DataFrame for ``frame`` (pandas frames are converted through Arrow)."""
    if isinstance(frame, pd.DataFrame):
        return spark.createDataFrame(frame)
    return frame


def nan_free(df: DataFrame) -> DataFrame:
    """Every float and double column with NaN turned into null."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            cols.append(nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def frame_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the activity frame into a table, NaN becoming null, and read it back."""
    frame = read_table(spark, data_dir, "activity")
    run_dir = new_run_dir(spark, "frame_insert")
    table = LakeTable.create(spark, unique_name("activity_copy"), f"{run_dir}/activity", frame.schema)
    loaded = append_by_name(nan_free(frame_to_spark(spark, frame)), table)
    write_report(spark, run_dir, rows=loaded.rows_written, chunks=loaded.chunks)
    return loaded.table


FRAME_INSERT_SQL = """
SELECT id, kind, user_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, payload, created_at
FROM activity
"""

# Null markers of the native loaders' CSV formats.
DIALECT_NULL_MARKERS = {"postgres": "\\N", "mysql": "\\N", "snowflake": ""}
STAGE_COLUMNS = ["order_id", "customer", "region", "amount_cents", "status"]
STAGE_TEXT_COLUMNS = ["customer", "region", "status"]


def _stage_field(c: str, marker: Column, text: bool) -> Column:
    col = F.col(c) if text else F.col(c).cast("string")
    if text:
        quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
        col = F.when(col.rlike('[,"\r\n]'), quoted).otherwise(col)
    return F.when(F.col(c).isNull(), marker).otherwise(col)


def staged_lines(source: DataFrame, dialects=("postgres", "mysql", "snowflake")) -> tuple[DataFrame, DataFrame]:
    """CSV staging lines per dialect, and the rows rejected because a text
    field equals the dialect's null marker (it would load as null)."""
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dialect"), F.lit(DIALECT_NULL_MARKERS[d]).alias("marker")) for d in dialects]
    )
    per_dialect = source.select(*STAGE_COLUMNS).withColumn("__d", F.explode(pairs)).select(
        *STAGE_COLUMNS, F.col("__d.dialect").alias("dialect"), F.col("__d.marker").alias("marker")
    )
    collides = F.lit(False)
    for c in STAGE_TEXT_COLUMNS:
        collides = collides | F.coalesce(F.col(c) == F.col("marker"), F.lit(False))
    tagged = per_dialect.withColumn("__collides", collides)
    line = F.concat_ws(
        ",", *[_stage_field(c, F.col("marker"), c in STAGE_TEXT_COLUMNS) for c in STAGE_COLUMNS]
    )
    kept = tagged.filter(~F.col("__collides")).select("dialect", "order_id", line.alias("line"))
    rejected = tagged.filter(F.col("__collides")).select("dialect", *STAGE_COLUMNS)
    return kept, rejected


def write_staged_files(lines: DataFrame, root: str) -> dict[str, str]:
    """Write each dialect's lines as loader files (gzip for snowflake)."""
    out = {}
    for d in DIALECT_NULL_MARKERS:
        path = f"{root}/{d}"
        writer = lines.filter(F.col("dialect") == d).select("line").write
        if d == "snowflake":
            writer = writer.option("compression", "gzip")
        writer.text(path)
        out[d] = path
    return out


def copy_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise source_orders into CSV staging lines per dialect, rejecting marker collisions."""
    run_dir = new_run_dir(spark, "copy_stage")
    kept, rejected = staged_lines(read_table(spark, data_dir, "source_orders"))
    kept.write.parquet(f"{run_dir}/lines")
    rejected.write.parquet(f"{run_dir}/rejected")
    lines = spark.read.parquet(f"{run_dir}/lines")
    write_staged_files(lines, f"{run_dir}/files")
    return lines


_STAGE_LINE_SQL = r"""
SELECT '{dialect}' AS dialect, order_id,
  concat_ws(',',
    coalesce(CAST(order_id AS VARCHAR), '{marker}'),
    CASE WHEN customer IS NULL THEN '{marker}' WHEN regexp_matches(customer, '[,"\r\n]')
         THEN '"' || replace(customer, '"', '""') || '"' ELSE customer END,
    CASE WHEN region IS NULL THEN '{marker}' WHEN regexp_matches(region, '[,"\r\n]')
         THEN '"' || replace(region, '"', '""') || '"' ELSE region END,
    coalesce(CAST(amount_cents AS VARCHAR), '{marker}'),
    CASE WHEN status IS NULL THEN '{marker}' WHEN regexp_matches(status, '[,"\r\n]')
         THEN '"' || replace(status, '"', '""') || '"' ELSE status END) AS line
FROM source_orders
WHERE NOT (coalesce(customer = '{marker}', false) OR coalesce(region = '{marker}', false)
           OR coalesce(status = '{marker}', false))
"""
# The staged lines of every dialect, one statement per dialect and null marker.
COPY_STAGE_SQL = "\nUNION ALL\n".join(
    _STAGE_LINE_SQL.format(dialect=d, marker=m) for d, m in (("postgres", "\\N"), ("mysql", "\\N"), ("snowflake", ""))
)
