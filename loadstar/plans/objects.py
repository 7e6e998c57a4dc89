"""Jobs over the landing store and object writes.

``landing_files`` is the store's listing with contents. Writes go to an
:class:`~loadstar.sinks.objects.ObjectStore` rooted in the run folder, and
every job reads back what it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.runtime import new_run_dir
from loadstar.sinks.objects import ObjectStore, encoded
from loadstar.sources import objects as store_reads
from loadstar.sources.tables import lake_scan as read_lake
from loadstar.sources.tables import read_table, table_path


def object_inventory(
    spark: SparkSession, data_dir: str, prefix: str = "lake://landing/orders/", limit: int | None = None
) -> DataFrame:
    """Every landed object under a prefix with size and modified time."""
    return store_reads.inventory(read_table(spark, data_dir, "landing_files"), prefix, limit)


def object_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file the batch manifest announces, whether the landing store holds it."""
    manifest = read_table(spark, data_dir, "batch_manifest").select("batch_id", "file_path")
    return store_reads.exists_in_store(manifest, read_table(spark, data_dir, "landing_files")).select(
        "batch_id", "file_path", "exists"
    )


OBJECT_EXISTS_SQL = """
SELECT m.batch_id, m.file_path, EXISTS (SELECT 1 FROM landing_files f WHERE f.path = m.file_path) AS "exists"
FROM batch_manifest m
"""


def object_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole landed text objects decoded with their declared charset."""
    return store_reads.text_objects(read_table(spark, data_dir, "landing_files")).select("path", "n_bytes", "text")


def object_read_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed text objects whose bytes are invalid in their declared charset."""
    decoded = store_reads.text_objects(read_table(spark, data_dir, "landing_files"))
    return decoded.filter("decode_error").select("path", "charset", "n_bytes")


def statements_per_connection(log: DataFrame, store: ObjectStore, prefix: str = "lake://audit/sql/") -> DataFrame:
    """Write one object per connection with its statements in id order, each
    followed by ';' and a newline; return path, statements and bytes.

    Rows are range-partitioned on (connection, id) so a busy connection
    spreads over many tasks; each task streams its slice into a part object,
    and the parts are then joined in partition order. No connection's
    statements are ever gathered in memory.
    """
    spark = log.sparkSession
    run = uuid.uuid4().hex
    lines = log.select("connection", "id", F.encode(F.concat(F.col("sql"), F.lit(";\n")), "UTF-8").alias("content"))
    # Adaptive execution may merge neighbouring ranges; order is kept.
    ranged = (
        lines.repartitionByRange("connection", "id")
        .sortWithinPartitions("connection", "id")
        .withColumn("__part", F.spark_partition_id())
        .checkpoint()
    )
    part_path = F.format_string(f"{prefix}_parts/{run}/%s/%010d", F.col("connection"), F.col("__part"))
    parts_path = f"{store.root}/_reports/{run}-parts"
    store.write(ranged.select(part_path.alias("path"), "content")).write.parquet(parts_path)
    parts = spark.read.parquet(parts_path)
    parts_per_connection = (
        parts.withColumn("connection", F.regexp_extract("path", rf"_parts/{run}/(.*)/[0-9]+$", 1))
        .groupBy("connection")
        .agg(
            F.sort_array(F.collect_list("path")).alias("parts"),
            F.sum("n_rows").alias("n_statements"),
        )
    )
    whole = parts_per_connection.select(
        F.concat(F.lit(prefix), F.col("connection"), F.lit(".sql")).alias("path"), "parts", "n_statements"
    )
    joined = store.concatenate(whole).join(whole.select("path", "n_statements"), "path")
    out_path = f"{store.root}/_reports/{run}"
    joined.select("path", "n_statements", "n_bytes").write.parquet(out_path)
    return spark.read.parquet(out_path)


def object_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text object per connection holding its logged statements; path and size read back."""
    store = ObjectStore(new_run_dir(spark, "object_store"))
    return statements_per_connection(read_table(spark, data_dir, "query_log"), store)


OBJECT_WRITE_SQL = """
SELECT 'lake://audit/sql/' || connection || '.sql' AS path, count(*) AS n_statements,
       sum(octet_length(encode(sql)) + 2) AS n_bytes
FROM query_log GROUP BY connection
"""


def mirror_manifest(manifest: DataFrame, objects: DataFrame, archive: ObjectStore, overwrite: bool = True) -> DataFrame:
    """Copy each announced object to the archive (landing/ becomes archive/)
    byte for byte; report per manifest row whether it was copied and its bytes.
    With ``overwrite=False`` an object that the archive holds already isn't copied."""
    src = manifest.select("batch_id", "file_path").join(
        objects.select(F.col("path").alias("file_path"), "content"), "file_path", "left"
    )
    target = F.regexp_replace("file_path", r"^lake://landing/", "lake://archive/")
    present = src.filter(F.col("content").isNotNull()).select("file_path", target.alias("path"), "content")
    written = archive.write(present.select("path", "content").dropDuplicates(["path"]), overwrite=overwrite)
    spark = manifest.sparkSession
    report_path = f"{archive.root}/_reports/{uuid.uuid4().hex}"
    written.write.parquet(report_path)
    done = spark.read.parquet(report_path).where("written").select(F.col("path").alias("archive_path"), "n_bytes")
    return src.withColumn("archive_path", target).join(done, "archive_path", "left").select(
        "batch_id",
        "file_path",
        F.col("n_bytes").isNotNull().alias("copied"),
        F.coalesce("n_bytes", F.lit(0).cast("bigint")).alias("bytes"),
    )


def object_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy announced landing objects to the archive store and report bytes moved."""
    archive = ObjectStore(new_run_dir(spark, "archive_store"))
    return mirror_manifest(
        read_table(spark, data_dir, "batch_manifest"), read_table(spark, data_dir, "landing_files"), archive
    )


OBJECT_MIRROR_SQL = """
SELECT m.batch_id, m.file_path, f.path IS NOT NULL AS copied, coalesce(octet_length(f.content), 0) AS bytes
FROM batch_manifest m LEFT JOIN landing_files f ON f.path = m.file_path
"""


def pages_roundtrip(pages: DataFrame, store: ObjectStore, prefix: str = "pages/") -> DataFrame:
    """Write each page's html (UTF-8) as ``<prefix><page_id>.html``, a null html
    as an empty object, and read the objects back."""
    spark = pages.sparkSession
    objs = pages.select(
        F.concat(F.lit(prefix), F.col("page_id").cast("string"), F.lit(".html")).alias("path"),
        encoded("html").alias("content"),
    )
    report_path = f"{store.root}/_reports/{uuid.uuid4().hex}"
    store.write(objs).write.parquet(report_path)
    back = store.read(spark.read.parquet(report_path).select("path"))
    return back.select(
        F.regexp_extract("path", r"([0-9]+)\.html$", 1).cast("bigint").alias("page_id"),
        "n_bytes",
        F.decode("content", "UTF-8").alias("html"),
    )


def page_object_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every web page as one object and read the objects back."""
    store = ObjectStore(new_run_dir(spark, "page_store"))
    return pages_roundtrip(read_table(spark, data_dir, "pages"), store)


PAGE_OBJECT_ROUNDTRIP_SQL = """
SELECT page_id, coalesce(octet_length(encode(html)), 0) AS n_bytes, coalesce(html, '') AS html FROM pages
"""


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity table read from its lake location as one table."""
    return read_lake(spark, table_path(data_dir, "activity"))


LAKE_SCAN_SQL = "SELECT * FROM activity"
