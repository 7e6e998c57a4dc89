"""CSV files in storage read as string tables, with exact text semantics.

Spark's own CSV reader cannot tell an unquoted empty field from a missing one
and turns both into null whatever ``nullValue`` says. To keep the rule
"exactly the null marker is null, an empty field stays empty", files are read
whole with the ``binaryFile`` source and tokenised by
:mod:`loadstar.sources.csv_objects`, one file per unit of work. Column names
come from each file's header, or from ``columns`` when the files have none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.sources import csv_objects


def read_csv_files(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    delimiter: str = ",",
    encoding: str = "utf-8",
    null_marker: str | None = "",
    glob: str = "*.csv",
) -> DataFrame:
    """Every CSV file under ``path`` as rows of strings.

    Without ``columns`` the first line of each file is its header and the
    output has the columns of all headers, null where a file lacks one; finding
    them reads the files once more. With ``columns`` every line is data. Short rows are padded with null, long rows cut. A field
    equal to ``null_marker`` (quoted or not) is null; ``None`` turns that off.
    Empty files hold no header; the ``binaryFile`` source skips them, and
    :func:`files_without_records` lists such files for a check.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content", F.lit(f"text/csv; charset={encoding}").alias("content_type"))
    )
    if columns:
        # A header line made of the given names lets the tokeniser treat
        # every line of the file as data.
        head = F.encode(F.lit(delimiter.join(columns) + "\n"), encoding)
        files = files.withColumn("content", F.concat(head, F.col("content")))
    parsed = csv_objects.parse_csv_objects(files, delimiter=delimiter, null_marker=null_marker)
    records = csv_objects.records(parsed)
    names = list(columns) if columns else _header_of(records)
    return records.select(
        "path", "record", *[csv_objects.field(n).alias(n) for n in names]
    )


def _header_of(records: DataFrame) -> list[str]:
    """The columns of all files, in the order in which the files' paths bring them."""
    headers = records.groupBy("header").agg(F.min("path").alias("path")).orderBy("path").collect()
    if not headers:
        raise ValueError("no CSV file with a header line was found")
    return list(dict.fromkeys(name for row in headers for name in row["header"]))


def files_without_records(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Files under ``path`` that are empty, which the CSV read above skips."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", glob).option(
        "recursiveFileLookup", "true"
    ).load(path).select("path", "length")
    return listed.filter(F.col("length") == 0)
