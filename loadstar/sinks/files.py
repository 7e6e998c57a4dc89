"""File exports: CSV and JSON Lines written in parallel and read back.

Spark's writers differ from the usual export defaults: the CSV writer trims
spaces and writes timestamps at millisecond precision, and the JSON writer
drops null fields. These helpers set the options that keep every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Timestamps keep their microseconds on the way out and back in.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _time_options() -> dict[str, str]:
    return {"timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": TIMESTAMP_FORMAT}


def write_csv(df: DataFrame, path: str, empty_as: str = "", compression: str | None = None) -> None:
    """RFC 4180 CSV with a header: fields holding the delimiter, a quote, CR or
    LF are quoted with inner quotes doubled, spaces are kept, a null is an
    empty field, and an empty string is written as ``empty_as`` ('' makes it
    indistinguishable from null, '""' keeps it apart)."""
    writer = (
        df.write.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", empty_as)
        .option("encoding", "UTF-8")
        .options(**_time_options())
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, empty_as_null: bool = True) -> DataFrame:
    """Read files written by :func:`write_csv` with the given types.

    Quoted fields may span lines, so each file is read whole by one task; the
    writer makes many files, so the read is still parallel. An unquoted empty
    field reads as null; a quoted empty field reads as '' unless
    ``empty_as_null``.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .options(**_time_options())
    )
    if not empty_as_null:
        reader = reader.option("nullValue", "\u0000null\u0000").option("emptyValue", "")
    return reader.csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line with every key, null as JSON null, and
    non-ASCII characters written as themselves."""
    df.write.option("ignoreNullFields", False).options(**_time_options()).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_json_lines` with the given types."""
    return spark.read.schema(schema).option("mode", "FAILFAST").options(**_time_options()).json(path)
