"""Object-store reads: listings, existence checks and whole-object decodes.

The store's contents are a table of ``(path, content, modified_at,
content_type, etag)`` rows. Listing and existence checks read only the path
columns (Parquet prunes ``content`` away unless a size is asked for), and
decoding runs in the JVM for UTF-8, ASCII and Latin-1; other charsets are
decoded by a vectorised pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstar.runtime import ship_package
from loadstar.sources.csv_objects import charset_column

_JVM_CHARSETS = {
    "utf-8": "utf8", "utf8": "utf8",
    "us-ascii": "ascii", "ascii": "ascii",
    "iso-8859-1": "latin1", "latin-1": "latin1", "latin1": "latin1", "iso8859-1": "latin1",
}


def inventory(objects: DataFrame, prefix: str = "", limit: int | None = None) -> DataFrame:
    """Every object whose path starts with ``prefix``: path, size, modified time.

    Hidden names, markers and empty objects are listed like any other. With a
    ``limit`` only the first paths in ascending order are kept (0 keeps none).
    """
    listed = objects.filter(F.col("path").startswith(prefix)).select(
        "path", F.octet_length("content").cast("bigint").alias("size"), "modified_at"
    )
    if limit is not None:
        if limit < 0:
            raise ValueError("limit must be 0 or more")
        listed = listed.orderBy("path").limit(limit)
    return listed


def exists_in_store(manifest: DataFrame, objects: DataFrame, path_col: str = "file_path") -> DataFrame:
    """The manifest with ``exists``: true when an object has exactly that path."""
    present = objects.select(F.col("path").alias(path_col)).distinct().withColumn("__present", F.lit(True))
    return manifest.join(present, path_col, "left").withColumn(
        "exists", F.coalesce(F.col("__present"), F.lit(False))
    ).drop("__present")


def _decode_other(content: pd.Series, charset: pd.Series) -> pd.Series:
    out = []
    for data, cs in zip(content, charset):
        if data is None:
            out.append(None)
            continue
        try:
            out.append(bytes(data).decode(cs))
        except (LookupError, UnicodeDecodeError):
            out.append(None)
    return pd.Series(out, dtype=object)


def decoded_text(content: Column, charset: Column) -> Column:
    """``content`` decoded with ``charset``; null when the bytes are invalid in it."""
    from pyspark.sql.functions import pandas_udf

    other = pandas_udf(_decode_other, "string")
    cs = F.lower(charset)
    as_latin1 = F.decode(content, "ISO-8859-1")
    jvm = F.lit(None).cast("string")
    for name, kind in _JVM_CHARSETS.items():
        if kind == "utf8":
            expr = F.try_validate_utf8(content.cast("string"))
        elif kind == "ascii":
            expr = F.when(~as_latin1.rlike(r"[^\x00-\x7F]"), as_latin1)
        else:
            expr = as_latin1
        jvm = F.when(cs == name, expr).otherwise(jvm)
    return F.when(cs.isin(*_JVM_CHARSETS), jvm).otherwise(other(content, cs))


def text_objects(objects: DataFrame) -> DataFrame:
    """Text objects (content type ``text/*`` or ``application/json``) decoded
    whole with their declared charset (UTF-8 when none). ``decode_error`` is
    true when the bytes are invalid in that charset; the text is then null."""
    ship_package(objects.sparkSession)
    ctype = F.lower(F.col("content_type"))
    texts = objects.filter(ctype.startswith("text/") | ctype.startswith("application/json"))
    charset = charset_column(F.col("content_type"))
    return texts.select(
        "path",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        charset.alias("charset"),
        decoded_text(F.col("content"), charset).alias("text"),
    ).withColumn("decode_error", F.col("text").isNull())
