"""Writes into databases over JDBC: batched appends and staged merges.

Appends are written by every task in JDBC batches of ``chunk_size`` rows.
A merge is staged: the changes, collapsed to one row per key, are written to
a staging table in parallel, then one set-based statement from
:mod:`loadstar.dialects` merges them inside a transaction on the driver, so
the target sees all of the changes or none of them. Task retries can repeat
staging rows, which is why the staging table is rewritten whole and the
merge reads it only after the write has committed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadstar import dialects


def append_rows(df: DataFrame, url: str, table: str, chunk_size: int = 1000, properties: dict | None = None) -> None:
    """Append rows by column name in JDBC batches of ``chunk_size``."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", chunk_size)
        .options(**(properties or {}))
        .mode("append")
        .save()
    )


def execute_in_transaction(df: DataFrame, url: str, statements: Sequence[str], properties: dict | None = None) -> int:
    """Run statements on one driver-side JDBC connection; commit all or roll back."""
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        affected = 0
        stmt = conn.createStatement()
        for sql in statements:
            affected += stmt.executeUpdate(sql)
        conn.commit()
        return affected
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def staged_merge(
    changes: DataFrame,
    url: str,
    backend: str,
    target: str,
    staging: str,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    chunk_size: int = 1000,
    properties: dict | None = None,
) -> int:
    """Stage ``changes`` (one row per key) and merge them with one statement."""
    (
        changes.write.format("jdbc")
        .option("url", url)
        .option("dbtable", dialects.dialect(backend).ident(staging))  # quoted as in the merge
        .option("batchsize", chunk_size)
        .option("truncate", "true")
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )
    sql = dialects.merge_from_staging(backend, target, staging, changes.columns, keys, update_columns)
    return execute_in_transaction(changes, url, [sql], properties)
