"""Statements for loading into SQL databases, per dialect.

A keyed merge into a database is done set-based: the changes are collapsed
per key in Spark, written to a staging table in parallel over JDBC, and
merged with one statement from the staging table. This module generates
that statement, the native bulk-load statements, and the choice of load
method per backend.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Backend names as configured, and the dialect each one speaks.
ALIASES = {"postgresql": "postgres", "mariadb": "mysql", "azure_blob": "adls"}
SQL_DIALECTS = ("sqlite", "postgres", "mysql", "oracle", "snowflake")
OBJECT_STORES = ("adls",)
# Backends with a native bulk path, and those that fall back to batched inserts.
NATIVE_COPY = ("postgres", "mysql", "snowflake")
INSERT_FALLBACK = ("sqlite", "oracle")


def canonical(backend: str) -> str:
    """The dialect a configured backend name means (aliases resolved)."""
    b = backend.lower()
    return ALIASES.get(b, b)


@dataclass(frozen=True)
class Dialect:
    """A SQL dialect's name and identifier quote character."""

    name: str
    quote: str

    def ident(self, name: str) -> str:
        """Quote a (possibly dotted) identifier part by part, doubling the quote."""
        if not name:
            raise ValueError("identifier cannot be empty")
        if "\x00" in name:
            raise ValueError("identifier contains a NUL byte")
        q = self.quote
        parts = [p for p in name.split(".") if p != ""]
        if not parts:
            raise ValueError("identifier cannot be empty")
        return ".".join(q + p.replace(q, q + q) + q for p in parts)


DIALECTS = {
    "sqlite": Dialect("sqlite", '"'),
    "postgres": Dialect("postgres", '"'),
    "mysql": Dialect("mysql", "`"),
    "oracle": Dialect("oracle", '"'),
    "snowflake": Dialect("snowflake", '"'),
}


def dialect(backend: str) -> Dialect:
    """The dialect of a backend; object stores have none."""
    name = canonical(backend)
    if name not in DIALECTS:
        raise ValueError(f"backend {backend!r} has no SQL dialect")
    return DIALECTS[name]


def update_columns_of(columns: Sequence[str], keys: Sequence[str], update: Sequence[str] | None) -> list[str]:
    """The columns a merge overwrites: the given ones, or every written non-key column."""
    if not keys:
        raise ValueError("a merge needs at least one key column")
    missing = [k for k in keys if k not in columns]
    if missing:
        raise ValueError(f"key columns {missing} are not among the written columns {list(columns)}")
    return [c for c in columns if c not in keys] if update is None else list(update)


def merge_from_staging(
    backend: str,
    target: str,
    staging: str,
    columns: Sequence[str],
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> str:
    """One statement that upserts every staging row into the target.

    The staging table must hold at most one row per key (collapse first).
    With no update columns, existing keys are left alone.
    """
    d = dialect(backend)
    updates = update_columns_of(columns, keys, update_columns)
    t, s = d.ident(target), d.ident(staging)
    cols = ", ".join(d.ident(c) for c in columns)
    if d.name in ("sqlite", "postgres"):
        conflict = ", ".join(d.ident(k) for k in keys)
        where = " WHERE true" if d.name == "sqlite" else ""
        head = f"INSERT INTO {t} ({cols}) SELECT {cols} FROM {s}{where} ON CONFLICT ({conflict})"
        if not updates:
            return f"{head} DO NOTHING"
        sets = ", ".join(f"{d.ident(c)} = excluded.{d.ident(c)}" for c in updates)
        return f"{head} DO UPDATE SET {sets}"
    if d.name == "mysql":
        head = f"INSERT INTO {t} ({cols}) SELECT * FROM (SELECT {cols} FROM {s}) AS {d.ident('new')}"
        if not updates:
            # Re-assigning a key to itself leaves existing rows unchanged.
            k = d.ident(keys[0])
            return f"{head} ON DUPLICATE KEY UPDATE {k} = {t}.{k}"
        sets = ", ".join(f"{d.ident(c)} = {d.ident('new')}.{d.ident(c)}" for c in updates)
        return f"{head} ON DUPLICATE KEY UPDATE {sets}"
    on = " AND ".join(f"{t}.{d.ident(k)} = {d.ident('s')}.{d.ident(k)}" for k in keys)
    on = f"({on})" if d.name == "oracle" else on
    values = ", ".join(f"{d.ident('s')}.{d.ident(c)}" for c in columns)
    parts = [f"MERGE INTO {t} USING {s} {d.ident('s')} ON {on}"]
    if updates:
        sets = ", ".join(f"{d.ident(c)} = {d.ident('s')}.{d.ident(c)}" for c in updates)
        parts.append(f"WHEN MATCHED THEN UPDATE SET {sets}")
    parts.append(f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})")
    return " ".join(parts)


def native_copy_statement(backend: str, table: str, columns: Sequence[str], file_uri: str | None = None) -> str:
    """The native bulk-load statement for CSV staged by the loader-lines job."""
    d = dialect(backend)
    t = d.ident(table)
    cols = ", ".join(d.ident(c) for c in columns)
    if d.name == "postgres":
        return f"COPY {t} ({cols}) FROM STDIN WITH (FORMAT csv, NULL '\\N')"
    if d.name == "mysql":
        # Without an escape character \N is plain text, so fields pass through variables.
        fields = ", ".join(f"@f{i}" for i in range(len(columns)))
        sets = ", ".join(f"{d.ident(c)} = NULLIF(@f{i}, '\\\\N')" for i, c in enumerate(columns))
        return (
            f"LOAD DATA LOCAL INFILE '{file_uri}' INTO TABLE {t} FIELDS TERMINATED BY ',' "
            f"OPTIONALLY ENCLOSED BY '\"' ESCAPED BY '' LINES TERMINATED BY '\\n' ({fields}) SET {sets}"
        )
    if d.name == "snowflake":
        return (
            f"COPY INTO {t} ({cols}) FROM '{file_uri}' FILE_FORMAT = (TYPE = CSV "
            "FIELD_OPTIONALLY_ENCLOSED_BY = '\"' ESCAPE_UNENCLOSED_FIELD = NONE NULL_IF = () EMPTY_FIELD_AS_NULL = TRUE COMPRESSION = GZIP)"
        )
    raise ValueError(f"backend {backend!r} has no native bulk path")


def load_method(backend: Column, fallback: bool = True) -> Column:
    """Per backend: 'copy' (native path), 'copy-fallback' (batched inserts),
    'refused' (object stores are not SQL targets), or 'unsupported' when the
    fallback is disabled for a backend without a native path."""
    b = F.lower(backend)
    for alias, name in ALIASES.items():
        b = F.when(b == alias, F.lit(name)).otherwise(b)
    return (
        F.when(b.isin(*NATIVE_COPY), F.lit("copy"))
        .when(b.isin(*OBJECT_STORES), F.lit("refused"))
        .when(b.isin(*INSERT_FALLBACK), F.lit("copy-fallback" if fallback else "unsupported"))
        .otherwise(F.lit("unsupported"))
    )


def load_methods(connections: DataFrame, fallback: bool = True) -> DataFrame:
    """The method each connection's load would take, decided before writing."""
    return connections.select("name", "backend", load_method(F.col("backend"), fallback).alias("method"))
