"""Tables that any process can reopen from their folder.

Every version is a Parquet folder of its own. A version counts once a row that
names it is added to the ``published`` table beside it; the highest one is
current. Nothing is kept in a catalog or in memory. One writer is assumed.

A :class:`KeyedTable` also takes small changes: each is a folder of rows that
replace or join those of the current version when the table is read, so a change
costs its own size. Now and then the changes are worked into a new version.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.operators import merge

_LOG = "version bigint, folder string, is_change boolean, n_rows bigint"


@dataclass(frozen=True)
class VersionedTable:
    """The table kept under ``root``."""

    spark: SparkSession
    root: str

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.root}/published")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing was published yet

    def _latest(self, is_change: bool = False) -> tuple[int, str] | None:
        log = self._log()
        if log is None:
            return None
        kind = F.coalesce("is_change", F.lit(False)) == is_change
        row = log.where(kind).agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
        return None if row is None else (row["version"], row["folder"])

    def exists(self) -> bool:
        """Whether a version was published."""
        return self._latest() is not None

    def read(self) -> DataFrame:
        """The current version."""
        latest = self._latest()
        if latest is None:
            raise ValueError(f"{self.root} holds no published version")
        return self.spark.read.parquet(f"{self.root}/{latest[1]}")

    def _add(self, rows: DataFrame, is_change: bool) -> None:
        folder = f"{'c' if is_change else 'v'}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        last = max((found[0] for kind in (True, False) if (found := self._latest(kind))), default=0)
        entry = (last + 1, folder, is_change, self.spark.read.parquet(f"{self.root}/{folder}").count())
        self.spark.createDataFrame([entry], _LOG).write.mode("append").parquet(f"{self.root}/published")

    def publish(self, rows: DataFrame) -> None:
        """Write ``rows`` as the next version and make it the current one."""
        self._add(rows, False)


@dataclass(frozen=True)
class KeyedTable(VersionedTable):
    """A table whose rows carry, in the columns ``position``, how far the feed of
    changes had come when they got their values; null for rows no change touched.

    A change never takes the place of a later one, so changes may arrive in any
    order and more than once. The changes are worked in once they hold
    ``share`` of the version's rows, or there are ``most`` of them.
    """

    key: str
    position: tuple[str, ...]
    share: float = 0.25
    most: int = 100

    def _changes(self) -> list[tuple[str, int]]:
        latest = self._latest()
        later = self._log().where(F.col("is_change") & (F.col("version") > latest[0])) if latest else None
        return [(r["folder"], r["n_rows"]) for r in later.collect()] if later is not None else []

    def read(self) -> DataFrame:
        """The current version with all later changes. If the version repeats a key,
        each of its rows takes the change."""
        current, changes = super().read(), [f"{self.root}/{folder}" for folder, _ in self._changes()]
        if not changes:
            return current
        newest = newest_per_key(self.spark.read.schema(current.schema).parquet(*changes), self.key, self.position)
        return take_newer(current, newest, self.key, self.position)

    def change(self, rows: DataFrame) -> None:
        """Add rows, with all columns of the table, that replace those of their keys
        or join the table. Null keys aren't allowed."""
        self._add(newest_per_key(rows.select(*super().read().columns), self.key, self.position), True)
        waiting = self._changes()
        if len(waiting) >= self.most or sum(n for _, n in waiting) > self.share * max(super().read().count(), 1):
            self.publish(self.read())


def newest_per_key(rows: DataFrame, key: str, position: tuple[str, ...]) -> DataFrame:
    """The row of each key with the greatest position."""
    collapsed = merge.collapse_changes(rows, [key], position, [c for c in rows.columns if c != key])
    return collapsed.select(*(F.col(c) if c == key else F.col(f"__last.{c}").alias(c) for c in rows.columns))


def take_newer(current: DataFrame, changes: DataFrame, key: str, position: tuple[str, ...]) -> DataFrame:
    """``current`` with the rows of ``changes`` (one a key) whose position is later
    than what their key holds, and with those of new keys."""
    both = current.withColumn("__old", F.lit(True)).join(changes.select(key, F.struct(*changes.columns).alias("__new")), key, "full_outer")
    later = F.struct(*(F.col(f"__new.{c}") for c in position)) > F.struct(*(F.col(c) for c in position))
    takes = F.col("__new").isNotNull() & (F.col("__old").isNull() | F.col(position[0]).isNull() | later)
    return both.select(*(F.col(c) if c == key else F.when(takes, F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c) for c in current.columns))
