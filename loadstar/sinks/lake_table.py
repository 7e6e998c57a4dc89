"""Lake tables that change only by whole, atomic publishes.

Parquet files cannot be updated in place, so a table's next state is written
as a new version folder, and readers are switched to it with one catalog
statement (``ALTER TABLE ... SET LOCATION``). Until that statement runs,
readers keep seeing the previous version, so a failed write or a failed
change leaves no partial state behind. One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


class ConstraintViolation(RuntimeError):
    """A new version breaks a rule of its table; it was not published."""


def _schema_ddl(schema: StructType, defaults: dict[str, str]) -> str:
    columns = []
    for f in schema.fields:
        default = f" DEFAULT {defaults[f.name]}" if f.name in defaults else ""
        columns.append(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}{default}")
    return ", ".join(columns)


@dataclass
class LakeTable:
    """A catalog table over Parquet folders, one folder per published version.

    ``bucket_by`` = (key column, number of buckets) stores every version
    hash-bucketed and sorted on the key. Joins and aggregations on the key
    then read the table already partitioned, so a merge shuffles only the
    changes, not the (much larger) table.
    """

    spark: SparkSession
    name: str
    root: str
    bucket_by: tuple[str, int] | None = None

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        root: str,
        schema: StructType,
        bucket_by: tuple[str, int] | None = None,
        defaults: dict[str, str] | None = None,
    ) -> "LakeTable":
        """Create an empty table with a fixed definition under ``root``.

        ``defaults`` holds SQL expressions for the columns that an append may
        leave out; they are kept in the table's definition.
        """
        table = cls(spark, name, root, bucket_by)
        first = table._new_version_path()
        if defaults and bucket_by is None:
            spark.sql(f"CREATE TABLE {_quote(name)} ({_schema_ddl(schema, defaults)}) USING parquet LOCATION {_sql_string(first)}")
        elif bucket_by is None:
            # A catalog call, not a job: the table starts empty at its first location.
            spark.catalog.createTable(name, path=first, source="parquet", schema=schema)
        else:
            key, n = bucket_by
            spark.sql(
                f"CREATE TABLE {_quote(name)} ({_schema_ddl(schema, defaults or {})}) USING parquet "
                f"CLUSTERED BY ({_quote(key)}) SORTED BY ({_quote(key)}) INTO {int(n)} BUCKETS "
                f"LOCATION {_sql_string(first)}"
            )
        return table

    @classmethod
    def adopt(cls, spark: SparkSession, name: str, root: str, current: str) -> "LakeTable":
        """Register existing Parquet data at ``current`` as the table's first
        version; later versions go under ``root``. ``current`` is only read."""
        spark.sql(f"CREATE TABLE {_quote(name)} USING parquet LOCATION {_sql_string(current)}")
        table = cls(spark, name, root)
        table._read_only = current
        return table

    def _new_version_path(self) -> str:
        return f"{self.root.rstrip('/')}/v-{uuid.uuid4().hex}"

    @property
    def schema(self) -> StructType:
        """The table's fixed definition."""
        return self.spark.table(self.name).schema

    def read(self) -> DataFrame:
        """The current version."""
        return self.spark.table(self.name)

    def location(self) -> str:
        """The folder of the current version."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(self.name)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise RuntimeError(f"table {self.name} has no location")

    def publish(
        self, df: DataFrame, observation: Observation | None = None, not_null: Sequence[str] = ()
    ) -> str:
        """Write ``df`` as the next version and switch readers to it.

        Columns are matched to the table's definition by name and cast to its
        types, so the definition never changes. ``not_null`` columns are
        checked while the version is written (one pass); if any holds a null,
        readers are not switched and :class:`ConstraintViolation` is raised.
        Returns the version's path.
        """
        schema = self.schema
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"publish to {self.name}: columns {missing} are missing")
        conformed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if observation is not None:
            conformed = conformed.observe(observation, F.count(F.lit(1)).alias("rows"))
        nulls = Observation()
        if not_null:
            conformed = conformed.observe(
                nulls, *[F.count_if(F.col(c).isNull()).alias(c) for c in not_null]
            )
        path = self._new_version_path()
        if self.bucket_by is None:
            conformed.write.parquet(path)
        else:
            # Bucketed files are written through a throwaway external table
            # entry; dropping the entry leaves the files for the new version.
            key, n = self.bucket_by
            staging = f"{self.name}__v{uuid.uuid4().hex[:8]}"
            conformed.write.format("parquet").bucketBy(n, key).sortBy(key).option("path", path).saveAsTable(staging)
            self.spark.sql(f"DROP TABLE {_quote(staging)}")
        if not_null:
            broken = {c: int(n) for c, n in nulls.get.items() if n}
            if broken:
                raise ConstraintViolation(f"{self.name}: NOT NULL columns hold nulls {broken}; not published")
        self.spark.sql(f"ALTER TABLE {_quote(self.name)} SET LOCATION {_sql_string(path)}")
        self.spark.catalog.refreshTable(self.name)
        return path

    def apply(self, changes: Sequence[Callable[[DataFrame], DataFrame]], not_null: Sequence[str] = ()) -> str:
        """Apply several changes in order as one all-or-nothing publish.

        The changes are chained lazily and written once; if any of them, the
        write or a ``not_null`` check fails, the current version stays in place.
        """
        df = self.read()
        for change in changes:
            df = change(df)
        return self.publish(df, not_null=not_null)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the current version by column name. Columns that it
        lacks take their default, or null.

        Spark's file commit protocol makes the append exactly-once even when
        tasks are retried: only committed task output becomes visible.
        """
        if getattr(self, "_read_only", None) is not None and self.location().rstrip("/").endswith(
            self._read_only.rstrip("/").split(":", 1)[-1]
        ):
            raise ValueError(f"{self.name} still reads adopted data; publish a version before appending")
        fields = [f for f in self.schema.fields if f.name in df.columns]
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
        if len(fields) == len(self.schema.fields):
            rows.write.mode("append").insertInto(self.name)
        else:
            written = ", ".join(_quote(f.name) for f in fields)
            self.spark.sql(f"INSERT INTO {_quote(self.name)} ({written}) SELECT * FROM {{rows}}", rows=rows)
        self.spark.catalog.refreshTable(self.name)

    def drop(self) -> None:
        """Forget the catalog entry; version folders are left in place."""
        self.spark.sql(f"DROP TABLE IF EXISTS {_quote(self.name)}")
