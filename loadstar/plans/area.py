"""Loads of a whole landing area: each folder's CSV objects into the table it names.

A table's definition is all that a load needs to know: the types that fields must
convert to, the columns that may not be null, the defaults of columns that an
object leaves out, and the key, if rows replace those with the same one. An
object loads whole or not at all: one that can't be read, or names a column that
its table lacks, adds nothing.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.values import is_decimal_text, text_to_bigint, text_to_double
from loadstar.operators import merge
from loadstar.runtime import new_run_dir, unique_name
from loadstar.sinks.lake_table import LakeTable
from loadstar.sources import csv_objects
from loadstar.sources.tables import read_table

AREA = "lake://landing/"


@dataclass(frozen=True)
class Definition:
    """A table that landed objects load into: its columns with their types
    (``bigint``, ``double`` or ``string``), the key by which rows replace others
    (without one they are appended), columns that may not be null, and defaults."""

    columns: Mapping[str, str]
    key: str | None = None
    not_null: Collection[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)

    def text(self, column: str) -> Column:
        """The text of ``column`` in a parsed record: its default if the header lacks it."""
        default = F.lit(self.defaults.get(column)).cast("string")
        return F.when(F.array_contains("header", column), csv_objects.field(column)).otherwise(default)

    def value(self, column: str) -> Column:
        """The converted value of ``column``; null if it doesn't convert."""
        convert = {"bigint": text_to_bigint, "double": text_to_double, "string": lambda text: text}
        return convert[self.columns[column]](self.text(column))

    def refusal(self) -> Column:
        """The first reason why the table can't take a parsed record, else null."""
        rules = []
        for column, kind in self.columns.items():
            text = self.text(column)
            if kind == "bigint":
                rules.append((f"not_whole:{column}", text.isNotNull() & text_to_bigint(text).isNull()))
            elif kind == "double":
                rules.append((f"not_a_number:{column}", text.isNotNull() & ~is_decimal_text(text)))
        rules += [(f"null:{column}", self.text(column).isNull()) for column in self.columns if column == self.key or column in self.not_null]
        return merge.first_failed_rule(rules)


# The tables of the landing area's folders.
LANDED = {
    "orders": Definition({"order_id": "bigint", "customer": "string", "region": "string", "amount": "double", "status": "string"}),
    "people": Definition({"id": "bigint", "name": "string", "team": "string", "score": "double"}, key="id", not_null=("name",)),
    "changes": Definition({"change_id": "bigint", "order_id": "bigint", "amount": "double", "status": "string"}, key="change_id", defaults={"status": "new"}),
}


@dataclass
class AreaLoad:
    """The loaded tables by folder, the refused records, and a report per object."""

    tables: dict[str, LakeTable]
    refused: DataFrame
    report: DataFrame


def new_tables(spark: SparkSession, folder: str, definitions: Mapping[str, Definition] = LANDED) -> dict[str, LakeTable]:
    """An empty table for each definition, under ``folder``."""
    return {
        name: LakeTable.create(
            spark, unique_name(name), f"{folder}/{name}", spark.createDataFrame([], ", ".join(f"`{c}` {kind}" for c, kind in d.columns.items())).schema,
            defaults={c: f"'{value}'" for c, value in d.defaults.items()},
        )
        for name, d in definitions.items()
    }


def load_area(objects: DataFrame, tables: Mapping[str, LakeTable], folder: str, definitions: Mapping[str, Definition] = LANDED, replace: Collection[str] = ()) -> AreaLoad:
    """Load every ``.csv`` object under the folders of ``definitions`` into its table.

    Charset and delimiter are found per object, and an empty field is null. Rows
    of tables with a key apply in order of modified time, path and record, each
    replacing the row with its key. Tables in ``replace`` lose their old rows. Each
    table changes in one step, after all objects were parsed. The report has a row
    per object: ``path``, ``target``, ``n_records``, ``n_written``, ``n_refused`` and
    ``failed``. Records, refusals and report stay under ``folder``.
    """
    spark = objects.sparkSession
    target = F.regexp_extract("path", f"^{AREA}([^/]+)/", 1)
    drops = objects.where(F.col("path").endswith(".csv")).withColumn("target", target).where(F.col("target").isin(*definitions))
    csv_objects.parse_csv_objects(drops, headers=True).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed").withColumn("target", target)

    unknown = F.lit(False)
    for name, d in definitions.items():
        unknown = F.when(F.col("target") == name, F.size(F.array_except("header", F.array(*map(F.lit, d.columns)))) > 0).otherwise(unknown)
    broken = parsed.where(F.col("error").isNotNull() | ((F.col("record") == 0) & unknown)).select("path").distinct()
    broken.write.parquet(f"{folder}/failed")
    broken = spark.read.parquet(f"{folder}/failed")
    records = parsed.where("record > 0").join(broken, "path", "left_anti").join(drops.select("path", "modified_at"), "path")

    for name, d in definitions.items():
        mine = records.where(F.col("target") == name).select("path", "record", "line", "modified_at", d.refusal().alias("reason"), F.struct(*(d.value(c).alias(c) for c in d.columns)).alias("row"))
        mine.write.parquet(f"{folder}/records/target={name}")
        taken = spark.read.parquet(f"{folder}/records/target={name}").where("reason is null").select("row.*", F.col("modified_at").alias("_time"), F.col("path").alias("_path"), F.col("record").alias("_record"))
        table = tables[name]
        if d.key:
            held = table.read().limit(0) if name in replace else table.read()
            table.publish(merge.upsert(held, taken, [d.key], ["_time", "_path", "_record"], columns=list(d.columns), keys_never_null=True), not_null=[d.key, *d.not_null])
        elif name in replace:
            table.publish(taken, not_null=d.not_null)
        else:
            table.append(taken.select(*d.columns))

    judged = spark.read.schema("path string, record bigint, line bigint, reason string, target string").parquet(f"{folder}/records")
    counted = judged.groupBy("path").agg(F.count("*").alias("n_records"), F.count_if(F.col("reason").isNull()).alias("n_written"), F.count("reason").alias("n_refused"))
    zero = F.lit(0).cast("bigint")
    report = drops.select("path", "target").join(counted, "path", "left").join(broken.withColumn("failed", F.lit(True)), "path", "left").select(
        "path", "target", *(F.coalesce(c, zero).alias(c) for c in ("n_records", "n_written", "n_refused")), F.coalesce("failed", F.lit(False)).alias("failed")
    )
    report.write.parquet(f"{folder}/report")
    return AreaLoad(dict(tables), judged.where("reason is not null").drop("target"), spark.read.parquet(f"{folder}/report"))


def landing_area_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed CSV object into the table that its folder names; what was written and refused per object."""
    folder = new_run_dir(spark, "landing_area_load")
    return load_area(read_table(spark, data_dir, "landing_files"), new_tables(spark, f"{folder}/tables"), folder).report
