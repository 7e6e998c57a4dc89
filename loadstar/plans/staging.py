"""Bulk loads of staged rows into ``people(id, name, team, score)``.

A staged row is either a dict row (``keys`` holds its column names, ``vals``
the values in that order) or a positional row (``keys`` is null and ``vals``
holds id, name, team, score). Rows of a load are ordered by ``row_index`` and
committed in chunks of ``chunk_size`` rows: chunk ``c`` holds row indexes
``c * chunk_size`` to ``(c + 1) * chunk_size - 1``.

Every check is a column expression or a keyed aggregation per load, so loads
are processed in parallel and no load is gathered into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.functions.values import is_integer_text, is_decimal_text, text_to_bigint, text_to_double
from loadstar.operators.joins import join_small, small_side
from loadstar.runtime import new_run_dir, unique_name
from loadstar.sinks.lake_table import LakeTable
from loadstar.sources.tables import read_table

PEOPLE_COLUMNS = ["id", "name", "team", "score"]
PEOPLE_SCHEMA = "id bigint, name string, team string, score double"


def _is_dict_row() -> Column:
    return F.col("keys").isNotNull()


def raw_value(name: str, position: int) -> Column:
    """The text of column ``name``: by key for dict rows, by 0-based position otherwise.

    A missing key or position gives null; extra keys and values are ignored.
    """
    by_key = F.get(F.col("vals"), F.array_position(F.col("keys"), F.lit(name)).cast("int") - 1)
    by_pos = F.get(F.col("vals"), F.lit(position))
    return F.when(_is_dict_row(), by_key).otherwise(by_pos)


def conform_people(staged: DataFrame) -> DataFrame:
    """Staged rows aligned to the people table's columns and cast to its types.

    id and score become null when their trimmed text is not an integer or a
    number; name and team keep their text exactly.
    """
    return staged.select(
        "load_id",
        "row_index",
        text_to_bigint(raw_value("id", 0)).alias("id"),
        raw_value("name", 1).alias("name"),
        raw_value("team", 2).alias("team"),
        text_to_double(raw_value("score", 3), allow_exponent=True).alias("score"),
    )


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows aligned to people(id, name, team, score) by name or position."""
    return conform_people(read_table(spark, data_dir, "staged_rows"))


def shape_reason(required=PEOPLE_COLUMNS) -> Column:
    """Why a row has the wrong shape: 'missing:<first absent name>' for a dict
    row, 'width:<count>' for a positional row without exactly 4 values."""
    missing = F.lit(None).cast("string")
    for name in reversed(required):
        missing = F.when(~F.array_contains(F.col("keys"), F.lit(name)), F.lit(f"missing:{name}")).otherwise(missing)
    width = F.when(
        F.size("vals") != len(required), F.concat(F.lit("width:"), F.size("vals").cast("string"))
    )
    return F.when(_is_dict_row(), missing).otherwise(width)


def shape_rejects(staged: DataFrame) -> DataFrame:
    """Rows lacking a required column or with the wrong width."""
    return (
        staged.select("load_id", "row_index", shape_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with a missing required column or the wrong width."""
    return shape_rejects(read_table(spark, data_dir, "staged_rows"))


def _first_index_per_id(rows: DataFrame) -> DataFrame:
    """For each (load, id) held by more than one row, the smallest row_index.

    An aggregate, not a window: partial aggregation keeps a repeated id to one
    row per map task. Only repeated ids are kept, so the result is usually
    small, and adaptive execution broadcasts it when joined back once its
    measured size allows; otherwise the shuffle join is split if an id is
    skewed.
    """
    firsts = (
        rows.filter(F.col("id").isNotNull())
        .groupBy("load_id", "id")
        .agg(F.count(F.lit(1)).alias("__n"), F.min("row_index").alias("__first_index"))
        .filter(F.col("__n") > 1)
        .drop("__n")
    )
    return firsts


def constraint_violations(staged: DataFrame) -> DataFrame:
    """One row per (staged row, broken rule) of the people table.

    Rules: 'not_null:id', 'not_null:name', and 'duplicate:id' for an id seen at
    a smaller row_index of the same load.
    """
    people = conform_people(staged)
    firsts = _first_index_per_id(people)
    tagged = people.join(firsts, ["load_id", "id"], "left")
    rules = F.array(
        F.when(F.col("id").isNull(), F.lit("not_null:id")),
        F.when(F.col("name").isNull(), F.lit("not_null:name")),
        F.when(F.col("row_index") > F.col("__first_index"), F.lit("duplicate:id")),
    )
    return tagged.select("load_id", "row_index", F.explode(F.array_compact(rules)).alias("rule"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows that people's primary key or NOT NULL rules would refuse."""
    return constraint_violations(read_table(spark, data_dir, "staged_rows"))


def chunk_ids(staged: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Number each staged row's chunk: floor(row_index / chunk_size)."""
    if chunk_size < 1:
        raise ValueError("chunk size must be at least 1")
    return staged.select(
        "load_id", "row_index", F.floor(F.col("row_index") / F.lit(chunk_size)).cast("bigint").alias("chunk_id")
    )


def assign_chunks(spark: SparkSession, data_dir: str, chunk_size: int = 1000) -> DataFrame:
    """Chunk number of every staged row, chunks of 1,000 consecutive rows per load."""
    return chunk_ids(read_table(spark, data_dir, "staged_rows"), chunk_size)


def progress_per_chunk(staged: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Per load and chunk: rows in the chunk and rows so far, like a load's progress.

    Rows are counted per chunk first, so the running window sees one row per
    chunk, partitioned by load.
    """
    per_chunk = chunk_ids(staged, chunk_size).groupBy("load_id", "chunk_id").agg(
        F.count(F.lit(1)).alias("rows_in_chunk")
    )
    running = Window.partitionBy("load_id").orderBy("chunk_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_chunk.withColumn("rows_so_far", F.sum("rows_in_chunk").over(running))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per chunk and running totals per load, chunks of 1,000."""
    return progress_per_chunk(read_table(spark, data_dir, "staged_rows"))


LOAD_REPORT_SQL = """
WITH c AS (SELECT load_id, CAST(floor(row_index / 1000) AS BIGINT) AS chunk_id, count(*) AS rows_in_chunk
           FROM staged_rows GROUP BY 1, 2)
SELECT load_id, chunk_id, rows_in_chunk,
       sum(rows_in_chunk) OVER (PARTITION BY load_id ORDER BY chunk_id) AS rows_so_far
FROM c
"""


def judged_rows(staged: DataFrame) -> DataFrame:
    """Every staged row with its conformed values and the reason it is bad (or null).

    A row is bad when its shape is wrong, its name is null, its id is not an
    integer, its score is not a number, or its id repeats that of an earlier
    good row of the load. Only the first otherwise-good row of an id is good,
    so the duplicate rule needs one aggregate per (load, id).
    """
    raw_id, raw_score = raw_value("id", 0), raw_value("score", 3)
    basic = staged.select(
        "load_id",
        "row_index",
        text_to_bigint(raw_id).alias("id"),
        raw_value("name", 1).alias("name"),
        raw_value("team", 2).alias("team"),
        text_to_double(raw_score, allow_exponent=True).alias("score"),
        F.coalesce(
            shape_reason(),
            F.when(raw_value("name", 1).isNull(), F.lit("not_null:name")),
            F.when(raw_id.isNull() | ~is_integer_text(raw_id), F.lit("bad_id")),
            F.when(raw_score.isNotNull() & ~is_decimal_text(raw_score, allow_exponent=True), F.lit("bad_score")),
            F.when(text_to_bigint(raw_id).isNull(), F.lit("bad_id")),
        ).alias("reason"),
    )
    firsts = _first_index_per_id(basic.filter(F.col("reason").isNull()))
    return basic.join(firsts, ["load_id", "id"], "left").withColumn(
        "reason",
        F.coalesce(
            F.col("reason"), F.when(F.col("row_index") > F.col("__first_index"), F.lit("duplicate:id"))
        ),
    ).drop("__first_index")


@dataclass
class LoadRun:
    """Per-load outcome of a chunked load, and the table the good rows went to."""

    report: DataFrame
    people: DataFrame
    quarantine: DataFrame | None = None
    attempts: DataFrame | None = None


def _people_table(spark: SparkSession, run_dir: str) -> LakeTable:
    schema = spark.createDataFrame([], PEOPLE_SCHEMA).schema
    return LakeTable.create(spark, unique_name("people"), f"{run_dir}/people", schema)


def resumable_load(staged: DataFrame, run_dir: str, chunk_size: int = 1000) -> LoadRun:
    """Load each staged load in chunks, stopping at the chunk of its first bad row.

    Whole chunks before that chunk are written; the report gives, per load,
    rows and chunks written, the first bad row, where to resume and why.
    """
    spark = staged.sparkSession
    judged = judged_rows(staged).withColumn("chunk_id", F.floor(F.col("row_index") / F.lit(chunk_size)))
    judged_path = f"{run_dir}/judged"
    judged.write.parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    first_bad_path = f"{run_dir}/first_bad"
    (
        judged.filter(F.col("reason").isNotNull())
        .groupBy("load_id")
        .agg(F.min_by(F.struct("row_index", "reason"), F.col("row_index")).alias("bad"))
        .write.parquet(first_bad_path)
    )
    # One row per load: broadcast when the number of loads is small, so a
    # load holding most rows does not become one skewed join partition.
    first_bad = spark.read.parquet(first_bad_path)
    tagged = join_small(judged, first_bad, "load_id", "left").withColumn(
        "__stop_chunk", F.floor(F.col("bad.row_index") / F.lit(chunk_size))
    )
    written = F.col("__stop_chunk").isNull() | (F.col("chunk_id") < F.col("__stop_chunk"))
    people = _people_table(spark, run_dir)
    people.append(tagged.filter(written).select(*PEOPLE_COLUMNS))
    report = tagged.groupBy("load_id").agg(
        F.count_if(written).alias("rows_written"),
        F.count_distinct(F.when(written, F.col("chunk_id"))).cast("int").alias("chunks_written"),
        F.first("bad.row_index").alias("first_bad_row"),
        F.min(F.when(~written, F.col("row_index"))).alias("resume_row"),
        F.first("bad.reason").alias("reason"),
    )
    report_path = f"{run_dir}/report"
    report.write.parquet(report_path)
    return LoadRun(spark.read.parquet(report_path), people.read())


def remaining_rows(staged: DataFrame, report: DataFrame) -> DataFrame:
    """The staged rows a resumable load did not write: each load's rows from
    its resume row on (none for loads written completely)."""
    resume = report.select("load_id", "resume_row").filter(F.col("resume_row").isNotNull())
    # One row per load: broadcast after a size check.
    return (
        staged.join(small_side(resume), "load_id")
        .filter(F.col("row_index") >= F.col("resume_row"))
        .drop("resume_row")
    )


def resumable_bulk_load(spark: SparkSession, data_dir: str, chunk_size: int = 1000) -> DataFrame:
    """Load each staged load in chunks of 1,000 up to its first bad row; report resume points."""
    run_dir = new_run_dir(spark, "resumable_bulk_load")
    return resumable_load(read_table(spark, data_dir, "staged_rows"), run_dir, chunk_size).report


def load_to_completion(staged: DataFrame, run_dir: str, chunk_size: int = 1000) -> LoadRun:
    """Load each staged load to the end by repeated resumable attempts.

    An attempt writes whole chunks up to the chunk of the first bad row,
    quarantines that row and resumes at the start of its chunk. Rows left
    before a bad row in its chunk are retried, so in the end every good row is
    written and every bad row is quarantined, one per attempt. The attempts
    are therefore known without running them one by one: attempt ``k`` starts
    at the chunk of the ``(k-1)``-th bad row, and one more attempt runs when
    rows remain after the last quarantined one.
    """
    spark = staged.sparkSession
    judged = judged_rows(staged).withColumn("chunk_id", F.floor(F.col("row_index") / F.lit(chunk_size)))
    judged_path = f"{run_dir}/judged"
    judged.write.parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    bad = judged.filter(F.col("reason").isNotNull())
    quarantine_path = f"{run_dir}/quarantine"
    bad.select("load_id", "row_index", "reason").write.parquet(quarantine_path)

    people = _people_table(spark, run_dir)
    people.append(judged.filter(F.col("reason").isNull()).select(*PEOPLE_COLUMNS))

    per_bad = Window.partitionBy("load_id").orderBy("row_index")
    attempts = bad.select(
        "load_id",
        F.row_number().over(per_bad).alias("attempt"),
        F.coalesce(F.lag(F.col("chunk_id") * chunk_size).over(per_bad), F.lit(0)).alias("start_row"),
        F.col("row_index").alias("quarantined_row"),
        "reason",
    )
    attempts_path = f"{run_dir}/attempts"
    attempts.write.parquet(attempts_path)

    last_bad_path = f"{run_dir}/last_bad_chunk"
    bad.groupBy("load_id").agg(F.max("chunk_id").alias("__last_bad_chunk")).write.parquet(last_bad_path)
    last_bad_chunk = spark.read.parquet(last_bad_path)
    summary = (
        join_small(judged, last_bad_chunk, "load_id", "left")
        .groupBy("load_id")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
            F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined"),
            F.count_if(
                F.col("reason").isNull()
                & (F.col("__last_bad_chunk").isNull() | (F.col("chunk_id") >= F.col("__last_bad_chunk")))
            ).alias("__left_after_last"),
        )
        .select(
            "load_id",
            "rows_loaded",
            "rows_quarantined",
            F.greatest(
                F.lit(1), F.col("rows_quarantined") + F.when(F.col("__left_after_last") > 0, 1).otherwise(0)
            ).cast("int").alias("attempts"),
        )
    )
    report_path = f"{run_dir}/report"
    summary.write.parquet(report_path)
    return LoadRun(
        spark.read.parquet(report_path),
        people.read(),
        spark.read.parquet(quarantine_path),
        spark.read.parquet(attempts_path),
    )


def resume_until_complete(spark: SparkSession, data_dir: str, chunk_size: int = 1000) -> DataFrame:
    """Load each staged load to completion, quarantining one bad row per attempt."""
    run_dir = new_run_dir(spark, "resume_until_complete")
    return load_to_completion(read_table(spark, data_dir, "staged_rows"), run_dir, chunk_size).report
