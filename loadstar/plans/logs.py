"""Jobs over the statement log (``query_log``) and the error log (``error_log``).

Statements are judged with the column rules of
:mod:`loadstar.functions.statements`, errors with those of
:mod:`loadstar.functions.errors`. The connection table is small, but its size
is checked before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions import errors, statements
from loadstar.operators.joins import join_small
from loadstar.operators.ordered import latest_before
from loadstar.sources.tables import read_table


def audited_statements(log: DataFrame) -> DataFrame:
    """Per statement: flagged, the reason, whether it returns rows, and a snippet."""
    judged = log.withColumn("__word", statements.first_word("sql")).withColumn(
        "reason", statements.unsafe_reason("sql", "n_params", "__word")
    )
    return judged.select(
        "id",
        "connection",
        F.col("reason").isNotNull().alias("flagged"),
        "reason",
        statements.returns_rows(word="__word").alias("returns_rows"),
        statements.snippet("sql").alias("snippet"),
    )


def audit_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag string-built statements, say which return rows, and give a 160-character snippet."""
    return audited_statements(read_table(spark, data_dir, "query_log"))


def unsafe_by_month(log: DataFrame) -> DataFrame:
    """Per connection and month: statements, braces and literal findings, flagged share."""
    reason = statements.unsafe_reason("sql", "n_params")
    return (
        log.select("connection", F.date_format("logged_at", "yyyy-MM").alias("month"), reason.alias("reason"))
        .groupBy("connection", "month")
        .agg(
            F.count(F.lit(1)).alias("n_statements"),
            F.count_if(F.col("reason") == "braces").alias("n_braces"),
            F.count_if(F.col("reason") == "literal").alias("n_literal"),
        )
        .withColumn("flagged_share", (F.col("n_braces") + F.col("n_literal")) / F.col("n_statements"))
    )


def unsafe_sql_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection and month, how many statements look string-built, by finding."""
    return unsafe_by_month(read_table(spark, data_dir, "query_log"))


def statement_kinds(log: DataFrame, connections: DataFrame) -> DataFrame:
    """Per connection, backend and first word: statements and whether they return rows."""
    conns = connections.select(F.col("name").alias("connection"), "backend")
    judged = log.select(
        "connection",
        statements.first_word("sql").alias("first_word"),
    )
    counted = judged.groupBy("connection", "first_word").agg(F.count(F.lit(1)).alias("n_statements"))
    return join_small(counted, conns, "connection", "left").select(
        "connection",
        "backend",
        "first_word",
        "n_statements",
        F.col("first_word").isin(*statements.ROW_RETURNING_WORDS).alias("returns_rows"),
    )


def statement_kind_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection, statements by lower-cased first word and whether they return rows."""
    return statement_kinds(read_table(spark, data_dir, "query_log"), read_table(spark, data_dir, "connections"))


def transient_flags(errors_log: DataFrame) -> DataFrame:
    """Per error: the stored SQLSTATE and whether it marks a transient failure."""
    return errors_log.select("id", "sqlstate", errors.sqlstate_is_transient("sqlstate").alias("transient"))


def sqlstate_transient_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors whose SQLSTATE says the failure is transient and worth retrying."""
    return transient_flags(read_table(spark, data_dir, "error_log"))


SQLSTATE_TRANSIENT_FLAGS_SQL = """
SELECT id, sqlstate,
  CASE WHEN sqlstate IS NULL OR sqlstate = '' THEN NULL
       WHEN upper(sqlstate) IN ('08000','08001','08003','08004','08006','08007','08S01','40001','40003',
            '40P01','53000','53100','53200','53300','57P01','57P02','57P03','55P03','HY000') THEN true
       WHEN substr(upper(sqlstate), 1, 2) IN ('08','40','53') THEN true
       ELSE false END AS transient
FROM error_log
"""


def classified_errors(errors_log: DataFrame, connections: DataFrame, retry_on=(), never_retry=()) -> DataFrame:
    """Each error with its connection's backend, a verdict and the deciding rule."""
    conns = connections.select(F.col("name").alias("connection"), "backend")
    with_backend = join_small(errors_log, conns, "connection", "left").withColumn(
        "backend", errors.canonical_backend("backend")
    )
    judged = errors.with_verdict(with_backend, retry_on=retry_on, never_retry=never_retry)
    return judged.select(
        "id", "connection", "backend", "error_type", "sqlstate", "code", "occurred_at", "retryable", "rule"
    )


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each logged error retryable or permanent, with the rule that decided."""
    return classified_errors(read_table(spark, data_dir, "error_log"), read_table(spark, data_dir, "connections"))


def verdicts_per_day(classified: DataFrame) -> DataFrame:
    """Per connection, backend and day: errors, retryable and permanent counts."""
    return classified.groupBy("connection", "backend", F.to_date("occurred_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_errors"),
        F.count_if(F.col("retryable")).alias("n_retryable"),
        F.count_if(~F.col("retryable")).alias("n_permanent"),
    )


def error_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection, backend and day, counts of retryable and permanent errors."""
    return verdicts_per_day(classify_errors(spark, data_dir))


def health_per_connection(log: DataFrame, errors_log: DataFrame, connections: DataFrame) -> DataFrame:
    """Per connection: statements, string-built ones, errors and the share of
    errors worth retrying, next to its backend.

    Both logs are aggregated per connection before they meet, so the join
    carries one row per connection and side; a connection that appears in
    only one log still gets a row.
    """
    statements_side = audited_statements(log).groupBy("connection").agg(
        F.count(F.lit(1)).alias("n_statements"), F.count_if("flagged").alias("n_flagged")
    )
    errors_side = classified_errors(errors_log, connections).groupBy("connection").agg(
        F.count(F.lit(1)).alias("n_errors"), F.count_if("retryable").alias("n_retryable")
    )
    conns = connections.select(F.col("name").alias("connection"), errors.canonical_backend("backend").alias("backend"))
    both = statements_side.join(errors_side, "connection", "full_outer")
    zero = F.lit(0).cast("bigint")
    return join_small(both, conns, "connection", "left").select(
        "connection",
        "backend",
        F.coalesce("n_statements", zero).alias("n_statements"),
        F.coalesce("n_flagged", zero).alias("n_flagged"),
        F.coalesce("n_errors", zero).alias("n_errors"),
        F.coalesce("n_retryable", zero).alias("n_retryable"),
        F.when(F.col("n_errors") > 0, F.col("n_retryable") / F.col("n_errors")).alias("retryable_share"),
    )


def connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection: statements, string-built statements, errors and retryable share."""
    return health_per_connection(
        read_table(spark, data_dir, "query_log"),
        read_table(spark, data_dir, "error_log"),
        read_table(spark, data_dir, "connections"),
    )


def templates_per_connection(log: DataFrame) -> DataFrame:
    """Per connection and template of statements: how many there are, how many had
    no bound values, how many different texts they were, and when the first and last came.

    Equal texts are counted first, so each is turned into its template once.
    """
    unbound = F.coalesce("n_params", F.lit(0)) == 0
    texts = log.where(~statements.is_blank("sql")).groupBy("connection", "sql").agg(
        F.count("*").alias("n"), F.count_if(unbound).alias("n_unbound"), F.min("logged_at").alias("first"), F.max("logged_at").alias("last")
    )
    return texts.groupBy("connection", statements.template("sql").alias("template")).agg(
        F.sum("n").alias("n_statements"), F.sum("n_unbound").alias("n_unbound"), F.count("*").alias("n_texts"), F.min("first").alias("first_logged_at"), F.max("last").alias("last_logged_at")
    )


def statement_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The templates that each connection's statements share; the most used unbound ones should take bound values."""
    return templates_per_connection(read_table(spark, data_dir, "query_log"))


def statements_before_errors(errors_log: DataFrame, log: DataFrame) -> DataFrame:
    """Each error with the statement last sent through its connection, and how many seconds before."""
    found = latest_before(errors_log, log, "connection", ("id", "occurred_at"), ("id", "logged_at"))
    # Only ids were sorted; the long statements join at the end.
    sent = found.where("state_id is not null").join(log.select(F.col("id").alias("state_id"), "sql", "logged_at"), "state_id")
    micros = F.unix_micros(F.col("occurred_at").cast("timestamp")) - F.unix_micros(F.col("logged_at").cast("timestamp"))
    return errors_log.join(sent, F.col("id") == F.col("event_id"), "left").select(
        F.col("id").alias("error_id"), "connection", "error_type", "occurred_at", F.col("state_id").alias("statement_id"), "sql", (micros / 1_000_000).alias("lag_seconds")
    )


def error_statement_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each logged error, the statement last sent through the same connection."""
    return statements_before_errors(read_table(spark, data_dir, "error_log"), read_table(spark, data_dir, "query_log"))


ERROR_STATEMENT_TRACE_SQL = """
WITH last AS (SELECT connection, logged_at, max_by({'id': id, 'sql': sql}, id) AS statement FROM query_log GROUP BY ALL)
SELECT e.id AS error_id, e.connection, error_type, occurred_at, statement.id AS statement_id, statement.sql AS sql,
       (epoch_us(occurred_at) - epoch_us(logged_at)) / 1e6 AS lag_seconds
FROM error_log e ASOF LEFT JOIN last l ON e.connection = l.connection AND e.occurred_at >= l.logged_at
"""
