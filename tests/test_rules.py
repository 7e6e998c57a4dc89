"""Statement audit and error classification rules, on rows built here."""

import pytest
from pyspark.sql import functions as F

from loadstar.functions import errors, statements
from loadstar.plans import logs


def _audit(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, connection string, sql string, n_params int")
    return {r["id"]: r for r in logs.audited_statements(df).collect()}


def test_statement_findings(spark):
    # Made-up statements for the test, string-built ones included on purpose.
    got = _audit(
        spark,
        [
            (1, "c", "SELECT * FROM t WHERE id = 'abc'", 0),
            (2, "c", "SELECT * FROM t WHERE id = {}", 0),
            (3, "c", "SELECT * FROM t WHERE id = ?", 1),
            (4, "c", "CREATE TABLE t (s TEXT DEFAULT 'x')", 0),
            (5, "c", "  \n  select * from t where name LIKE  ( 'a%'", None),
            (6, "c", "", 0),
            (7, "c", "SELECT * FROM t WHERE note = {note_1}", 0),
            (8, "c", "SELECT * FROM t WHERE id = 5", 0),
            (9, "c", "select 'x' inside from t", 0),
            (10, "c", "WITH x AS (SELECT 1) SELECT * FROM x WHERE a IN ('p')", 0),
        ],
    )
    assert (got[1]["flagged"], got[1]["reason"]) == (True, "literal")
    assert got[2]["reason"] == "braces"
    assert got[3]["reason"] is None and got[4]["reason"] is None and got[6]["reason"] is None
    assert got[5]["reason"] == "literal" and got[5]["returns_rows"]
    assert got[7]["reason"] == "braces"
    assert got[8]["reason"] is None
    assert got[9]["reason"] is None
    assert got[10]["reason"] == "literal" and got[10]["returns_rows"]
    assert got[4]["returns_rows"] is False


def test_snippet_is_one_line_and_cut(spark):
    long_sql = "SELECT\n\t" + ", ".join(f"col_{i}" for i in range(100)) + "  FROM t  "
    got = _audit(spark, [(1, "c", long_sql, 0), (2, "c", "  a \n  b  ", 0)])
    snip = got[1]["snippet"]
    assert len(snip) == 160 and snip.endswith("...") and "\n" not in snip
    assert snip.startswith("SELECT col_0, col_1")
    assert got[2]["snippet"] == "a b"


def test_first_word(spark):
    df = spark.createDataFrame([("  \n Select 1",), ("",), ("EXPLAIN x",)], "sql string")
    got = [r[0] for r in df.select(statements.first_word("sql")).collect()]
    assert got == ["select", "", "explain"]


ERR = "backend string, error_type string, sqlstate string, code string, message string"


def _classify(spark, rows, **kw):
    df = spark.createDataFrame(rows, ERR)
    return [(r["retryable"], r["rule"]) for r in errors.with_verdict(df, **kw).collect()]


def test_retryable_cases(spark):
    # Made-up error rows for the test.
    got = _classify(
        spark,
        [
            (None, "ConnectionResetError", None, None, "connection reset by peer"),
            (None, "DatabaseError", "40001", None, "could not serialize access"),
            ("sqlite", "OperationalError", None, None, "database is locked"),
            ("mysql", "OperationalError", None, "2006", "MySQL server has gone away"),
            ("oracle", "DatabaseError", None, "ORA-12541", "ORA-12541: TNS:no listener"),
            ("snowflake", "OperationalError", None, "250001", "Could not connect"),
            ("adls", "HttpResponseError", None, "503", "Server busy"),
            ("postgres", "DatabaseError", "hy000", None, "General error"),
        ],
    )
    assert [g[0] for g in got] == [True] * 8


def test_permanent_cases(spark):
    # Made-up error rows for the test.
    got = _classify(
        spark,
        [
            (None, "ProgrammingError", None, None, "syntax error at or near TIMEOUT"),
            (None, "IntegrityError", None, None, "UNIQUE constraint failed: people.id"),
            ("postgres", "IntegrityError", "23505", None, "duplicate key value"),
            (None, "RuntimeError", None, None, "something odd happened"),
            ("mysql", "OperationalError", "HY000", "1062", "Duplicate entry"),
            (None, "ValueError", None, None, "connection timeout while parsing"),
            ("oracle", "DatabaseError", None, "ORA-00942", "table or view does not exist"),
            ("adls", "ClientAuthenticationError", None, "401", "auth"),
        ],
    )
    assert [g[0] for g in got] == [False] * 8
    assert got[5][1] == "never_retry_type"


def test_caller_lists_override_generic_rules(spark):
    rows = [(None, "CustomDriverError", None, None, "weird")]
    assert _classify(spark, rows, retry_on=["CustomDriverError"]) == [(True, "retry_on_type")]
    rows = [(None, "TimeoutError", None, None, "timed out")]
    assert _classify(spark, rows, never_retry=["TimeoutError"]) == [(False, "never_retry_type")]


@pytest.mark.parametrize(
    "state,expected", [("08006", True), ("40p01", True), ("53999", True), ("23505", False), ("", None), (None, None)]
)
def test_sqlstate_transient(spark, state, expected):
    df = spark.createDataFrame([(state,)], "s string")
    assert df.select(errors.sqlstate_is_transient(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize(
    "sql, n_params, reason, returns_rows",
    [
        # Made-up statements, each with the finding a reader would expect.
        ("select a from t where b <= '2026-01-01'", 0, "literal", True),
        ("delete from t where b ilike 'x%'", None, "literal", False),
        ("update t set a = 1 where b in('x')", 0, "literal", False),
        ("update t set a = 1 where begin 'x'", 0, None, False),
        ("select a from {table} where b = 'x'", 0, "braces", True),
        ("select a from {table}", 2, None, True),
        ("select '{a b}' from t", 0, None, True),
        ("Set search_path = 'x'", 0, None, False),
        ("show tables", 0, None, True),
        ("\t\n", 0, None, False),
    ],
)
def test_one_statement(spark, sql, n_params, reason, returns_rows):
    row = _audit(spark, [(1, "c", sql, n_params)])[1]
    assert (row["flagged"], row["reason"], row["returns_rows"]) == (reason is not None, reason, returns_rows)


def test_error_verdicts(spark):
    # Made-up errors: backend, type, SQLSTATE, vendor code, message, worth retrying.
    cases = [
        ("mysql", "OperationalError", None, "1205", "lock wait", True),
        ("mysql", "OperationalError", None, "1213", "", True),
        ("mariadb", "OperationalError", None, "1062", "", False),
        ("mysql", "DatabaseError", None, "2013", "", True),
        ("postgres", "DatabaseError", "40P01", None, "", True),
        ("postgresql", "OperationalError", "23505", None, "", False),
        ("postgres", "DatabaseError", "57p01", None, "", True),
        ("oracle", "DatabaseError", None, "ORA-00060", "", True),
        ("oracle", "DatabaseError", None, None, "ORA-00942: table or view", False),
        ("oracle", "DatabaseError", None, "12541", "", True),
        ("snowflake", "ProgrammingError", None, "002003", "", False),
        ("snowflake", "DatabaseError", None, "250001", "", True),
        ("snowflake", "ProgrammingError", None, None, "Token has EXPIRED", True),
        ("azure_blob", "HttpResponseError", None, "503", "", True),
        ("adls", "HttpResponseError", None, "404", "", False),
        ("sqlite", "OperationalError", None, None, "database is locked", True),
        ("sqlite", "IntegrityError", None, None, "busy", False),
        (None, "RuntimeError", "08006", None, "", True),
        (None, "RuntimeError", None, None, "permission denied, try again", False),
        (None, "RuntimeError", None, None, "Connection RESET by peer", True),
        (None, "TimeoutError", None, None, "", True),
        (None, "ValueError", "08006", None, "timeout", False),
        (None, "ModuleNotFoundError", None, None, "", False),
        (None, "RuntimeError", None, None, "no idea", False),
    ]
    df = spark.createDataFrame([(i, *c[:5]) for i, c in enumerate(cases)], "id int, backend string, error_type string, sqlstate string, code string, message string")
    got = {r["id"]: r["retryable"] for r in errors.with_verdict(df).collect()}
    assert {i: c for i, c in enumerate(cases) if got[i] != c[5]} == {}
