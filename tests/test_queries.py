"""Registered queries: parameters, empty inputs, error bounds and the
statement-kind rules, checked against brute force on the test tables."""

import pyarrow.parquet as pq
import pytest

from conftest import duck_rows
from helpers import assert_same_rows
from loadstar.plans import changes, exports, logs, orders
from loadstar.sources.tables import read_table


def test_copy_stage_lines(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{folder}"
        kept, _ = exports.staged_lines(read_table(spark, data_dir, "source_orders"))
        assert_same_rows(kept.collect(), duck_rows(data_dir, exports.COPY_STAGE_SQL, ["source_orders"]))


def test_copy_stage_rejects_marker_collisions(spark):
    src = spark.createDataFrame(
        [(1, "\\N", "EMEA", 5, "new"), (2, "", "AMER", None, None), (3, 'a,"b"', "x\ny", 7, "s")],
        "order_id bigint, customer string, region string, amount_cents bigint, status string",
    )
    kept, rejected = exports.staged_lines(src)
    lines = {(r["dialect"], r["order_id"]): r["line"] for r in kept.collect()}
    assert ("postgres", 1) not in lines and ("snowflake", 1) in lines
    assert ("snowflake", 2) not in lines and lines[("mysql", 2)] == "2,,AMER,\\N,\\N"
    assert lines[("postgres", 3)] == '3,"a,""b""","x\ny",7,s'
    assert sorted((r["dialect"], r["order_id"]) for r in rejected.collect()) == [
        ("mysql", 1), ("postgres", 1), ("snowflake", 2)
    ]


def test_bound_query_positional_equals_named(spark, sf):
    src = read_table(spark, sf, "source_orders")
    named = orders.sql_query(spark, sf).collect()
    positional = orders.run_bound_query(spark, orders.ORDERS_IN_REGION_ABOVE_POSITIONAL, ["EMEA", 10000], source_orders=src)
    assert_same_rows(named, positional.collect())


def test_first_row_scalar_and_none(spark, sf):
    src = read_table(spark, sf, "source_orders")
    assert orders.first_value(orders.earliest_order(src, "no-such-customer")) is None
    assert orders.first_value(orders.earliest_order(src)) is not None


def test_sort_limit_zero_and_empty_aggregate(spark, sf):
    co = read_table(spark, sf, "clean_orders")
    assert orders.largest_orders(co, n=0).count() == 0
    with pytest.raises(ValueError):
        orders.largest_orders(co, n=-1)
    row = orders.amount_summary(co.limit(0)).first()
    assert (row["n_orders"], row["total"], row["max_amount"], row["mean_amount"]) == (0, None, None, None)


def test_approx_distinct_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r["batch_id"]: r["approx_orders"] for r in changes.approx_distinct_keys_per_batch(spark, data_dir).collect()}
    exact = dict(duck_rows(data_dir, "SELECT batch_id, count(DISTINCT order_id) FROM order_changes GROUP BY 1", ["order_changes"]))
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.05 * n


def _first_word(sql):
    return sql.split(None, 1)[0].lower() if sql.strip() else ""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statement_kinds_match_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    log = pq.read_table(f"{data_dir}/query_log.parquet").to_pylist()
    conns = {r["name"]: r["backend"] for r in pq.read_table(f"{data_dir}/connections.parquet").to_pylist()}
    expected = {}
    for r in log:
        key = (r["connection"], conns.get(r["connection"]), _first_word(r["sql"]))
        expected[key] = expected.get(key, 0) + 1
    rows_words = {"select", "with", "show", "describe", "desc", "explain", "pragma", "values"}
    got = logs.statement_kind_summary(spark, data_dir).collect()
    assert {(r["connection"], r["backend"], r["first_word"]): r["n_statements"] for r in got} == expected
    assert all(r["returns_rows"] == (r["first_word"] in rows_words) for r in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unsafe_summary_matches_audit(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    audit = {r["id"]: r["reason"] for r in logs.audit_sql(spark, data_dir).collect()}
    log = pq.read_table(f"{data_dir}/query_log.parquet").to_pylist()
    expected = {}
    for r in log:
        key = (r["connection"], r["logged_at"].strftime("%Y-%m"))
        n, b, lit = expected.get(key, (0, 0, 0))
        reason = audit[r["id"]]
        expected[key] = (n + 1, b + (reason == "braces"), lit + (reason == "literal"))
    got = {(r["connection"], r["month"]): (r["n_statements"], r["n_braces"], r["n_literal"]) for r in
           logs.unsafe_sql_summary(spark, data_dir).collect()}
    assert got == expected


def test_statement_objects_hold_statements_in_id_order(spark, data_root):
    import tempfile

    from loadstar.plans import objects
    from loadstar.sinks.objects import ObjectStore

    data_dir = f"{data_root}/odd"
    store = ObjectStore(tempfile.mkdtemp(prefix="sqlstore-"))
    report = objects.statements_per_connection(read_table(spark, data_dir, "query_log").repartition(5), store)
    back = {r["path"]: bytes(r["content"]) for r in store.read(report.select("path")).collect()}
    log = sorted(pq.read_table(f"{data_dir}/query_log.parquet").to_pylist(), key=lambda r: r["id"])
    expected = {}
    for r in log:
        key = f"lake://audit/sql/{r['connection']}.sql"
        expected[key] = expected.get(key, b"") + (r["sql"] + ";\n").encode("utf-8")
    assert back == expected
    assert {r["path"]: r["n_bytes"] for r in report.collect()} == {k: len(v) for k, v in expected.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_connection_health_adds_up(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    audit = logs.audit_sql(spark, data_dir).collect()
    errs = logs.classify_errors(spark, data_dir).collect()
    conns = {r["name"]: r["backend"] for r in pq.read_table(f"{data_dir}/connections.parquet").to_pylist()}
    canon = {"postgresql": "postgres", "mariadb": "mysql", "azure_blob": "adls"}
    expected = {}
    for r in audit:
        e = expected.setdefault(r["connection"], [0, 0, 0, 0])
        e[0] += 1
        e[1] += r["flagged"]
    for r in errs:
        e = expected.setdefault(r["connection"], [0, 0, 0, 0])
        e[2] += 1
        e[3] += r["retryable"]
    rows = [
        (c, canon.get(conns.get(c), conns.get(c)), *v, (v[3] / v[2]) if v[2] else None) for c, v in expected.items()
    ]
    assert_same_rows(logs.connection_health(spark, data_dir).collect(), rows)


def test_quantiles_within_rank_error_on_clean_orders(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = pq.read_table(f"{data_dir}/clean_orders.parquet", columns=["region", "amount"]).to_pylist()
    by_region = {}
    for r in rows:
        by_region.setdefault(r["region"], []).append(r["amount"])
    for r in orders.approx_amount_quantiles(spark, data_dir).collect():
        values = sorted(by_region[r["region"]])
        n = len(values)
        assert r["n_orders"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            assert ranks and any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)
