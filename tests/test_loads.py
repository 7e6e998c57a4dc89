"""Loads from table definitions: landed objects, missing orders, chunked master data and verified batches."""

import csv
import glob
import io
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import duck_rows
from helpers import assert_same_rows
from loadstar.plans import area, copies, exports, logs, merges, releases
from loadstar.runtime import checkpoint_root, local_path, new_run_dir
from loadstar.sources.tables import read_table
from loadstar.streaming.jobs import ORDER_POSITION, order_table, orders_with_positions

NUMBER = re.compile(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *")
WHOLE = re.compile(r" *[+-]?[0-9]+ *")


def judged(path, content, content_type):
    """What a load should report of an object: records, written, refused, failed."""
    folder = path.split("/")[3]
    columns = {"orders": "order_id customer region amount status", "people": "id name team score", "changes": "change_id order_id amount status"}[folder].split()
    charset = re.search("charset=([^;]+)", content_type or "")
    try:
        text = content.decode(charset[1] if charset else "utf-8")
    except UnicodeDecodeError:
        return 0, 0, 0, True
    first = text.strip("\r\n").split("\n")[0]
    rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";" if ";" in first else ",") if r]
    if not rows or set(rows[0]) - set(columns):
        return 0, 0, 0, True
    written = 0
    for row in rows[1:]:
        record = {c: v or None for c, v in zip(rows[0], row)}
        ids = [record.get(c) for c in columns if c.endswith("id")]
        good = all(v is None or WHOLE.fullmatch(v) for v in ids) and (record.get("amount") is None or NUMBER.fullmatch(record["amount"]))
        written += bool(good and (folder == "orders" or ids[0]) and (folder != "people" or record.get("name")))
    return len(rows) - 1, written, len(rows) - 1 - written, False


# Made-up objects with headers and contents that loads must refuse, or fill up.
OBJECTS = [
    ("orders/no_such_column.csv", b"order_id,price\n"), ("orders/empty.csv", b""), ("orders/few.csv", b"amount,order_id\n1.5, 7 \n,\nx,1\n1,1.5\n"),
    ("changes/a.csv", b"change_id,order_id\n1,5\n,6\n2,7\n1,8\n"), ("changes/b.csv", b"status;change_id\nold;2\n;3\n"), ("people/latin.csv", "id,name\n1,Zoë\n2,\n".encode("latin-1")), ("other/x.csv", b"a\n1"),
]


@pytest.fixture(scope="module")
def objects(spark):
    rows = [(f"lake://landing/{path}", content, datetime(2026, 1, k + 1), None) for k, (path, content) in enumerate(OBJECTS)]
    return spark.createDataFrame(rows, "path string, content binary, modified_at timestamp_ntz, content_type string")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landing_area_report(spark, data_root, objects, folder):
    landed = read_table(spark, f"{data_root}/{folder}", "landing_files").select(*objects.columns).unionByName(objects)
    run = new_run_dir(spark, "area")
    load = area.load_area(landed, area.new_tables(spark, run), run)
    expected = [(r.path, r.path.split("/")[3], *judged(r.path, bytes(r.content), r.content_type)) for r in landed.collect() if re.match("lake://landing/(orders|people|changes)/.*[.]csv$", r.path, re.S)]
    assert_same_rows(load.report.collect(), expected)
    totals = load.report.agg(F.sum("n_refused"), F.sum(F.when(F.col("target") == "orders", F.col("n_written")))).first()
    assert (load.refused.count(), load.tables["orders"].read().count()) == tuple(totals)


def test_landing_area_tables(spark, objects):
    run = new_run_dir(spark, "area")
    tables = area.new_tables(spark, run)
    area.load_area(objects, tables, f"{run}/1")
    area.load_area(objects, tables, f"{run}/2")
    few = (7, None, None, 1.5, None), (None,) * 5
    assert_same_rows(tables["orders"].read().collect(), [*few, *few])
    # A header without the status gives its default; an empty field is null.
    assert_same_rows(tables["changes"].read().collect(), [(1, 8, None, "new"), (2, None, None, "old"), (3, None, None, None)])
    area.load_area(objects, tables, f"{run}/3", replace=["orders"])
    assert_same_rows(tables["orders"].read().collect(), few)
    assert tables["people"].read().count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_missing_orders_join_the_copy(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = copies.order_copy_catch_up(spark, data_dir)
    assert_same_rows(got.drop("loaded_at").collect(), duck_rows(data_dir, copies.ORDER_COPY_CATCH_UP_SQL, ["source_orders", "clean_orders"]))


def test_master_data_resumes(spark):
    root = new_run_dir(spark, "master")
    rows = [(k * 3, "a", None if k in (25, 47) else float(k)) for k in range(60)]
    schema = "id long, name string, score double"
    source, mended = spark.createDataFrame(rows, schema).repartition(4), spark.createDataFrame([(k, a, s or 0.5) for k, a, s in rows], schema)
    table = copies.ChunkedTable(spark, root)
    report = lambda row: tuple(row.first())[1:6]
    assert report(table.load(source, 10)) == (20, 2, 75, "score", 60)
    half = source.where("id <> 75").unionByName(mended.where("id = 75"))
    assert report(copies.ChunkedTable(spark, root).load(half, 10)) == (20, 2, 141, "score", 120)
    assert report(table.load(half, 10)) == (0, 0, 141, "score", 120)
    assert report(table.load(mended, 10)) == (20, 2, None, None, None)
    assert sorted(r.id for r in table.read().collect()) == [r[0] for r in rows]
    with pytest.raises(ValueError, match="complete"):
        table.load(mended, 10)
    none = copies.ChunkedTable(spark, f"{root}-none")
    assert report(none.load(source.limit(0), 10)) == (0, 0, None, None, None) and none.read().count() == 0


def test_late_release_keeps_newer_changes(spark):
    root = new_run_dir(spark, "release")
    orders = "order_id bigint, customer string, region string, amount double, is_cancelled int, status string, loaded_at timestamp_ntz"
    changes = spark.createDataFrame(
        [(10 * b + s, b, s, order, f"B{b}.{s}", None if order == 9 else "EU", 1.0, 0, None, None) for b, s, order in [(1, 1, 1), (1, 2, 2), (2, 1, 1), (3, 1, 3), (2, 2, 9), (2, 2, 9)]],
        "change_id bigint, batch_id bigint, seq bigint, order_id bigint, customer string, region string, amount double, is_cancelled int, status string, arrived_at timestamp_ntz",
    )
    table = order_table(spark, f"{root}/table")
    table.publish(orders_with_positions(spark.createDataFrame([(1, "A", "EU", 5.0, 0, None, None)], orders)))
    manifest = lambda *rows: spark.createDataFrame(rows, "batch_id bigint, sent_rows bigint, sent_amount_cents bigint")
    customers = lambda: {r.order_id: r.customer for r in table.read().collect()}
    first = releases.release_batches(table, changes, manifest((1, 3, 200), (2, 2, None)), root)
    assert customers() == {1: "B2.1"} and first.quarantine.count() == 1
    assert {tuple(r) for r in first.ledger.collect()} == {(1, "mismatch", False), (2, "unknown_total", True), (3, "unannounced", False)}
    second = releases.release_batches(table, changes, manifest((1, 2, 200), (2, 9, 9), (3, 1, 100)), root)
    assert customers() == {1: "B2.1", 2: "B1.2", 3: "B3.1"} and second.quarantine.count() == 0
    assert second.ledger.where("released").count() == 3


def template_of(sql):
    """The template, read character by character."""
    out, k = "", 0
    word = lambda c: c.isalnum() or c == "_"
    while k < len(sql):
        end = k + 1
        if sql[k] == "'":
            while end < len(sql) and (sql[end] != "'" or sql[end : end + 2] == "''"):
                end += 2 if sql[end] == "'" else 1
            if end < len(sql):
                out, k = out + "?", end + 1
                continue
        elif sql[k].isdigit() and not (k and word(sql[k - 1])):
            while end < len(sql) and sql[end].isdigit():
                end += 1
            if end == len(sql) or not word(sql[end]):
                out, k = out + "?", end
                continue
        out, k = out + sql[k], k + 1
    return " ".join(out.split()).lower()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_templates_equal_a_plain_reading(spark, data_root, folder):
    # Made-up statements with odd quotes and numbers.
    odd = ["a = 'it''s' AND b=12", "'open 12 x1 1x 1_2 é1 -3.50", "''''", "'a'''", "x''", "select\t'" + "long ''" * 3000 + "'", "'a' '5 'b'7", "  \n"]
    log = read_table(spark, f"{data_root}/{folder}", "query_log").select("id", "connection", "sql", "n_params", "logged_at")
    log = log.unionByName(spark.createDataFrame([(-k, "c", s, k % 2, datetime(2026, 1, 1)) for k, s in enumerate(odd)], log.schema))
    groups = {}
    for r in log.collect():
        if r.sql.strip():
            groups.setdefault((r.connection, template_of(r.sql)), []).append(r)
    expected = [(*k, len(v), sum(not r.n_params for r in v), len({r.sql for r in v}), min(r.logged_at for r in v), max(r.logged_at for r in v)) for k, v in groups.items()]
    assert_same_rows(logs.templates_per_connection(log).collect(), expected)


def test_merge_statements_of_the_dialects_in_use(spark, sf):
    got = {r.dialect: r.statement for r in merges.dialect_merge_statements(spark, sf).collect()}
    backends = {r.backend for r in read_table(spark, sf, "connections").collect()}
    names = {"postgresql": "postgres", "mariadb": "mysql"}
    assert set(got) == {names.get(b, b) for b in backends} - {"adls", "azure_blob"}
    import sqlite3

    db = sqlite3.connect(":memory:")
    columns = "order_id INTEGER{}, customer, region, amount, is_cancelled, status"
    db.executescript(f"CREATE TABLE orders ({columns.format(' PRIMARY KEY')}); CREATE TABLE orders_stage ({columns.format('')});")
    db.executemany("INSERT INTO orders VALUES (?, 'a', 'b', 1, 0, 'new')", [(1,), (2,)])
    db.executemany("INSERT INTO orders_stage VALUES (?, 'z', 'b', 2, 0, NULL)", [(2,), (3,)])
    for _ in range(2):
        db.execute(got["sqlite"])
    assert db.execute("SELECT order_id, customer, status FROM orders ORDER BY 1").fetchall() == [(1, "a", "new"), (2, "z", None), (3, "z", None)]


@pytest.mark.parametrize("job, counts", [
    (merges.update_where, {"affected": "SELECT count(*) FROM clean_orders WHERE region = 'APAC' AND status = 'new'"}),
    (merges.delete_where, {"deleted": "SELECT count(*) FROM clean_orders WHERE is_cancelled = 1 AND loaded_at < '2026-02-01'"}),
    (merges.apply_many, {"affected": "SELECT count(*) FROM clean_orders WHERE order_id IN (SELECT order_id FROM order_changes WHERE is_cancelled = 1)"}),
    (exports.bulk_insert, {"rows": "SELECT count(*) FROM source_orders", "chunks": "SELECT ceil(count(*) / 1000) FROM source_orders"}),
    (exports.frame_insert, {"rows": "SELECT count(*) FROM activity"}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_report_what_they_did(spark, sf, job, counts):
    reports = f"{local_path(checkpoint_root(spark))}/loadstar/{job.__name__}/*/report"
    before = set(glob.glob(reports))
    job(spark, sf)
    (report,) = set(glob.glob(reports)) - before
    row = spark.read.parquet(report).first()
    for name, sql in counts.items():
        assert row[name] == duck_rows(sf, sql, ["clean_orders", "order_changes", "source_orders", "activity"])[0][0]
