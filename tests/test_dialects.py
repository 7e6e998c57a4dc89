"""Generated statements per dialect, and the load method per backend."""

import pytest

from loadstar import dialects

COLS = ["order_id", "customer", "amount"]


def test_identifiers_are_quoted_part_by_part():
    d = dialects.dialect("postgres")
    assert d.ident("analytics.fact_sales") == '"analytics"."fact_sales"'
    assert d.ident('we"ird') == '"we""ird"'
    assert dialects.dialect("mariadb").ident("select") == "`select`"
    with pytest.raises(ValueError):
        d.ident("")
    with pytest.raises(ValueError):
        d.ident("a\x00b")


def test_sqlite_and_postgres_upsert_from_staging():
    sql = dialects.merge_from_staging("sqlite", "orders", "stage", COLS, ["order_id"])
    assert sql == (
        'INSERT INTO "orders" ("order_id", "customer", "amount") SELECT "order_id", "customer", "amount" '
        'FROM "stage" WHERE true ON CONFLICT ("order_id") DO UPDATE SET "customer" = excluded."customer", '
        '"amount" = excluded."amount"'
    )
    pg = dialects.merge_from_staging("postgresql", "orders", "stage", COLS, ["order_id"], ["amount"])
    assert pg.endswith('ON CONFLICT ("order_id") DO UPDATE SET "amount" = excluded."amount"')


def test_mysql_merge_uses_row_alias():
    sql = dialects.merge_from_staging("mysql", "orders", "stage", COLS, ["order_id"])
    assert "ON DUPLICATE KEY UPDATE `customer` = `new`.`customer`, `amount` = `new`.`amount`" in sql


def test_oracle_and_snowflake_merge():
    ora = dialects.merge_from_staging("oracle", "orders", "stage", COLS, ["order_id"])
    assert ora.startswith('MERGE INTO "orders" USING "stage" "s" ON ("orders"."order_id" = "s"."order_id")')
    assert "WHEN MATCHED THEN UPDATE SET" in ora and "WHEN NOT MATCHED THEN INSERT" in ora
    sf = dialects.merge_from_staging("snowflake", "orders", "stage", COLS, ["order_id"], [])
    assert "WHEN MATCHED" not in sf


def test_all_key_merge_keeps_existing_rows():
    assert dialects.merge_from_staging("sqlite", "t", "s", ["a"], ["a"]).endswith("DO NOTHING")


def test_merge_needs_written_keys():
    with pytest.raises(ValueError):
        dialects.merge_from_staging("sqlite", "t", "s", COLS, [])
    with pytest.raises(ValueError):
        dialects.merge_from_staging("sqlite", "t", "s", COLS, ["id"])


def test_object_store_has_no_dialect():
    with pytest.raises(ValueError):
        dialects.dialect("azure_blob")


def test_load_method_per_backend(spark):
    rows = spark.createDataFrame(
        [("a", "postgresql"), ("b", "sqlite"), ("c", "azure_blob"), ("d", "snowflake"), ("e", "oracle")],
        "name string, backend string",
    )
    got = {r["name"]: r["method"] for r in dialects.load_methods(rows).collect()}
    assert got == {"a": "copy", "b": "copy-fallback", "c": "refused", "d": "copy", "e": "copy-fallback"}
    strict = {r["name"]: r["method"] for r in dialects.load_methods(rows, fallback=False).collect()}
    assert strict["b"] == "unsupported" and strict["a"] == "copy"


def test_native_copy_statements():
    assert dialects.native_copy_statement("postgres", "t", ["a"]).startswith('COPY "t" ("a") FROM STDIN')
    with pytest.raises(ValueError):
        dialects.native_copy_statement("sqlite", "t", ["a"])


def test_native_copy_keeps_nulls_and_backslashes():
    mysql = dialects.native_copy_statement("mysql", "t", ["a", "b"], "f.csv")
    assert mysql.endswith(r"(@f0, @f1) SET `a` = NULLIF(@f0, '\\N'), `b` = NULLIF(@f1, '\\N')")
    assert "ESCAPE_UNENCLOSED_FIELD = NONE" in dialects.native_copy_statement("snowflake", "t", ["a"], "@s")
