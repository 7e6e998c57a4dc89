"""Upsert family: the classic cases, odd rows, and a differential check
against SQLite applying the same changes one statement at a time."""

import random
import sqlite3

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from loadstar.operators import merge

PEOPLE = "id bigint, name string, team string, score double"
CHANGES = "id bigint, name string, team string, score double, seq bigint"


def test_second_change_wins(spark):
    target = spark.createDataFrame([], PEOPLE)
    changes = spark.createDataFrame([(1, "ada", "alpha", 1.0, 1), (1, "ada2", "beta", 2.0, 2)], CHANGES)
    out = merge.upsert(target, changes, ["id"], ["seq"]).collect()
    assert [tuple(r) for r in out] == [(1, "ada2", "beta", 2.0)]


def test_update_only_named_columns(spark):
    target = spark.createDataFrame([(1, "ada", "alpha", None)], PEOPLE)
    changes = spark.createDataFrame([(1, "ada2", "beta", None, 1)], CHANGES)
    out = merge.upsert(target, changes, ["id"], ["seq"], columns=["id", "name", "team"], update_columns=["name"])
    assert [tuple(r) for r in out.collect()] == [(1, "ada2", "alpha", None)]


def test_keys_must_exist_and_be_written(spark):
    target = spark.createDataFrame([], PEOPLE)
    changes = spark.createDataFrame([], CHANGES)
    with pytest.raises(ValueError):
        merge.upsert(target, changes, [], ["seq"])
    with pytest.raises(ValueError):
        merge.upsert(target, changes, ["id"], ["seq"], columns=["name", "team"])


def test_null_overwrites_and_null_keys_insert(spark):
    target = spark.createDataFrame([(1, "ada", "alpha", 1.0), (2, "bob", "beta", 2.0)], PEOPLE)
    changes = spark.createDataFrame(
        [(1, "ada", None, None, 1), (None, "nul", "x", 0.0, 2), (None, "nul2", "y", 0.0, 3)], CHANGES
    )
    out = merge.upsert(target, changes, ["id"], ["seq"]).collect()
    assert_same_rows(
        out, [(1, "ada", None, None), (2, "bob", "beta", 2.0), (None, "nul", "x", 0.0), (None, "nul2", "y", 0.0)]
    )


def test_repeated_target_keys_all_take_the_change(spark):
    target = spark.createDataFrame([(1, "a", "x", 1.0), (1, "b", "y", 2.0)], PEOPLE)
    changes = spark.createDataFrame([(1, "c", "z", 3.0, 1)], CHANGES)
    out = merge.upsert(target, changes, ["id"], ["seq"]).collect()
    assert_same_rows(out, [(1, "c", "z", 3.0), (1, "c", "z", 3.0)])


def test_new_key_takes_first_change_for_columns_not_updated(spark):
    target = spark.createDataFrame([], PEOPLE)
    changes = spark.createDataFrame([(5, "first", "t1", 1.0, 1), (5, "second", "t2", 2.0, 2)], CHANGES)
    out = merge.upsert(target, changes, ["id"], ["seq"], update_columns=["score"]).collect()
    assert [tuple(r) for r in out] == [(5, "first", "t1", 2.0)]


def test_insert_if_absent_keeps_existing(spark):
    target = spark.createDataFrame([(1, "ada", "alpha", 1.0)], PEOPLE)
    changes = spark.createDataFrame([(1, "x", "x", 9.0, 1), (2, "b1", "t", 1.0, 2), (2, "b2", "t", 2.0, 3)], CHANGES)
    out = merge.insert_if_absent(target, changes, ["id"], ["seq"]).collect()
    assert_same_rows(out, [(1, "ada", "alpha", 1.0), (2, "b1", "t", 1.0)])


def test_update_where_counts_and_sees_old_values(spark):
    df = spark.createDataFrame([(1, "a", "t", 1.0), (2, "b", "t", 2.0)], PEOPLE)
    out = merge.update_where(df, F.lit(True), {"score": F.col("score") + 1, "name": F.col("team")})
    rows = out.collect()
    assert sum(r["__affected"] for r in rows) == 2
    assert sorted((r["name"], r["score"]) for r in rows) == [("t", 2.0), ("t", 3.0)]


def test_delete_where_keeps_null_predicate(spark):
    df = spark.createDataFrame([(1, "a", None, 1.0), (2, "b", "x", 2.0)], PEOPLE)
    out = merge.delete_where(df, F.col("team") == "x").collect()
    assert [r["id"] for r in out] == [1]


def _sqlite_fold(target_rows, change_rows, update_cols):
    con = sqlite3.connect(":memory:")
    con.execute("CREATE TABLE t (k1 INTEGER, k2 INTEGER, a TEXT, b REAL, c TEXT, UNIQUE (k1, k2))")
    con.executemany("INSERT INTO t VALUES (?, ?, ?, ?, ?)", target_rows)
    sets = ", ".join(f"{c} = excluded.{c}" for c in update_cols)
    action = f"DO UPDATE SET {sets}" if update_cols else "DO NOTHING"
    sql = f"INSERT INTO t VALUES (?, ?, ?, ?, ?) ON CONFLICT (k1, k2) {action}"
    for row in sorted(change_rows, key=lambda r: r[-1]):
        con.execute(sql, row[:-1])
    return con.execute("SELECT * FROM t").fetchall()


@pytest.mark.parametrize("update_cols", [["a", "b", "c"], ["b"], []])
@pytest.mark.parametrize("seed", [1, 2])
def test_matches_sqlite_row_by_row(spark, seed, update_cols):
    rnd = random.Random(seed)
    keys = [(rnd.randint(0, 6), rnd.choice([0, 1, None])) for _ in range(30)]
    target, seen = [], set()
    for k in keys[:12]:
        if k[1] is not None and k not in seen:
            seen.add(k)
            target.append((k[0], k[1], rnd.choice(["x", None]), rnd.choice([1.5, None]), "t"))
    changes = [
        (*rnd.choice(keys), rnd.choice(["p", "q", None]), rnd.choice([2.5, None, 0.0]), rnd.choice(["c", None]), i)
        for i in range(120)
    ]
    schema_t = "k1 bigint, k2 bigint, a string, b double, c string"
    t = spark.createDataFrame(target, schema_t)
    c = spark.createDataFrame(changes, schema_t + ", seq bigint").repartition(5)
    out = merge.upsert(t, c, ["k1", "k2"], ["seq"], update_columns=update_cols).collect()
    assert_same_rows(out, _sqlite_fold(target, changes, update_cols))


def test_upsert_is_idempotent_with_non_null_keys(spark):
    target = spark.createDataFrame([(1, "a", "t", 1.0)], PEOPLE)
    changes = spark.createDataFrame([(1, "b", "t", 2.0, 1), (3, "c", "u", 3.0, 2)], CHANGES)
    once = merge.upsert(target, changes, ["id"], ["seq"])
    twice = merge.upsert(once, changes, ["id"], ["seq"])
    assert_same_rows(once.collect(), twice.collect())


def test_insert_if_absent_adds_each_null_key_change(spark):
    target = spark.createDataFrame([(1, "ada", "alpha", 1.0)], PEOPLE)
    changes = spark.createDataFrame([(None, "n1", "t", 1.0, 1), (None, "n2", "t", 2.0, 2)], CHANGES)
    out = merge.insert_if_absent(target, changes, ["id"], ["seq"]).collect()
    assert_same_rows(out, [(1, "ada", "alpha", 1.0), (None, "n1", "t", 1.0), (None, "n2", "t", 2.0)])


def test_keyed_delete_per_parameter_row(spark):
    target = spark.createDataFrame([(1, "a", "t", 1.0), (1, "b", "t", 2.0), (2, "c", "t", 3.0), (3, "d", "t", 4.0)], PEOPLE)
    params = spark.createDataFrame([(1,), (1,), (None,), (9,)], "id bigint")
    kept = merge.delete_matching_keys(target, params, "id").collect()
    hit = merge.rows_matching_keys(target, params, "id").collect()
    assert sorted(r["id"] for r in kept) == [2, 3]
    assert sorted(r["name"] for r in hit) == ["a", "b"]
