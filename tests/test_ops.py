"""Operators checked against brute-force versions on rows built here."""

import random
import tempfile

from pyspark.sql import functions as F

from loadstar.operators.ordered import min_over_later
from loadstar.plans import activity, orders
from loadstar.sinks.objects import ObjectStore
from loadstar.sources import objects as store_reads


def test_min_over_later_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 1000)) for i in rnd.sample(range(10_000), 400)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = {r["k"]: r["later"] for r in min_over_later(df, "k", "v", "later", num_partitions=7).collect()}
    for k, _ in rows:
        later = [v for kk, v in rows if kk > k]
        assert got[k] == (min(later) if later else None)


def test_batch_map_laws(spark):
    rows = [(float(i) if i % 7 else float("nan"),) for i in range(2_345)] + [(None,)]
    df = spark.createDataFrame(rows, "value double").repartition(4)
    out = activity.batch_map(df, activity.count_and_sum, "n_rows bigint, value_sum double", batch_size=100).collect()
    assert all(1 <= r["n_rows"] <= 100 for r in out)
    assert sum(r["n_rows"] for r in out) == len(rows)
    expected = sum(v for (v,) in rows if v is not None and v == v)
    assert abs(sum(r["value_sum"] for r in out) - expected) < 1e-6
    empty = activity.batch_map(df.limit(0), activity.count_and_sum, "n_rows bigint, value_sum double")
    assert empty.count() == 0


def test_quantiles_within_rank_error(spark):
    rnd = random.Random(5)
    rows = [("A" if i % 3 else " a", round(rnd.random() * 100, 2)) for i in range(3_000)]
    df = spark.createDataFrame(rows, "region string, amount double")
    for r in orders.amount_quantiles(df).collect():
        values = sorted(v for g, v in rows if g == r["region"])
        n = len(values)
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_object_store_round_trip_with_odd_names(spark):
    store = ObjectStore(tempfile.mkdtemp(prefix="store-"))
    objs = spark.createDataFrame(
        [("lake://x/_marker", bytearray(b"")), ("lake://x/.hidden", bytearray(b"h")), ("lake://x/a/b.bin", bytearray(b"\x00\xff"))],
        "path string, content binary",
    )
    written = {r["path"]: r["n_bytes"] for r in store.write(objs).collect()}
    assert written == {"lake://x/_marker": 0, "lake://x/.hidden": 1, "lake://x/a/b.bin": 2}
    back = {r["path"]: (bytes(r["content"]), r["found"]) for r in store.read(objs.select("path").union(
        spark.createDataFrame([("lake://x/missing",)], "path string"))).collect() if r["found"]}
    assert back == {"lake://x/_marker": (b"", True), "lake://x/.hidden": (b"h", True), "lake://x/a/b.bin": (b"\x00\xff", True)}
    again = store.write(objs.withColumn("content", F.lit(b"new")), overwrite=False).collect()
    assert not any(r["written"] for r in again)


def test_inventory_and_exists(spark):
    objs = spark.createDataFrame(
        [("lake://l/o/_SUCCESS", bytearray(b""), "2026-01-01 00:00:00"), ("lake://l/o/a.csv", bytearray(b"ab"), "2026-01-02 00:00:00"),
         ("lake://l/p/b.csv", bytearray(b"c"), "2026-01-03 00:00:00")],
        "path string, content binary, modified_at string",
    )
    inv = store_reads.inventory(objs, "lake://l/o/").collect()
    assert sorted((r["path"], r["size"]) for r in inv) == [("lake://l/o/_SUCCESS", 0), ("lake://l/o/a.csv", 2)]
    assert store_reads.inventory(objs, "lake://l/", limit=0).count() == 0
    assert [r["path"] for r in store_reads.inventory(objs, "lake://l/", limit=1).collect()] == ["lake://l/o/_SUCCESS"]
    manifest = spark.createDataFrame([(1, "lake://l/o/_SUCCESS"), (2, "lake://l/O/a.csv")], "batch_id bigint, file_path string")
    got = {r["batch_id"]: r["exists"] for r in store_reads.exists_in_store(manifest, objs).collect()}
    assert got == {1: True, 2: False}


def test_decoding_by_declared_charset(spark):
    objs = spark.createDataFrame(
        [("a", bytearray("é\r\n".encode("utf-8")), "text/plain"), ("b", bytearray("é".encode("latin-1")), "text/csv; charset=ISO-8859-1"),
         ("c", bytearray(b"\xff\xfe"), "text/plain; charset=utf-8"), ("d", bytearray("ü".encode("utf-16")), "text/plain; charset=utf-16"),
         ("e", bytearray(b""), "application/json"), ("f", bytearray(b"x"), "application/octet-stream")],
        "path string, content binary, content_type string",
    )
    got = {r["path"]: (r["text"], r["decode_error"]) for r in store_reads.text_objects(objs).collect()}
    assert got == {"a": ("é\r\n", False), "b": ("é", False), "c": (None, True), "d": ("ü", False), "e": ("", False)}


def test_store_listing_includes_hidden_markers_and_empty(spark):
    store = ObjectStore(tempfile.mkdtemp(prefix="store-"))
    names = ["lake://l/o/_SUCCESS", "lake://l/o/.tmp", "lake://l/o/d=1/a.csv", "lake://l/o/d=2/e/b.csv", "lake://l/p/c.csv"]
    objs = spark.createDataFrame([(n, bytearray(b"x" * i)) for i, n in enumerate(names)], "path string, content binary")
    store.write(objs).collect()
    got = sorted((r["path"], r["size"]) for r in store.listing(spark, "lake://l/o/").collect())
    assert got == [("lake://l/o/.tmp", 1), ("lake://l/o/_SUCCESS", 0), ("lake://l/o/d=1/a.csv", 2), ("lake://l/o/d=2/e/b.csv", 3)]
    assert store.listing(spark, "lake://l/none/").count() == 0


def test_copy_between_stores_is_byte_identical(spark):
    src, dst = ObjectStore(tempfile.mkdtemp(prefix="src-")), ObjectStore(tempfile.mkdtemp(prefix="dst-"))
    blob = bytes(range(256)) * 9000
    objs = spark.createDataFrame([("lake://landing/a.bin", bytearray(blob)), ("lake://landing/e", bytearray(b""))], "path string, content binary")
    src.write(objs).collect()
    mapping = spark.createDataFrame(
        [("lake://landing/a.bin", "lake://archive/a.bin"), ("lake://landing/e", "lake://archive/e"), ("lake://landing/none", "lake://archive/none")],
        "path string, target_path string",
    )
    got = {r["path"]: (r["copied"], r["n_bytes"]) for r in src.copy_to(dst, mapping).collect()}
    assert got == {"lake://landing/a.bin": (True, len(blob)), "lake://landing/e": (True, 0), "lake://landing/none": (False, 0)}
    back = {r["path"]: bytes(r["content"]) for r in dst.read(mapping.selectExpr("target_path AS path")).collect() if r["found"]}
    assert back == {"lake://archive/a.bin": blob, "lake://archive/e": b""}


def test_reconcile_matches_null_groups_and_one_sided_groups(spark):
    from loadstar.operators.reconcile import reconcile

    src = spark.createDataFrame([(None, 5), ("a", 1), ("a", 2), ("b", 4)], "g string, v bigint")
    tgt = spark.createDataFrame([(None, 5), ("a", 3), ("c", 7)], "g string, v bigint")
    m = {"rows": F.count(F.lit(1)), "total": F.sum("v")}
    got = {r["g"]: tuple(r)[1:] for r in reconcile(src, tgt, ["g"], m, m).collect()}
    assert got == {
        None: (1, 1, 0, 5, 5, 0, True),
        "a": (2, 1, -1, 3, 3, 0, False),
        "b": (1, 0, -1, 4, 0, -4, False),
        "c": (0, 1, 1, 0, 7, 7, False),
    }


def test_batch_map_rows_hands_over_dicts(spark):
    import pandas as pd

    df = spark.createDataFrame([(i, float(i)) for i in range(25)], "id bigint, value double").repartition(2)

    def count_ids(rows):
        return pd.DataFrame({"n": [len(rows)], "ids": [sum(r["id"] for r in rows)]})

    out = activity.batch_map_rows(df, count_ids, "n bigint, ids bigint", batch_size=10).collect()
    assert all(1 <= r["n"] <= 10 for r in out)
    assert sum(r["n"] for r in out) == 25 and sum(r["ids"] for r in out) == sum(range(25))


def test_lake_scan_reads_every_file_of_a_folder(spark, sf):
    from loadstar.sources.tables import lake_scan, read_table

    folder = tempfile.mkdtemp(prefix="lake-")
    activity_rows = read_table(spark, sf, "activity")
    activity_rows.repartition(3).write.parquet(f"{folder}/part_a")
    activity_rows.limit(5).write.parquet(f"{folder}/nested/part_b")
    flat = lake_scan(spark, f"{folder}/part_a")
    assert flat.count() == activity_rows.count()
    assert lake_scan(spark, folder, recursive=True).count() == activity_rows.count() + 5
