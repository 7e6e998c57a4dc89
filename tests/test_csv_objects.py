"""CSV records from landed objects, with the awkward cases of real drops."""

import tempfile

import pytest
from pyspark.sql import functions as F
from loadstar.sinks.lake_table import LakeTable

SCHEMA = "path string, content binary, modified_at timestamp_ntz, content_type string, etag string"

# Made up for the test: an order drop with deliberately broken rows (short,
# long, fraction ids, values that are not numbers) and awkward quoting.
ORDERS = (
    b'order_id,customer,region,amount,status\r\n'
    b'007,"Smith, J","EM""EA",12.50,new\r\n'
    b'\r\n'
    b'8,"two\nlines",AMER,,\r\n'
    b'9,c,APAC,"",\\N\r\n'
    b'10,short\r\n'
    b'11,d,EMEA,1.5,open,extra\r\n'
    b'12.5,e,EMEA,2,new\r\n'
    b'13,f,EMEA,12,50,new\r\n'
    b'15,g,EMEA,n/a,new\r\n'
    b'14, padded ,EMEA, 3.25 ,x'
)
# Made up for the test: a Latin-1, ';'-delimited people drop with bad rows.
PEOPLE_LATIN1 = "id;name;team\n1;Zoë;alpha\n0002;  ana  ;\n;nobody;x\n3;;beta\n1;Zoë2;gamma\n".encode("latin-1")


def _objects(spark):
    ts = "2026-03-01 00:00:00"
    rows = [
        ("lake://landing/orders/dt=2026-03-01/drop=1/a.csv", ORDERS, ts, "text/csv", "e1"),
        ("lake://landing/orders/dt=2026-03-02/drop=2/empty.csv", b"", ts, "text/csv", "e2"),
        ("lake://landing/orders/dt=2026-03-02/drop=2/_SUCCESS", b"", ts, None, "e3"),
        ("lake://landing/people/dt=2026-03-03/drop=3/p.csv", PEOPLE_LATIN1, ts, "text/csv; charset=latin-1", "e4"),
    ]
    df = spark.createDataFrame(
        [(p, bytearray(c), None, ct, e) for p, c, _, ct, e in rows], SCHEMA
    )
    from pyspark.sql import functions as F

    return df.withColumn("modified_at", F.lit(ts).cast("timestamp_ntz"))


def test_lake_table_keeps_old_version_when_a_change_fails(spark):
    run = tempfile.mkdtemp(prefix="tbl-")
    table = LakeTable.create(spark, "atomic_probe", run, spark.createDataFrame([], "a int").schema)
    table.publish(spark.createDataFrame([(1,)], "a int"))
    try:
        table.apply([lambda df: df.selectExpr("CAST(1/0 AS INT) AS a")])
    except Exception:
        pass
    assert [r["a"] for r in table.read().collect()] == [1]
    table.drop()


def test_csv_files_keep_empty_fields_and_marker(spark):
    import os

    from loadstar.sources.csv_files import read_csv_files

    folder = tempfile.mkdtemp(prefix="csvfiles-")
    with open(os.path.join(folder, "a.csv"), "wb") as f:
        f.write('id,name,team\n1,ada,alpha\n2,grace,\n3,"x, y",NULL\n4\n'.encode("utf-8"))
    with open(os.path.join(folder, "b.csv"), "wb") as f:
        f.write("id;name;team\n5;zoë;beta\n".encode("latin-1"))
    rows = read_csv_files(spark, folder, null_marker="NULL", glob="a.csv").orderBy("record").collect()
    assert [(r["id"], r["name"], r["team"]) for r in rows] == [
        ("1", "ada", "alpha"), ("2", "grace", ""), ("3", "x, y", None), ("4", None, None)
    ]
    default = read_csv_files(spark, folder, glob="a.csv").orderBy("record").collect()
    assert default[1]["team"] is None
    latin = read_csv_files(spark, folder, delimiter=";", encoding="latin-1", glob="b.csv").collect()
    assert [(r["id"], r["name"], r["team"]) for r in latin] == [("5", "zoë", "beta")]
    given = read_csv_files(spark, folder, columns=["a", "b", "c"], glob="a.csv").orderBy("record").collect()
    assert [r["a"] for r in given] == ["id", "1", "2", "3", "4"]


def test_csv_files_with_different_headers_keep_all_columns(spark, tmp_path):
    from loadstar.sources.csv_files import read_csv_files

    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    (tmp_path / "b.csv").write_text("id,size\n2,9\n")
    rows = read_csv_files(spark, str(tmp_path)).orderBy("id")
    assert rows.columns == ["path", "record", "id", "name", "size"]
    assert [tuple(r)[2:] for r in rows.collect()] == [("1", "x", None), ("2", None, "9")]
