"""File exports, read raw: quoting, spaces, nulls and non-ASCII text."""

import glob
import json
import tempfile

from helpers import assert_same_rows
from loadstar.sinks import files

SCHEMA = "id bigint, s string, t timestamp_ntz"
# Made-up rows for the test: awkward text in every position.
ROWS = [
    (1, "plain", "2026-01-02 03:04:05.123456"),
    (2, " padded , comma ", None),
    (3, 'quote " inside', "2026-01-02 03:04:05"),
    (4, "line\nbreak\r\nand\rcr", None),
    (5, "", None),
    (6, None, None),
    (7, "ünïcødé ✓", None),
]


def _df(spark):
    from pyspark.sql import functions as F

    return spark.createDataFrame(ROWS, "id bigint, s string, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))


def _raw(path, pattern):
    return "".join(open(f, encoding="utf-8", newline="").read() for f in sorted(glob.glob(f"{path}/{pattern}")))


def test_csv_quotes_only_what_needs_it_and_keeps_spaces(spark):
    path = tempfile.mkdtemp() + "/csv"
    files.write_csv(_df(spark).coalesce(1), path, empty_as='""')
    raw = _raw(path, "part-*.csv")
    assert raw.startswith("id,s,t\n")
    assert '1,plain,2026-01-02 03:04:05.123456\n' in raw
    assert '2," padded , comma ",\n' in raw
    assert '3,"quote "" inside",2026-01-02 03:04:05.000000\n' in raw
    assert '"line\nbreak\r\nand\rcr"' in raw
    assert '5,"",\n' in raw and "6,,\n" in raw
    back = files.read_csv(spark, path, SCHEMA, empty_as_null=False).collect()
    assert_same_rows(back, _df(spark).collect())


def test_json_lines_keep_nulls_and_raw_unicode(spark):
    path = tempfile.mkdtemp() + "/json"
    files.write_json_lines(_df(spark).coalesce(1), path)
    lines = _raw(path, "part-*.json").splitlines()
    assert len(lines) == len(ROWS)
    assert all(set(json.loads(line)) == {"id", "s", "t"} for line in lines)
    assert any("ünïcødé ✓" in line for line in lines)
    assert any('"s":null' in line for line in lines)
    back = files.read_json_lines(spark, path, SCHEMA).collect()
    assert_same_rows(back, _df(spark).collect())
