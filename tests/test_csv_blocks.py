"""A CSV object cut into blocks of any size gives the records that one reader finds."""

import csv
import io
import random

import pytest

from loadstar.sources.csv_blocks import read_large_csv

# Made-up fields with everything that needs quotes.
FIELDS = ["", "a", "b c", 'say "hi"', '"', '""', "x,y", "\n", "one\ntwo\r\nthree", "\r", "日本\n", ",\n\"", "long " * 30]


def written(rows, end="\n"):
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=end).writerows(rows)
    return out.getvalue()


@pytest.mark.parametrize("block_bytes", [1, 7, 64, 1 << 20])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_blocks_equal_one_reader(spark, tmp_path, block_bytes, end):
    rng = random.Random(block_bytes)
    rows = [[str(k), rng.choice(FIELDS), rng.choice(FIELDS)] for k in range(25 if block_bytes < 10 else 400)]
    if block_bytes == 1:
        rows = rows[:4]
    text = written([["id", "a", "b"], *rows], end)
    expected, line = [], 2
    for k, row in enumerate(rows, 1):
        expected.append((k, line, *(v or None for v in row)))
        line += written([row], end).count("\n")
    for name, content in (("whole", text), ("no_last_break", text[: -len(end)])):
        (tmp_path / name).write_bytes(content.encode())
        assert sorted(map(tuple, read_large_csv(spark, str(tmp_path / name), ["id", "a", "b"], block_bytes=block_bytes).collect())) == expected


def test_other_headers_and_breaks_fail(spark, tmp_path):
    (tmp_path / "empty").write_bytes(b"")
    assert read_large_csv(spark, str(tmp_path / "empty"), ["a"]).count() == 0
    (tmp_path / "header").write_bytes(b"a,b\n")
    assert read_large_csv(spark, str(tmp_path / "header"), ["a", "b"]).count() == 0
    with pytest.raises(Exception, match="header"):
        read_large_csv(spark, str(tmp_path / "header"), ["a"]).collect()
    (tmp_path / "cr").write_bytes(b"a\n1\r2\n")
    with pytest.raises(Exception, match="line break"):
        read_large_csv(spark, str(tmp_path / "cr"), ["a"]).collect()
