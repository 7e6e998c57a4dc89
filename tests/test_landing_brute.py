"""CSV drop loads against a plain-Python reading of the same landed objects."""

import csv
import io
import re

import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows
from loadstar.plans import objects

INT = re.compile(r"[+-]?\d+")
DEC = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")


def _records(text, delimiter):
    rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter) if r]
    return (rows[0], rows[1:]) if rows else (None, [])


def _landed(data_dir):
    return pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()


def _expected_orders(data_dir, marker=""):
    out = []
    for obj in _landed(data_dir):
        p = obj["path"]
        if not (p.startswith("lake://landing/orders/") and p.endswith(".csv")):
            continue
        header, recs = _records(obj["content"].decode("utf-8"), ",")
        if header is None:
            continue
        for rec in recs:
            vals = [None if v == marker else v for v in rec[: len(header)]] + [None] * (len(header) - len(rec))
            d = dict(zip(header, vals))
            oid, amt = d.get("order_id"), d.get("amount")
            if oid is not None and not INT.fullmatch(oid.strip(" ")):
                continue
            if amt is not None and not DEC.fullmatch(amt.strip(" ")):
                continue
            out.append((int(oid) if oid is not None else None, d.get("customer"), d.get("region"),
                        float(amt) if amt is not None else None, d.get("status")))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_object_read_matches_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = []
    for obj in _landed(data_dir):
        ctype = (obj["content_type"] or "").lower()
        if not (ctype.startswith("text/") or ctype.startswith("application/json")):
            continue
        m = re.search(r"charset\s*=\s*\"?([^\";\s]+)", ctype)
        try:
            text = obj["content"].decode(m.group(1) if m else "utf-8")
        except UnicodeDecodeError:
            text = None
        expected.append((obj["path"], len(obj["content"]), text))
    assert_same_rows(objects.object_read(spark, data_dir).collect(), expected)
