"""Archives of made-up pages: an exact round trip, members that open by themselves, and broken files."""

import gzip
import hashlib

import pytest

from loadstar.llm import archives
from loadstar.runtime import local_path, new_run_dir

LONG = "<p>page ü 日本</p>" * 100
# (page_id, url, html): copies, short copies, no text, no address, odd characters, a null id, a repeated row.
PAGES = [
    (1, "http://a.example/1", LONG), (2, "http://a.example/ü b\r\nx", LONG), (9, None, LONG), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""),
    (7, "u", "\r\n\r\nWARC/1.1\r\n" * 90), (8, "u", "x" * 3_000_000), (None, "u", LONG), (3, "u", "short"), (10, "u", "y" * 999), (11, "u", "y" * 999), (12, "u", "y" * 1000), (13, "u", "y" * 1000),
]
SCHEMA = "page_id long, url string, html string, digest string, salt string"


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "clash", "clash") for p in PAGES], SCHEMA).repartition(3)


def stored(df, path):
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def archived(pages, folder, **options):
    whole = stored(archives.write_archives(pages, f"{folder}/whole", **options), f"{folder}/written")
    return whole, stored(archives.normalise_archives(whole, f"{folder}/records"), f"{folder}/normalised")


@pytest.mark.parametrize("archive_bytes", [1 << 30, 2000])
def test_pages_come_back(spark, pages, archive_bytes):
    _, normal = archived(pages, new_run_dir(spark, "archives"), archive_bytes=archive_bytes)
    got = archives.read_records(archives.read_index(normal)).withColumns({"page": archives.page_of("record_id"), "original": archives.page_of("refers_to")}).collect()
    rows = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        same = [p for p, _, other in PAGES if other == html and p is not None]
        original = max(same) if len(data) >= 1000 and page is not None and max(same) != page else None
        rows.append((page and str(page), original and str(original), len(data), hashlib.sha1(data).hexdigest(), None if original else data))
    key = lambda row: tuple(map(str, row))
    assert sorted(((r.page, r.original, r["size"], r.digest, None if r.payload is None else bytes(r.payload)) for r in got), key=key) == sorted(rows, key=key)
    assert {r.record_type for r in got if r.original} == {"revisit"} and {r.record_type for r in got if not r.original} == {"response"}


def test_each_record_is_a_member_at_its_place(spark, pages):
    whole, normal = archived(pages, new_run_dir(spark, "archives"))
    before = b"".join(sorted(gzip.decompress(open(local_path(r.archive), "rb").read()) for r in whole.collect()))
    assert before.count(b"WARC-Type") == len(PAGES)
    for archive, places in {r.archive: r for r in normal.collect()}.items():
        data = open(local_path(archive), "rb").read()
        end = 0
        for line in open(local_path(places["index"])):
            offset, length, record = line.rstrip("\n").split(" ", 2)
            assert int(offset) == end
            end += int(length)
            assert record.encode() in gzip.decompress(data[int(offset) : end]).split(b"\r\n\r\n")[0]
        assert end == len(data)


def test_cut_off_archive_fails(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"WARC/1.1\r\nContent-Length: 100\r\n\r\nonly this"))
    df = spark.createDataFrame([(str(tmp_path / "cut.warc.gz"),)], "archive string")
    with pytest.raises(Exception, match="ends within"):
        archives.normalise_archives(df, str(tmp_path / "out")).collect()


def test_no_pages(spark):
    _, normal = archived(spark.createDataFrame([], SCHEMA), new_run_dir(spark, "archives"))
    assert archives.read_records(archives.read_index(normal)).count() == 0
