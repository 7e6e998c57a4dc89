"""One large CSV object, read by many tasks.

A line break ends a record only outside quotes, and only the quotes before a place
tell whether it lies outside: after an even number of them it does, as a quote
inside a field is written twice. A first pass counts quotes and line breaks in
each block of the object. Their sums say how each block begins, and with which
line and record, so a second pass parses all blocks at once.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.runtime import ship_package
from loadstar.sinks.objects import file_system

BLOCK_BYTES = 32 << 20
_BATCH = 5_000


def _breaks(data: bytes, inside: bool) -> tuple[np.ndarray, np.ndarray, bool]:
    """The places of all line breaks, which of them end a record, and whether the data ends inside quotes."""
    codes = np.frombuffer(data, np.uint8)
    quotes, places = np.flatnonzero(codes == 34), np.flatnonzero(codes == 10)
    ends = (np.searchsorted(quotes, places) + inside) % 2 == 0
    return places, ends, bool((len(quotes) + inside) % 2)


def _block_records(stream, at: int, size: int, inside: bool, line: int, record: int, delimiter: str, encoding: str) -> Iterator[tuple[int, int, list[str]]]:
    """Records that begin after a record's end within the block at ``at``, the
    first one of the object too, each with its number and line. ``line`` and
    ``record`` are those of the block's first byte."""
    stream.seek(at)
    data = stream.read(size)
    places, ends, inside = _breaks(data, inside)
    starts = places[ends] + 1
    lines = line + np.flatnonzero(ends) + 1
    numbers = record + 1 + np.arange(len(starts))
    if at == 0:
        starts, lines, numbers = (np.concatenate([[first], rest]) for first, rest in ((0, starts), (line, lines), (record, numbers)))
    if not len(starts):
        return  # the whole block lies within one record
    pieces = [data[starts[0] :]]
    while piece := stream.read(1 << 20):  # the rest of the last record
        places, ends, inside = _breaks(piece, inside)
        if ends.any():
            pieces.append(piece[: places[ends][0] + 1])
            break
        pieces.append(piece)
    rest = b"".join(pieces)
    if starts[-1] - starts[0] == len(rest):
        starts = starts[:-1]  # no record follows the object's last line break
    csv.field_size_limit(sys.maxsize)
    found = 0
    for found, fields in enumerate(csv.reader(io.StringIO(rest.decode(encoding), newline=""), delimiter=delimiter), 1):
        if found <= len(starts):
            yield int(numbers[found - 1]), int(lines[found - 1]), fields
    if found != len(starts):
        raise ValueError(f"a line break other than LF or CRLF stands outside quotes near byte {at}")


def read_large_csv(spark: SparkSession, path: str, columns: Sequence[str], delimiter: str = ",", encoding: str = "utf-8", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The records of the CSV object at ``path``: ``record``, counted from 1 after the
    header, ``line``, on which the record begins (every LF ends a line, those inside
    quotes too), and ``columns`` as text, null where the field is empty or missing.

    The header must name ``columns``. Records end with LF or CRLF; one without any
    field has only nulls. ``encoding`` must write quotes and line breaks as single
    bytes, as UTF-8 does. An empty object gives no records. A record longer than a
    block is read by one task.
    """
    ship_package(spark)
    files, place = file_system(path)
    size, columns = files.get_file_info(place).size, list(columns)
    n_blocks = -(-size // block_bytes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = file_system(path)[0].open_input_file(place)
        for batch in batches:
            rows = []
            for block in batch.column("id").to_pylist():
                stream.seek(block * block_bytes)
                breaks, ends, odd = _breaks(stream.read(block_bytes), False)
                rows.append((block, int(odd), len(breaks), int(ends.sum())))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["block", "odd", "breaks", "ends"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = file_system(path)[0].open_input_file(place)

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            numbers, lines, fields = zip(*rows)
            texts = [pa.array([f[k] or None if k < len(f) else None for f in fields], pa.string()) for k in range(len(columns))]
            return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(lines, pa.int64()), *texts], ["record", "line", *columns])

        for batch in batches:
            for block, inside, line, record in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for number, at, fields in _block_records(stream, block * block_bytes, block_bytes, bool(inside), line, record, delimiter, encoding):
                    if number == 0:
                        if fields != columns:
                            raise ValueError(f"the header of {path} is {fields}, not {columns}")
                        continue
                    rows.append((number, at, fields))
                    if len(rows) == _BATCH:
                        yield packed(rows)
                        rows = []
                if rows:
                    yield packed(rows)

    # One row a block, here and in the window.
    counted = spark.range(n_blocks).repartition(max(1, n_blocks)).mapInArrow(count, "block bigint, odd bigint, breaks bigint, ends bigint")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2
    began = counted.withColumn("inside", inside).withColumn("ended", F.when(F.col("inside") == 0, F.col("ends")).otherwise(F.col("breaks") - F.col("ends")))
    blocks = began.select("block", "inside", (F.coalesce(F.sum("breaks").over(before), F.lit(0)) + 1).alias("line"), F.coalesce(F.sum("ended").over(before), F.lit(0)).alias("record"))
    names = ", ".join(f"`{c}` string" for c in columns)
    return blocks.repartition(max(1, n_blocks), "block").mapInArrow(parse, f"record bigint, line bigint, {names}")
