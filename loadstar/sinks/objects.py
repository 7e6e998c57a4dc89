"""Object-store writes: one object per row, written by executor tasks.

A store is a root URI (any ``pyarrow.fs`` file system: local, HDFS, S3,
GCS). Store paths such as ``lake://audit/sql/x.sql`` map below the root by
dropping the scheme. Writes overwrite by default, so a retried task simply
rewrites the same objects.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.runtime import local_path, ship_package

READ_SCHEMA = "path string, content binary, n_bytes bigint, found boolean"
_COPY_BUFFER = 1 << 20


def file_system(root: str):
    """The ``pyarrow`` file system of a root URI, and the root's path on it."""
    from pyarrow import fs

    if "://" in root and not root.startswith("file:"):
        filesystem, base = fs.FileSystem.from_uri(root)
        return filesystem, base.rstrip("/")
    return fs.LocalFileSystem(), local_path(root).rstrip("/")


class _Output:
    """An object being written. On file systems with atomic rename (local,
    HDFS) it is written under a private name and renamed into place when
    closed, so a concurrent or failed task attempt never leaves a partial
    object; object stores make a put visible only when it completes."""

    def __init__(self, filesystem, target: str):
        from pyarrow import fs as pafs

        self.filesystem, self.target = filesystem, target
        renames = isinstance(filesystem, (pafs.LocalFileSystem, pafs.HadoopFileSystem))
        self.path = f"{target}.{uuid.uuid4().hex}.part" if renames else target
        self.stream = filesystem.open_output_stream(self.path)

    def write(self, data: bytes) -> None:
        self.stream.write(data)

    def close(self) -> None:
        self.stream.close()
        if self.path != self.target:
            self.filesystem.move(self.path, self.target)


@dataclass(frozen=True)
class ObjectStore:
    """An object store rooted at ``root``; listed paths carry ``scheme``."""

    root: str
    scheme: str = "lake://"

    def location(self, path: str) -> str:
        """Where a store path lives below the root (scheme dropped)."""
        _, _, rest = path.partition("://") if "://" in path else ("", "", path)
        return rest.lstrip("/")

    def write(self, objects: DataFrame, overwrite: bool = True) -> DataFrame:
        """Write ``(path, content)`` rows as objects; a null content adds no bytes.

        Consecutive rows of a partition with the same path are streamed into
        one object in row order, so a sorted partition can write a long object
        without holding it in memory. Returns ``(path, n_bytes, n_rows,
        written)`` per object; with ``overwrite=False`` an existing object is
        left alone (written false).

        Lazy: the objects are written when the result is computed. Compute it
        once (write it, or count it) and read the objects back afterwards.
        """
        ship_package(objects.sparkSession)
        root = self.root
        store = self
        out_schema = pa.schema(
            [("path", pa.string()), ("n_bytes", pa.int64()), ("n_rows", pa.int64()), ("written", pa.bool_())]
        )

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyarrow import fs as pafs

            filesystem, base = file_system(root)
            made: set[str] = set()
            done = {"path": [], "n_bytes": [], "n_rows": [], "written": []}
            current = {"path": None, "stream": None, "bytes": 0, "rows": 0, "skip": False}

            def close():
                if current["path"] is None:
                    return
                if current["stream"] is not None:
                    current["stream"].close()
                done["path"].append(current["path"])
                done["n_bytes"].append(current["bytes"])
                done["n_rows"].append(current["rows"])
                done["written"].append(not current["skip"])
                current.update(path=None, stream=None, bytes=0, rows=0, skip=False)

            def open_(path):
                target = f"{base}/{store.location(path)}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    filesystem.create_dir(parent, recursive=True)
                    made.add(parent)
                skip = (not overwrite) and filesystem.get_file_info(target).type != pafs.FileType.NotFound
                current.update(path=path, skip=skip, stream=None if skip else _Output(filesystem, target))

            for batch in batches:
                cols = batch.to_pydict()
                for path, content in zip(cols["path"], cols["content"]):
                    if path != current["path"]:
                        close()
                        open_(path)
                    data = content or b""
                    if not current["skip"]:
                        current["stream"].write(data)
                    current["bytes"] += len(data)
                    current["rows"] += 1
                if len(done["path"]) >= 1024:
                    yield pa.RecordBatch.from_pydict(done, schema=out_schema)
                    done = {k: [] for k in done}
            close()
            if done["path"]:
                yield pa.RecordBatch.from_pydict(done, schema=out_schema)

        return objects.select("path", "content").mapInArrow(
            write, "path string, n_bytes bigint, n_rows bigint, written boolean"
        )

    def read(self, paths: DataFrame) -> DataFrame:
        """Read the objects named in ``paths.path``, empty and hidden ones
        included; ``found`` is false (and content null) for a missing object."""
        ship_package(paths.sparkSession)
        root = self.root
        store = self

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyarrow import fs as pafs

            filesystem, base = file_system(root)
            for batch in batches:
                out = {"path": [], "content": [], "n_bytes": [], "found": []}
                for path in batch.column("path").to_pylist():
                    target = f"{base}/{store.location(path)}"
                    info = filesystem.get_file_info(target)
                    if info.type == pafs.FileType.NotFound:
                        data = None
                    else:
                        with filesystem.open_input_stream(target) as src:
                            data = src.read()
                    out["path"].append(path)
                    out["content"].append(data)
                    out["n_bytes"].append(None if data is None else len(data))
                    out["found"].append(data is not None)
                yield pa.RecordBatch.from_pydict(
                    out,
                    schema=pa.schema(
                        [("path", pa.string()), ("content", pa.binary()), ("n_bytes", pa.int64()), ("found", pa.bool_())]
                    ),
                )

        return paths.select("path").mapInArrow(read, READ_SCHEMA)

    def listing(self, spark, prefix: str = "") -> DataFrame:
        """Every object under ``prefix``: path, size and modified time.

        Hidden names, markers and empty objects are listed too (Spark's own
        file sources skip them). The driver lists only the prefix's immediate
        children; each child folder is then walked by an executor task, as
        Spark's parallel partition discovery does, so a wide store is listed
        in parallel.
        """
        from pyarrow import fs as pafs

        ship_package(spark)
        root = self.root
        scheme = self.scheme
        filesystem, base = file_system(root)
        start = f"{base}/{self.location(prefix)}".rstrip("/")
        info = filesystem.get_file_info(start)
        entries = []
        if info.type == pafs.FileType.Directory:
            entries = filesystem.get_file_info(pafs.FileSelector(start, recursive=False))
        elif info.type == pafs.FileType.File:
            entries = [info]
        files = [(e.path, e.size, e.mtime_ns) for e in entries if e.type == pafs.FileType.File]
        folders = [(e.path,) for e in entries if e.type == pafs.FileType.Directory]

        def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyarrow import fs as inner

            fs_, _ = file_system(root)
            for batch in batches:
                out = {"local": [], "size": [], "mtime_ns": []}
                for folder in batch.column("local").to_pylist():
                    for e in fs_.get_file_info(inner.FileSelector(folder, recursive=True)):
                        if e.type == inner.FileType.File:
                            out["local"].append(e.path)
                            out["size"].append(e.size)
                            out["mtime_ns"].append(e.mtime_ns)
                yield pa.RecordBatch.from_pydict(
                    out, schema=pa.schema([("local", pa.string()), ("size", pa.int64()), ("mtime_ns", pa.int64())])
                )

        schema = "local string, size bigint, mtime_ns bigint"
        top = spark.createDataFrame(files, schema)
        nested = spark.createDataFrame(folders, "local string")
        nested = nested.repartition(max(1, min(len(folders), 1024))).mapInArrow(walk, schema)
        found = top.unionByName(nested)
        return found.select(
            F.concat(F.lit(scheme), F.expr(f"substring(local, {len(base) + 2})")).alias("path"),
            F.col("size"),
            F.timestamp_micros(F.floor(F.col("mtime_ns") / 1000).cast("bigint")).cast("timestamp_ntz").alias(
                "modified_at"
            ),
        )

    def copy_to(self, target: "ObjectStore", mapping: DataFrame, overwrite: bool = True) -> DataFrame:
        """Copy objects from this store to ``target``, streamed in 1 MB pieces.

        ``mapping`` holds ``(path, target_path)`` rows. Returns ``(path,
        target_path, copied, n_bytes)``; a missing source is not copied, and
        with ``overwrite=False`` an existing target is left alone. Rows are
        spread over tasks by the caller's partitioning.
        """
        ship_package(mapping.sparkSession)
        src_root, dst_root = self.root, target.root
        src_store, dst_store = self, target
        schema = pa.schema(
            [("path", pa.string()), ("target_path", pa.string()), ("copied", pa.bool_()), ("n_bytes", pa.int64())]
        )

        def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyarrow import fs as pafs

            src_fs, src_base = file_system(src_root)
            dst_fs, dst_base = file_system(dst_root)
            for batch in batches:
                cols = batch.to_pydict()
                out = {"path": [], "target_path": [], "copied": [], "n_bytes": []}
                for path, target_path in zip(cols["path"], cols["target_path"]):
                    src = f"{src_base}/{src_store.location(path)}"
                    dst = f"{dst_base}/{dst_store.location(target_path)}"
                    copied, total = False, 0
                    if src_fs.get_file_info(src).type == pafs.FileType.File and (
                        overwrite or dst_fs.get_file_info(dst).type == pafs.FileType.NotFound
                    ):
                        dst_fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
                        sink = _Output(dst_fs, dst)
                        with src_fs.open_input_stream(src) as reader:
                            while True:
                                chunk = reader.read(_COPY_BUFFER)
                                if not chunk:
                                    break
                                sink.write(chunk)
                                total += len(chunk)
                        sink.close()
                        copied = True
                    out["path"].append(path)
                    out["target_path"].append(target_path)
                    out["copied"].append(copied)
                    out["n_bytes"].append(total)
                yield pa.RecordBatch.from_pydict(out, schema=schema)

        return mapping.select("path", "target_path").mapInArrow(
            copy, "path string, target_path string, copied boolean, n_bytes bigint"
        )

    def concatenate(self, parts: DataFrame) -> DataFrame:
        """Join part objects into whole objects: one ``(path, parts)`` row per
        target, ``parts`` an ordered array of part paths. Bytes are streamed,
        never held whole. Returns ``(path, n_bytes)``."""
        ship_package(parts.sparkSession)
        root = self.root
        store = self

        def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base = file_system(root)
            for batch in batches:
                cols = batch.to_pydict()
                out_paths, sizes = [], []
                for path, part_paths in zip(cols["path"], cols["parts"]):
                    target = f"{base}/{store.location(path)}"
                    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    total = 0
                    out = _Output(filesystem, target)
                    for part in part_paths:
                        with filesystem.open_input_stream(f"{base}/{store.location(part)}") as src:
                            while True:
                                chunk = src.read(_COPY_BUFFER)
                                if not chunk:
                                    break
                                out.write(chunk)
                                total += len(chunk)
                    out.close()
                    out_paths.append(path)
                    sizes.append(total)
                yield pa.RecordBatch.from_pydict(
                    {"path": out_paths, "n_bytes": sizes},
                    schema=pa.schema([("path", pa.string()), ("n_bytes", pa.int64())]),
                )

        return parts.select("path", "parts").mapInArrow(join_parts, "path string, n_bytes bigint")


def encoded(text_col: str, charset: str = "UTF-8"):
    """Text as bytes in ``charset``; null text becomes an empty object."""
    return F.encode(F.coalesce(F.col(text_col), F.lit("")), charset)
