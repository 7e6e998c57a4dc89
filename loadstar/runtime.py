"""Session helpers: where jobs put the files they write.

Every job that writes (a published table version, a quarantine, an export)
writes under the shared folder that the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so re-runs never
collide and nothing is removed that another run made.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder of the session.

    Uses ``spark.checkpoint.dir`` when the cluster sets it. A local-mode
    session without one gets a private temporary folder; any other session
    must set it, because executors cannot share a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="loadstar-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/loadstar/{job}/{uuid.uuid4().hex}"


def write_report(spark: SparkSession, run_dir: str, **counts: int) -> None:
    """Keep a run's counts as a one-row table, ``report`` in its folder."""
    row = spark.createDataFrame([tuple(map(int, counts.values()))], ", ".join(f"{name} bigint" for name in counts))
    row.coalesce(1).write.parquet(f"{run_dir}/report")


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Zips the package once on the driver and registers the zip with
    ``addPyFile``; Spark serves it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="loadstar-package-"), "loadstar.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
