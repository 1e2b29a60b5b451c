"""Session-level helpers: where jobs keep their tables, checkpoints and snapshots.

Every job writes below one shared root folder.  On a cluster that root is the
folder named by ``spark.checkpoint.dir`` (a distributed file system visible to
every executor).  Only a local-mode session without that setting gets a fresh
temporary folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, creating a local one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs"
        )
    root = tempfile.mkdtemp(prefix="tributary-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_dir(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a fresh, not yet existing folder path ``<parent>/<label>-<random>`` below the work root.

    The folder is not created; the writer that fills it does so.
    """
    base = (parent or work_root(spark)).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe unique name for views, tables and stream queries."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a table stored as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


@contextmanager
def session_settings(spark: SparkSession, wanted: dict[str, str | None]) -> Iterator[None]:
    """Session settings that hold while this is open, then return to what they were; None leaves one as it is."""
    before = {k: spark.conf.get(k) for k, v in wanted.items() if v is not None}
    for key in before:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
