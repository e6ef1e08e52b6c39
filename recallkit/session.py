"""Session-level helpers: the shared work folder and Hadoop file-system access.

Tables that a job writes (warehouse versions, staging, report, stream checkpoints) live
under the folder the cluster names in ``spark.checkpoint.dir``. Only when that setting is
absent (a local session, as in tests) is a private temporary folder created and set.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, set up once per session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="recallkit-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root, unique to this run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def modified_at(spark: SparkSession, path: str) -> int:
    """When a file or folder last changed, in epoch milliseconds."""
    fs, hpath = _jvm_path(spark, path)
    return fs.getFileStatus(hpath).getModificationTime()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it does not exist."""
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to commit a table version)."""
    fs, hpath = _jvm_path(spark, path)
    fs.create(hpath, True).close()
