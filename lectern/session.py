"""Session-level helpers: where state lives, and small file-system checks.

State written by the warehouse (snapshots, deltas, state tables, stream
checkpoints) goes under a *work root*.  On a cluster that root is the shared
folder named by ``spark.checkpoint.dir``; this module never invents a
machine-local folder unless Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Of tables that the warehouse writes: they are read again once or twice, so their size matters more than the time to pack them.
CODEC = "zstd"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for state, from ``spark.checkpoint.dir``.

    In local mode with no setting, a fresh temporary folder is made and
    registered as the checkpoint directory so later calls agree.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="lectern-")
        sc.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of ``name``."""
    return f"{work_root(spark)}/lectern/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def touch_success(spark: SparkSession, path: str) -> None:
    """Create ``path/_SUCCESS`` (an empty marker file) on the path's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when it does not exist."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def folder_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    p, fs = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength()


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Writes over several folders keep so many files a task open, so that rows need not be sorted by folder first."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(most))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def cut_lineage(df):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a plan, so
    it is computed once; the files survive the loss of an executor.  (An RDD
    checkpoint would compute the plan twice unless cached first.)
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    df.write.parquet(path, compression=CODEC)
    return spark.read.schema(df.schema).parquet(path)
