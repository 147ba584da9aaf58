"""Session-level settings the jobs read: the shared work folder and sizing."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables at or below this many rows and bytes are broadcast to every task.  Both
# are measured before the hint is applied, so nothing grows past them.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 << 20


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables written between steps.

    Jobs that save intermediate results (PageRank rounds, stored tables,
    quarantine tables) put them under the cluster's checkpoint folder, named by
    ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``.  It must be
    on storage every executor can reach, so on a cluster it is never invented
    here; only a local-mode session without one gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # In local mode every executor runs on this machine, so a local folder
        # is shared by all of them.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-work-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the work root for one job run."""
    return f"{work_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows and
    :data:`BROADCAST_MAX_BYTES` bytes, as measured; otherwise leave the join to a
    shuffle (where adaptive execution splits skewed keys)."""
    size = F.lit(0)
    for name, kind in df.dtypes:
        column = F.col(f"`{name}`")
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(column), F.lit(0))
        elif kind.startswith(("array", "map", "struct")):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0))
        else:
            size = size + F.lit(8)
    found = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()
    return F.broadcast(df) if found["rows"] <= max_rows and found["bytes"] <= BROADCAST_MAX_BYTES else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on whatever file system its URI names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path`` (and its folders), replacing any file
    there; creation is a single metadata operation on the file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hadoop_path, True).close()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (none when it does not exist)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds the ``_SUCCESS`` marker that Spark's output
    committer writes once every file of a job is in place."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def new_attempt(folder: str) -> str:
    """A fresh sub-folder of ``folder`` for one attempt at writing a result.

    Results that a stopped run may have half-written are written as attempts
    rather than overwritten, so nothing is ever deleted; readers take the
    attempt that the output committer marked complete.
    """
    return f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex[:12]}"


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The path of a complete attempt under ``folder``, if there is one."""
    for name in sorted(list_folders(spark, folder)):
        if name.startswith("attempt=") and is_complete(spark, f"{folder.rstrip('/')}/{name}"):
            return f"{folder.rstrip('/')}/{name}"
    return None


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a runtime SQL setting for the duration of a block, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
