"""Session-level helpers: where jobs keep their state, and size-checked broadcasts.

Jobs never change session settings they did not create.  Streaming
checkpoints, table versions and other intermediate folders live under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``); only when a
session has none (a local test session) is a private one created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may hold to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint folder.

    When a local session has none, a private folder is created and set as the
    checkpoint folder, so later calls in the same session agree.  On a cluster
    that is an error: each machine would see a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tillstream-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def listing_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark``, for streams of many small files.

    Spark looks up the files of each batch in a task for every file, up to ten
    thousand of them; here, a few tasks for each core share them.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)
    return own


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_pattern(folder: str, name: str) -> str:
    """A pattern for the path of a table, to read it as a stream whether it is one file or a folder of part files.

    File streams take a folder or a pattern, not the plain path of one file.
    """
    return f"{folder.rstrip('/')}/{name}.[p]arquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it really is small.

    The frame is first written to the shared checkpoint folder (cutting its
    lineage, so it is computed once), then counted; above ``max_rows`` it is
    returned unmarked and the planner falls back to a shuffled join.
    """
    shared_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    n = saved.limit(max_rows + 1).count()
    return F.broadcast(saved) if n <= max_rows else saved


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath)


def modified_at(spark: SparkSession, path: str) -> int | None:
    """When a file was last written, in epoch milliseconds; None if it does not exist."""
    hpath, fs = _file_system(spark, path)
    return fs.getFileStatus(hpath).getModificationTime() if fs.exists(hpath) else None


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (none if it does not exist)."""
    hpath, fs = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` finished (its success marker exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")
