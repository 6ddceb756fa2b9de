"""Session helpers: a local session for development and the shared work folder for job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a lookup table is never broadcast; such tables are joined by shuffle instead.
BROADCAST_ROW_LIMIT = 200_000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "postpulse") -> SparkSession:
    """A local session with the settings the library assumes: UTC, AQE, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every executor sees.
    Only a local-mode session without that setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="postpulse-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    elif not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.removeprefix("file:")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def small(rows: DataFrame) -> DataFrame:
    """``rows``, marked for broadcast if there are few of them."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROW_LIMIT else rows
