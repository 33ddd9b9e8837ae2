"""Session helpers: a configured local session and the shared work folder.

Jobs that must cut lineage or persist state (the fitted model, merged tables,
streaming checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``. Only when no such folder is configured (a laptop or
a test) is a fresh one created; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "surveylens",
                  extra: dict | None = None) -> SparkSession:
    """A local session with AQE on, the web UI off and UTC as session time zone."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new local one only when none is set."""
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="surveylens-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared work folder (next to the checkpoint folder's contents).

    With ``unique`` a fresh random leaf is appended, so a run never sees an
    earlier run's files.
    """
    base = checkpoint_dir(spark).rstrip("/")
    leaf = list(parts) + ([uuid.uuid4().hex] if unique else [])
    return "/".join([base, "surveylens", *leaf])


def partitions_for(spark: SparkSession, rows: int, per_partition: int = 1_000_000) -> int:
    """How many partitions ``rows`` rows need: the session's shuffle partitions, and more once these would hold over ``per_partition`` rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // per_partition))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of queries that run meanwhile are removed when their query ends.

    Otherwise they stay until the driver collects garbage, and fill the disks in a long row of jobs.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, which may be a glob pattern, names anything in the file system that Spark reads it from."""
    hpath, fs = _fs(spark, path)
    return bool(fs.globStatus(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    hpath, fs = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return fs.exists(hpath)
