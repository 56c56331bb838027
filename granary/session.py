"""Session settings and the shared work folder.

Jobs that write tables or stage files need a folder every executor can
reach.  That folder is the one the cluster names in ``spark.checkpoint.dir``;
each job run takes a fresh, uniquely named sub-folder of it, so reruns never
see each other's files.  Only a local session with no such setting gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_DIR_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "granary", cores: str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: instants with offsets are read as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and staged files.

    Read from ``spark.checkpoint.dir``.  When it is unset, a local session
    gets a fresh temporary folder (and the setting is filled in); any other
    session must have it configured.
    """
    root = spark.conf.get(WORK_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {WORK_DIR_KEY} to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="granary-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/granary/{name}-{uuid.uuid4().hex[:12]}"


def run_token() -> str:
    """A short unique suffix for names (namespaces, stream queries) of one run."""
    return uuid.uuid4().hex[:10]


@contextmanager
def short_batches(spark: SparkSession, rows: int = 512) -> Iterator[None]:
    """Send at most ``rows`` rows to Python at a time, as texts can be long.

    Holds for jobs that run inside the block; the session's own setting
    returns after it.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)
