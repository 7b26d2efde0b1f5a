"""Session helpers: a UTC session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def utc_session(master: str = "local[*]", shuffle_partitions: int = 8,
                app_name: str = "spotflow") -> SparkSession:
    """Build (or reuse) a session with the time zone pinned to UTC.

    All timestamps in the tables are UTC instants; days and hours are derived in UTC.
    Adaptive execution stays on so that shuffle partitions are coalesced and skewed
    join partitions are split at run time.
    """
    return (SparkSession.builder.master(master).appName(app_name)
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.ui.enabled", "false")
            .getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster that setting (or a folder already given to
    ``SparkContext.setCheckpointDir``) names a folder every executor can reach, and a
    missing one is an error. Only in local mode (single-machine runs and tests) is a
    fresh folder under the system temp dir taken when neither is set; it is handed to
    the context, so later calls agree.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spotflow-ckpt-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def folders_listed_in_groups(spark: SparkSession) -> Iterator[None]:
    """Tables opened meanwhile have their folders listed by one task per core.

    Spark's own setting starts a task for each folder, which takes longer than listing it when
    a table has a small folder per supplier.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local helpers can open the path."""
    return path[5:] if path.startswith("file:") else path


def is_local(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:") or os.path.isabs(path)
