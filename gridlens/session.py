"""Session helpers: a configured session for scripts and a shared work folder.

Library operators never configure the session they are given.  Jobs that must
write intermediate tables (landing, streaming state) put them under the
cluster's checkpoint folder, read from ``spark.checkpoint.dir``; only when it is
unset (a laptop or a test) do we create one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "gridlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    AQE re-plans joins and coalesces shuffle partitions at run time; the UI is
    off because batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach; a
    machine-local folder would lose data with its machine, so an unset value is
    an error there.  Only a local-mode session (a laptop, a test) without the
    setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (e.g. on HDFS or "
                               "object storage) before running jobs that write intermediate tables")
        configured = tempfile.mkdtemp(prefix="gridlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared checkpoint folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "gridlens", uuid.uuid4().hex, *parts])


def data_path(data_dir: str, table: str) -> str:
    """Location of a landed table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")
