"""Session settings and the shared work folder for lineage cuts and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "themetide",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time and splits skewed join partitions; the session time zone is
    pinned to UTC because ``loaded_at`` is a time-zone-free landing time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    On a cluster this must be the folder named by ``spark.checkpoint.dir``
    (a shared file system every executor can reach). Only a local-mode
    session without that setting gets a private temporary folder, which is
    then recorded in the session so that every later call agrees.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster")
        configured = tempfile.mkdtemp(prefix="themetide-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared work root."""
    root = work_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
