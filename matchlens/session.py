"""Session helpers: locating the shared work folder and building a local session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables, streaming progress and lineage checkpoints all live below it,
    so every executor can reach them. The setting must be present: on a cluster
    it names shared storage, and a machine-local fallback would break recovery.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    # setCheckpointDir() adds a unique child folder; use its parent as the shared root.
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        # A single-machine session: its own temporary folder is reachable by every task.
        root = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
    )


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder for one job's output."""
    return "/".join([work_dir(spark), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared work folder (for one run's output)."""
    return job_dir(spark, *parts, uuid.uuid4().hex[:12])


def local_session(app_name: str = "matchlens", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings used by tests and timing runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("MATCHLENS_DRIVER_MEMORY", "8g"))
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.config("spark.ui.showConsoleProgress", "false").getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
