"""Session helpers: building a session and locating shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "trendlens", master: str | None = None,
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """A session tuned for the report jobs: AQE on, UI off, UTC clock.

    ``checkpoint_dir`` names the shared folder for checkpoints and job output
    (``spark.checkpoint.dir``); it can only be set when the session starts.
    """
    builder = SparkSession.builder.appName(app_name)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session without either gets a private folder of its own,
    because there every task runs on this machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    context_dir = current.get() if current.isDefined() else None
    if not base:
        base = context_dir
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder")
        base = tempfile.mkdtemp(prefix="trendlens-")
    if not context_dir:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/trendlens/{name}/{uuid.uuid4().hex}"
