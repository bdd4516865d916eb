"""Session defaults and the shared working folder.

Jobs that write (tables, checkpoints, stream progress) need a location every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; jobs
read it from the session instead of inventing a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tradewind", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder from ``spark.checkpoint.dir``.

    On a cluster the setting is required: job state in a machine-local folder
    would not survive the loss of an executor.  A local-mode session without
    the setting (one machine, nothing to lose) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradewind-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder, unique to one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
