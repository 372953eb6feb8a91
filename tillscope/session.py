"""Session helpers: a tuned local session and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tillscope",
                  conf: dict | None = None) -> SparkSession:
    """Local session with adaptive execution, UTC session time and no web UI.

    On a cluster, submit with the cluster's own master and keep these settings; size
    ``spark.sql.shuffle.partitions`` so a shuffle partition stays near 128-256 MB.
    """
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and tables written by jobs.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a
    local-mode session without that setting gets a fresh private folder; a cluster session
    without it is an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    local = tempfile.mkdtemp(prefix="tillscope-")
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run has used, under the shared folder, for one job's outputs."""
    return os.path.join(shared_dir(spark), "tables", job, uuid.uuid4().hex)
