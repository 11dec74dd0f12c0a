"""Spark session defaults and the shared scratch area for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every catalogkit job relies on: adaptive execution (runtime
# coalescing and skew splitting of shuffle partitions), UTC session time and
# Arrow transfer for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dimension tables and per-value summaries below this are sent to every executor.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "catalogkit", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with catalogkit's defaults.

    On a cluster leave ``master`` unset so spark-submit decides; pass
    ``local[N]`` for a single machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, naming one only if unset.

    Clusters name a shared folder in ``spark.checkpoint.dir``; jobs write their
    intermediate and output tables under it. Only when nothing is configured
    (a local session) is a fresh local folder created; on a cluster, where
    executors would not share it, a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="catalogkit-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, job: str) -> str:
    """A new, unique folder path for one run of ``job`` under the shared area.

    The folder is not created; Spark writers create it. Each run gets its own
    path, so runs never overwrite each other.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    base = base.rstrip("/")
    return f"{base}/catalogkit/{job}/{uuid.uuid4().hex}"
