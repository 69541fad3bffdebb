"""Session settings and the shared working folder used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering of timestamps and adaptive
# execution for runtime re-planning (partition coalescing, skew-join splitting,
# runtime broadcast of shuffle outputs that turn out small).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Sizing for a large cluster reading tens of terabytes. Input splits and
# post-shuffle partitions aim at about 256 MB each. A shuffle starts with as many
# partitions as the job's largest one needs (``shuffle_gb``): the driver keeps a
# size per input task and partition, so far more than that costs it memory.
# Adaptive execution merges the small partitions of smaller shuffles
# and splits a skewed partition above 512 MB. The catalog
# (a dimension table) is broadcast while its estimated size is under 64 MB.
# Parquet files are zstd-compressed, smaller than the default at similar speed.
CLUSTER_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def shuffle_partitions(shuffle_gb: int) -> str:
    """Partitions of about 256 MB for a shuffle of ``shuffle_gb``, 200 at least."""
    return str(max(200, 4 * shuffle_gb))


def build_session(master: str | None = None, app_name: str = "shelflake",
                  extra: dict[str, str] | None = None, cluster: bool = False,
                  shuffle_gb: int = 1000) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``cluster=True`` adds ``CLUSTER_SETTINGS`` and sizes shuffles for a job whose
    largest one moves about ``shuffle_gb``; ``extra`` overrides anything.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**JOB_SETTINGS, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    if cluster:
        settings.update(CLUSTER_SETTINGS)
        settings["spark.sql.shuffle.partitions"] = shuffle_partitions(shuffle_gb)
    for key, value in {**settings, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the per-session settings the jobs depend on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their checkpoints and intermediate tables under it. When the
    setting is unset and the session runs in local mode, a private folder is
    created and registered; on a cluster an unset setting is an error, because
    a machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    local = tempfile.mkdtemp(prefix="shelflake-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/shelflake/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")
