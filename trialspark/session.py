"""Spark session construction and the shared working folder.

Jobs that write tables, checkpoints or streaming state need a folder every
executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``; it is read from the session.  Only on a local master,
where no shared folder is configured, does the package create one of its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOT_KEY = "trialspark.localRoot"


def build_session(
    master: str | None = None,
    app_name: str = "trialspark",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the registry workload.

    Adaptive execution stays on so Spark coalesces small shuffle partitions,
    splits skewed join partitions and turns joins into broadcasts only when the
    measured side is small.  The web UI is off: batch jobs do not serve pages.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_conf(
    executors: int,
    cores_per_executor: int,
    target_partition_mb: int = 256,
) -> dict[str, str]:
    """Settings for a large cluster reading many terabytes of extracts.

    Scans split files into partitions of about ``target_partition_mb``; shuffles
    start with three partitions per core and adaptive execution coalesces
    them to the same target size (size first, not parallelism first).  A shuffle partition several times the
    median and above the target size is split when it feeds a join, which is
    how a registry number holding a large share of a child table is handled.
    Broadcasts stay at Spark's measured-size threshold.
    """
    target = f"{target_partition_mb}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": target,
        "spark.sql.files.maxPartitionBytes": target,
        "spark.sql.shuffle.partitions": str(max(200, executors * cores_per_executor * 3)),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.ui.enabled": "false",
    }


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    context = _context(spark)
    if context is not None:
        value = context.getConf().get("spark.checkpoint.dir", None)
    return value or None


def _is_local(spark: SparkSession) -> bool:
    context = _context(spark)
    master = context.master if context is not None else spark.conf.get("spark.master", "")
    return master.startswith("local")


def _set_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    context = _context(spark)
    if context is None:
        spark.conf.set("spark.checkpoint.dir", folder)
    elif context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, dumps, checkpoints and stream state.

    It is ``spark.checkpoint.dir`` when the session names one.  On a local
    master without that setting a fresh folder is created once per session and
    registered as the checkpoint directory, so ``DataFrame.checkpoint`` works
    too.  A cluster without the setting is an error: a machine-local folder
    would not be visible to the other executors.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        _set_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    local = spark.conf.get(_LOCAL_ROOT_KEY, None)
    if local:
        return local
    if not _is_local(spark):
        raise ValueError("spark.checkpoint.dir is not set; name a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="trialspark-")
    spark.conf.set(_LOCAL_ROOT_KEY, local)
    _set_checkpoint_dir(spark, os.path.join(local, "checkpoints"))
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory; return it."""
    root = work_root(spark)
    context = _context(spark)
    if context is None:
        return spark.conf.get("spark.checkpoint.dir", root)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(os.path.join(root, "checkpoints"))
    return context.getCheckpointDir()
