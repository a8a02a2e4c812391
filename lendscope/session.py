"""Spark session defaults and the shared work folder used for staged writes."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock, ANSI arithmetic, adaptive execution
# (partition coalescing and skew-join splitting), no web UI and a disk-backed
# streaming state store.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Streaming state (payment de-duplication and running totals) lives in RocksDB
    # on local disk with checkpointed changes, so it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "lendscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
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
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs depend on on an existing session."""
    for key in (
        "spark.sql.session.timeZone",
        "spark.sql.adaptive.enabled",
        "spark.sql.sources.partitionOverwriteMode",
    ):
        spark.conf.set(key, DEFAULT_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged tables, stored models and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir`` (not the per-application
    subfolder Spark creates inside it, so a later session finds what an
    earlier one stored).  Only a local session with no such setting gets a
    private temporary folder, which is then also installed as the checkpoint
    directory so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="lendscope-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the shared checkpoint root for one run of a job."""
    run_id = uuid.uuid4().hex[:12]
    return "/".join([checkpoint_root(spark), "lendscope", *parts, run_id])


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` URI, or None for remote stores."""
    if path.startswith("file:"):
        stripped = path[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    if "://" not in path and os.path.isabs(path):
        return path
    return None
