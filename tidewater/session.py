"""Session defaults and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for: adaptive execution (partition coalescing and
# skew-join splitting at runtime), UTC as the session zone, no web UI, and stream state in
# RocksDB (kept on local disk with changelog checkpoints, so large per-key state does not
# have to fit in executor memory).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tidewater",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`DEFAULT_CONF`; ``master`` is left to the launcher when None."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir``, or else the
    folder given to ``SparkContext.setCheckpointDir``.

    Jobs write checkpoints, stream state and rewritten tables below it, so that every
    executor and a restarted driver see the same files. It must be set by the deployment.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below :func:`shared_root`."""
    return f"{shared_root(spark)}/tidewater/{job}/{uuid.uuid4().hex}"
