"""Spark session settings that the warehouse jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution re-plans joins and shuffle
# sizes at run time (broadcasting only sides whose materialized size is
# measured small, splitting skewed partitions), dates stay in UTC, and the
# web UI stays off for batch runs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (one row per deduplicated key) can outgrow memory; RocksDB spills to disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "martkit",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the warehouse's settings."""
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


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables and checkpoints live under it, so they survive the loss
    of any executor. On a cluster a session without the setting is a
    configuration error, since a machine-local folder would not be shared;
    only a single-machine ``local`` session gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="martkit-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running warehouse jobs"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
