"""Spark session settings and shared scratch locations.

The jobs are plain DataFrame plans, so the only settings that matter are
the ones that let Spark re-plan at run time: adaptive execution (partition
coalescing, skew-join splitting, runtime broadcast conversion) and a UTC
session time zone so that calendar days are the same on every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; a cluster may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster reading tens of terabytes: many
# initial shuffle partitions that adaptive execution coalesces to about
# 256 MB each, larger scan splits, skew splitting for partitions far above
# the median, a larger size-checked broadcast limit, and the RocksDB state
# store so that streaming de-duplication state lives on local disk.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "partgraph",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
    profile: str = "default",
) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``profile="cluster"`` adds :data:`CLUSTER_CONF`. ``checkpoint_dir`` is
    only applied when the cluster has not named one already, so a shared
    folder chosen by the cluster always wins.
    """
    if profile not in ("default", "cluster"):
        raise ValueError("profile must be 'default' or 'cluster'")
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(CLUSTER_CONF if profile == "cluster" else {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not configured_checkpoint_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getCheckpointDir()
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a single-machine
    (``local``) session without one gets a fresh folder of its own; on a
    cluster an unset folder is an error, since a machine-local folder would
    not be visible to other executors.
    """
    value = configured_checkpoint_dir(spark)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; name a folder that every executor can reach"
            )
        value = tempfile.mkdtemp(prefix="partgraph-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/partgraph-{name}-{uuid.uuid4().hex}"
