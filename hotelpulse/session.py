"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "hotelpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    On a cluster leave ``master`` unset so the launcher decides; the shuffle
    partition count should then follow the data size (AQE coalesces small ones).
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
        # Streaming state lives in RocksDB (off-heap, spills to local disk) and
        # checkpoints only the changes of each micro-batch.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        # Checkpointed DataFrames (used to fix a plan before numbering rows) are
        # removed by Spark once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the deployment names for checkpoints.

    Read from the context's checkpoint directory or ``spark.checkpoint.dir``.
    Jobs that must cut lineage or keep streaming state put their files below it.
    Only a local-mode session without one gets a fresh folder of its own; on a
    cluster the setting is required, since a machine-local folder would not be
    visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared location")
        root = tempfile.mkdtemp(prefix="hotelpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
