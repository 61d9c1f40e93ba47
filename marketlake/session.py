"""Session settings and the shared folder for checkpoints and job state.

The caller owns the SparkSession; `build_session` is a convenience for command-line runs and
tests. Jobs that cut lineage or keep streaming state put it under the folder the cluster names in
`spark.checkpoint.dir`, because that folder is shared by every executor and survives the loss of
any of them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming state (one entry per sale id prefix) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "marketlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It comes from `spark.checkpoint.dir` or an earlier `setCheckpointDir`. Only a local-mode
    session without one gets a fresh temporary folder, since there a local folder is shared by
    every task; on a cluster an unset folder is an error rather than a silent local path.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="marketlake-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for one run's state."""
    base = checkpoint_root(spark)
    return f"{base}/marketlake/{purpose}-{uuid.uuid4().hex[:12]}"
