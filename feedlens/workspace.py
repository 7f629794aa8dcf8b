"""Where jobs keep their own files: under the cluster's shared checkpoint folder.

Streaming checkpoints, replayed record logs, materialised tables and checkpointed
DataFrames must live on storage every executor can reach. The cluster names
that folder in ``spark.checkpoint.dir``; jobs read it from the session and never
fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder on shared storage "
            "(or call sparkContext.setCheckpointDir) before running feedlens jobs"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_folder(spark)}/feedlens/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, purpose: str, root: str) -> str:
    """The folder under the shared folder in which all runs of a job over the tables in ``root`` keep their files."""
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/feedlens/{purpose}/{name}"


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Settings for starting a stateful stream: the RocksDB state store unless the session names one.

    The default store keeps all state on the JVM heap; deduplication state
    grows with the number of distinct records, so it belongs off-heap and on
    local disk, checkpointed to the shared folder. A restarted query keeps the
    store recorded in its checkpoint.
    """
    if spark.conf.get(STATE_STORE_PROVIDER, ""):
        return {}
    return {STATE_STORE_PROVIDER: ROCKSDB_STATE_STORE}
