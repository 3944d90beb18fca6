"""Session settings and the shared folder that jobs write state and outputs to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"

# Settings every job relies on: UTC session clock (event dates are UTC dates), ANSI
# arithmetic, adaptive execution with skew-join splitting and partition coalescing.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Streaming state (seen document ids, open windows) can outgrow memory: keep it in RocksDB.
    STATE_STORE_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHARED_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "atalaya", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The state of the live rankings has timers, which Spark's default store can't hold.
    spark.conf.set(STATE_STORE_KEY, BASE_CONF[STATE_STORE_KEY])
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.  Only a
    local session without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get(SHARED_DIR_KEY, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(SHARED_DIR_KEY, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"{SHARED_DIR_KEY} must name a shared folder on a cluster")
    made = tempfile.mkdtemp(prefix="atalaya-shared-")
    spark.conf.set(SHARED_DIR_KEY, made)
    spark.sparkContext.setCheckpointDir(made)
    return made


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/atalaya/{purpose}-{uuid.uuid4().hex[:12]}"


def env_master(default: str = "local[*]") -> str:
    return os.environ.get("ATALAYA_MASTER", default)
