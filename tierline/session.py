"""Session helpers: a local session for development, and the shared work folder.

Jobs that write tables, checkpoints or stream progress place them under the shared
folder the cluster names in `spark.checkpoint.dir`. The setting is read from the
session; only a local session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.driver.memory": "8g",
}


def local_session(cores: int | str = "*", app: str = "tierline", **extra: str) -> SparkSession:
    """A local[cores] session with adaptive execution and UTC time."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**LOCAL_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    Uses the session's checkpoint folder. A local session without one gets a fresh
    temporary folder; a cluster session without one is an error, since a folder on
    one machine is not visible to the executors of another.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_SETTING)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tierline-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tierline/{label}-{uuid.uuid4().hex[:12]}"
