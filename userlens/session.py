"""Session construction and shared working folders.

Jobs that must cut lineage or keep stored tables write under the folder
named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage (HDFS, S3, ...), or in the warehouse where it is not set.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings that every production session of these jobs should carry.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "userlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables, the same for every application.

    That is ``spark.checkpoint.dir``, or a folder in the warehouse where it
    is not set.  Spark's own checkpoints go to a new folder below it per
    application.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/userlens-work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/userlens/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, feed: str) -> str:
    """The folder where a job keeps its tables and progress for one feed, found again by later runs."""
    return f"{work_dir(spark)}/userlens/{job}/{hashlib.sha256(feed.rstrip('/').encode()).hexdigest()[:16]}"
