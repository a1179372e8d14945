"""Spark session defaults and the shared work folder.

Jobs that write intermediate tables (snapshots, stream sinks, lineage cuts) put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared storage on a
cluster, so it is read from the session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "matchframe", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job here expects (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir`` of the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (for example an HDFS or "
            "object-store folder) so jobs can write intermediate tables"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the work folder for one run of one job."""
    return f"{work_dir(spark)}/matchframe/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured work folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark))


def checkpoint_table(spark: SparkSession, df, purpose: str = "saved"):
    """Write ``df`` once as a Parquet table in a new folder below the work folder and return a
    DataFrame reading it, so plans that branch from it several times read it (pruning columns per
    branch) instead of recomputing its lineage; it also survives the loss of executors."""
    path = new_run_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
