"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the billing jobs rely on: exact decimals under ANSI rules, UTC wall
# time for timestamps without zone, and adaptive execution so that shuffle
# partition counts, broadcast choices and skewed joins are re-planned at run time.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "cloudbill", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that publish files or keep run records need a folder every executor
    can reach.  The session's checkpoint directory is that folder; it must be
    configured (``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``).
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder shared by all executors) before running jobs that write files"
        )
    return path.rstrip("/")


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` as Spark resolves it: on the cluster's default file system unless it names another."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's outputs."""
    return f"{shared_dir(spark)}/cloudbill-{label}-{uuid.uuid4().hex[:12]}"
