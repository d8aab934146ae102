"""Session settings the jobs rely on.

All times are UTC; payload times are parsed with ``try_cast`` so ANSI mode
can stay on.  Adaptive execution is enabled so joins against small
dimensions become broadcasts only when their measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and skewed shuffle partitions are
split at runtime.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "vigil",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and state versions.

    This is ``spark.checkpoint.dir``, which must name storage that all executors
    share.  Where it is unset, a session on one machine gets a folder of its own; on a
    cluster the job stops, since executors would not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="vigil-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint root for one run's written tables."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, by: str | None = None):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used at stage boundaries of long jobs: a later stage that reads a result
    several times scans compact columnar files instead of recomputing it,
    plans stay short, and a lost executor is recovered from the written
    files rather than from the start of the job.  Each call writes a new
    folder, so a rerun never reads another run's files.  ``by`` names a column whose values get
    a folder each, for readers that need one value at a time.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path, partitionBy=by)
    return spark.read.parquet(path)
