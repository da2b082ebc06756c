"""Spark session settings shared by jobs, tests and the command line."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "tarmac", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job relies on.

    Times are UTC throughout, so the session zone is pinned. AQE stays on so
    shuffle partitions coalesce on small inputs and skewed joins split at run
    time; the hub airport carries more than half of all flights.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that jobs need on a session created elsewhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


_LOCAL_CHECKPOINTS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in spark.checkpoint.dir.

    On a cluster this must be a shared file system path, so it is read from
    the session. Only when it is unset (a local run or a test) is a private
    folder created, once per application, and registered.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        path = _LOCAL_CHECKPOINTS.get(sc.applicationId)
        if path is None:
            path = tempfile.mkdtemp(prefix="tarmac-ckpt-")
            _LOCAL_CHECKPOINTS[sc.applicationId] = path
    sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new sub-folder under the checkpoint folder for a job's own output."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
