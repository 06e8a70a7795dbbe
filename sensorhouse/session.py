"""Session settings the engine relies on, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SCRATCH_KEY = "spark.checkpoint.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job's answer depends on.

    Hours and days are UTC, and timestamps are written to Parquet as
    UTC-annotated microseconds rather than legacy INT96.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one (a laptop or a test run) gets a fresh temporary
    folder, registered as its checkpoint directory.  On a cluster it must be set,
    as executors do not share the machine's own folders.
    """
    root = spark.conf.get(_SCRATCH_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_SCRATCH_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="sensorhouse-")
        spark.conf.set(_SCRATCH_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name under the scratch root that no earlier run has used."""
    return f"{scratch_root(spark)}/sensorhouse/{purpose}/{uuid.uuid4().hex}"
