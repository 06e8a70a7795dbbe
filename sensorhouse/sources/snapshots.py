"""Publishing several tables in one step, so that readers never see half of a run.

A run writes its tables to a folder of its own.  One small file in the
``published`` folder then names that folder, and from then on readers use it.
Spark moves a finished file into place in one step, so a run is published whole
or not at all.  A failed run leaves the last published tables as they were, and
a reader of an older run can finish, since old runs are kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_MANIFEST = "version bigint, run string, published_at timestamp, row_counts map<string, bigint>"


def published_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every published run: version, run, published_at and row_counts by table name; empty before the first."""
    try:
        return spark.read.schema(_MANIFEST).parquet(f"{folder}/published")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _MANIFEST)


def _latest(versions: DataFrame):
    # Two runs that publish at the same time may share a version; the run's name then decides for every reader.
    return versions.orderBy(F.desc("version"), F.desc("run")).first()


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> dict[str, int]:
    """Write all ``tables`` and publish them together as the next version; returns the row count of each."""
    run = uuid.uuid4().hex
    counts = {}
    for name, table in tables.items():
        written = Observation(name)
        table.observe(written, F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/runs/{run}/{name}")
        counts[name] = written.get["n"]
    last = _latest(published_versions(spark, folder))
    entry = spark.createDataFrame([(last.version + 1 if last else 1, run, None, counts)], _MANIFEST)
    entry.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{folder}/published")
    return counts


def read_published(spark: SparkSession, folder: str, *names: str, version: int | None = None) -> list[DataFrame]:
    """The named tables, all from the same run: the latest published, or that of an earlier ``version``.

    Raises LookupError if there is no such version.
    """
    versions = published_versions(spark, folder)
    found = _latest(versions if version is None else versions.where(F.col("version") == version))
    if found is None:
        raise LookupError(f"{folder} has no published tables" + (f" of version {version}" if version is not None else ""))
    return [spark.read.parquet(f"{folder}/runs/{found.run}/{name}") for name in names]
