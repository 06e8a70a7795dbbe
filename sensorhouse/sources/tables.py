"""Warehouse tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorhouse.session import prepare_session


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a warehouse folder."""
    prepare_session(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sensor_events(spark: SparkSession, folder: str) -> DataFrame:
    """The typed event feed: one row per delivered record."""
    return read_table(spark, folder, "sensor_events")


def sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines: one row per physical line of a JSON-lines landing file."""
    return read_table(spark, folder, "sensor_lines")


def buildings(spark: SparkSession, folder: str) -> DataFrame:
    """The nested building registry."""
    return read_table(spark, folder, "buildings")


def room_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Expected reading ranges per room type."""
    return read_table(spark, folder, "room_templates")
