"""Runs: stretches of a device's readings in which something stays the same.

A window over all readings of a device would put a busy device through one task.
So each hour of each device is cut into runs on its own, in a window over that
hour.  Only the runs, with their first and last time, then meet in a window over
the device, which joins those that continue from one hour into the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.functions.timefn import utc_hour
from sensorhouse.settings import DEFAULT_HEALTH, TYPED_ARRIVAL, HealthRules


def _run_number(state: str, device_part: list[str], order: list[str]) -> Column:
    """Counts up whenever ``state`` differs from the row before."""
    rows = Window.partitionBy(*device_part).orderBy(*order)
    same = F.coalesce(F.lag(F.struct(state)).over(rows) == F.struct(state), F.lit(False))
    return F.when(same, 0).otherwise(1)


def device_runs(silver: DataFrame, state: Column) -> DataFrame:
    """The longest runs of a device's consecutive Silver rows with equal ``state``.

    Rows are in order of time, then arrival.  Returns one row per run:
    device_id, run (1, 2, ... per device), state, first_at, last_at, next_at (the
    time of the device's next row, null after its last run), readings and
    peak_temperature.  ``state`` must not be null.
    """
    hour = ["device_id", "hour"]
    order = ["timestamp", *TYPED_ARRIVAL]
    rows = silver.select("device_id", *order, "temperature", utc_hour("timestamp").alias("hour"), state.alias("state"))
    rows = rows.withColumn("starts", _run_number("state", hour, order))
    rows = rows.withColumn("part", F.sum("starts").over(Window.partitionBy(*hour).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    parts = rows.groupBy(*hour, "part").agg(
        F.first("state").alias("state"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"),
        F.count("*").alias("readings"), F.max("temperature").alias("peak_temperature"),
    )
    order = ["hour", "part"]
    parts = parts.withColumn("starts", _run_number("state", ["device_id"], order))
    parts = parts.withColumn("run", F.sum("starts").over(Window.partitionBy("device_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    runs = parts.groupBy("device_id", "run").agg(
        F.first("state").alias("state"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.sum("readings").alias("readings"), F.max("peak_temperature").alias("peak_temperature"),
    )
    return runs.withColumn("next_at", F.lead("first_at").over(Window.partitionBy("device_id").orderBy("run")))


def location_history(silver: DataFrame) -> DataFrame:
    """Where each device was, as periods: a new one begins whenever building, floor or room changes.

    Names are no part of the place, so a renamed room changes nothing.  The last
    period is open (valid_to is null).
    """
    place = F.struct("building_id", "floor", "room_id")
    return device_runs(silver, place).select(
        "device_id", F.col("run").alias("version"), "state.*",
        F.col("first_at").alias("valid_from"), F.col("next_at").alias("valid_to"), F.col("readings").alias("total_events"),
    )


def overheating_episodes(silver: DataFrame, rules: HealthRules = DEFAULT_HEALTH) -> DataFrame:
    """Stretches of readings above the alert temperature, each until the device's next cooler reading.

    Silence does not end an episode.  One that no cooler reading has followed yet
    has no recovered_at.
    """
    hot = device_runs(silver, F.col("temperature") > rules.alert_above_temperature).where("state")
    number = F.row_number().over(Window.partitionBy("device_id").orderBy("run")).cast("bigint")
    return hot.select(
        "device_id", number.alias("episode"), F.col("first_at").alias("started_at"), F.col("last_at").alias("last_hot_at"),
        F.col("next_at").alias("recovered_at"), "readings", "peak_temperature",
    )
