"""Cheap estimates with stated error bounds.

Distinct counts use HyperLogLog sketches and quantiles use Greenwald-Khanna
summaries; both are built per partition and merged, so no group's rows are
ever gathered in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.timefn import utc_hour


def approx_unique_devices(silver: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per building and UTC hour.

    A sketch starts as a short list of the devices seen and grows with them, up
    to the size that ``relative_sd`` asks for, so many small groups stay small.
    """
    log_size = max(math.ceil(2 * math.log2(1.04 / relative_sd)), 4)
    # A sketch passes over empty strings; with a prefix an empty device_id counts as a device.
    device = F.concat(F.lit("="), "device_id")
    return (
        silver.withColumn("event_hour", utc_hour("timestamp"))
        .groupBy("building_id", "event_hour")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(device, log_size)).alias("approx_devices"))
    )


def approx_temperature_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per room: exact row count and approximate median, 95th and 99th percentile temperature.

    The rank error of each estimate is at most n / accuracy.
    """
    q = F.percentile_approx("temperature", [0.5, 0.95, 0.99], accuracy)
    return (
        silver.groupBy("room_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("room_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


def heavy_devices(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Devices sending at least ``share`` of all rows with a device_id, with their row counts.

    Counts are combined map-side, so only one row per device and partition is
    shuffled however hot a device is; the total is a scalar over the same
    per-device table.  The counts are exact, which is within any error bound.
    """
    counts = (
        events.filter(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    everything = counts.agg(F.sum("approx_rows")).scalar()
    return counts.filter(F.col("approx_rows") >= F.lit(share) * everything)
