"""Analyses of Silver: rankings, roll-ups, coverage, lateness, moves, gaps, anomalies.

One device sends about a tenth of all readings, so nothing here puts all of a
device's rows through one task: per-device measures use partial (map-side)
aggregation, and the gap finder splits each device's timeline into time
buckets and stitches the bucket edges from a small per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.functions.numeric import exact_mean, round2, total
from sensorhouse.functions.timefn import minutes_between, utc_date, utc_hour, utc_hour_of_week
from sensorhouse.settings import DEFAULT_HEALTH, HealthRules, TYPED_ARRIVAL


def busiest_devices(silver: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` devices by Silver events, ranked 1.., ties by device_id."""
    counts = silver.groupBy("device_id").agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("device_id").asc()]
    leaders = counts.orderBy(*order).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "device_id", "events"
    )


def building_metrics(silver: DataFrame) -> DataFrame:
    """Per building: events, devices, rooms, mean temperature, total energy, mean occupancy."""
    return silver.groupBy("building_id", "building").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("device_id").alias("unique_devices"),
        F.count_distinct("room_id").alias("unique_rooms"),
        round2(exact_mean("temperature")).alias("average_temperature"),
        round2(total("energy_usage")).alias("total_energy_usage"),
        round2(exact_mean("occupancy")).alias("average_occupancy"),
    )


def daily_energy_by_building(silver: DataFrame) -> DataFrame:
    """Per UTC day and building_id: total energy, events and distinct devices."""
    return (
        silver.withColumn("event_date", utc_date("timestamp"))
        .groupBy("event_date", "building_id")
        .agg(
            round2(total("energy_usage")).alias("total_energy_usage"),
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("device_id").alias("device_count"),
        )
    )


def hourly_energy_by_room_type(silver: DataFrame) -> DataFrame:
    """Per UTC hour and room type: total and mean energy, events and distinct devices."""
    return (
        silver.withColumn("event_hour", utc_hour("timestamp"))
        .groupBy("event_hour", "room_type")
        .agg(
            round2(total("energy_usage")).alias("total_energy_usage"),
            round2(exact_mean("energy_usage")).alias("average_energy_usage"),
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("device_id").alias("device_count"),
        )
    )


def device_hourly_coverage(silver: DataFrame) -> DataFrame:
    """Per device: distinct UTC hours with events, and the first and last such hour."""
    hours = silver.select("device_id", utc_hour("timestamp").alias("hour")).distinct()
    return hours.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("active_hours"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    )


def room_occupancy_profile(silver: DataFrame) -> DataFrame:
    """Per room and UTC hour of the week: readings, mean occupancy (exact, 2 dp) and peak occupancy."""
    return (
        silver.withColumn("hour_of_week", utc_hour_of_week("timestamp"))
        .groupBy("room_id", "hour_of_week")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            round2(exact_mean("occupancy")).alias("average_occupancy"),
            F.max("occupancy").alias("peak_occupancy"),
        )
    )


def late_events(silver: DataFrame, late_after_minutes: float = 60.0) -> DataFrame:
    """Per UTC event date: events, those ingested over an hour late, and the largest lag."""
    lag = minutes_between("ingested_at", "timestamp")
    return (
        silver.select(utc_date("timestamp").alias("event_date"), lag.alias("lag"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("lag") > F.lit(late_after_minutes)).alias("late_events"),
            round2(F.max("lag")).alias("max_lag_minutes"),
        )
    )


def _time_order():
    return F.struct("timestamp", *TYPED_ARRIVAL)


def moved_devices(silver: DataFrame) -> DataFrame:
    """Devices seen in two or more rooms, with the first and last room by time."""
    per_room = silver.groupBy("device_id", "room_id").agg(
        F.min(_time_order()).alias("_first"), F.max(_time_order()).alias("_last")
    )
    return (
        per_room.groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("rooms"),
            F.min_by("room_id", "_first").alias("first_room_id"),
            F.max_by("room_id", "_last").alias("last_room_id"),
        )
        .filter("rooms >= 2")
    )


def room_renames(silver: DataFrame) -> DataFrame:
    """Rooms reported under two or more location descriptions, with first and last name."""
    variant = ("building_id", "building", "floor", "room", "room_type")
    per_variant = silver.groupBy("room_id", *variant).agg(
        F.min(_time_order()).alias("_first"), F.max(_time_order()).alias("_last")
    )
    return (
        per_variant.groupBy("room_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.min_by("room", "_first").alias("first_room"),
            F.max_by("room", "_last").alias("last_room"),
        )
        .filter("variants >= 2")
    )


def consecutive_gaps(silver: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Every pair of a device's consecutive distinct event times: device_id, gap_start, gap_end.

    Equal timestamps never make a gap, so a pile of identical times (a
    clock reset) collapses map-side before any window sees it.  Pairs inside
    a (device, time bucket) come from a window over that bucket only; pairs
    that straddle buckets come from the first and last time of each
    non-empty bucket, a table far smaller than Silver.
    """
    bucket_micros = bucket_hours * 3_600_000_000
    events = silver.select("device_id", "timestamp").distinct().select(
        "device_id",
        "timestamp",
        F.floor(F.unix_micros("timestamp") / F.lit(bucket_micros)).alias("_bucket"),
    )
    inner_w = Window.partitionBy("device_id", "_bucket").orderBy("timestamp")
    inner = events.select(
        "device_id", F.lag("timestamp").over(inner_w).alias("gap_start"), F.col("timestamp").alias("gap_end")
    )
    edges = events.groupBy("device_id", "_bucket").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    edge_w = Window.partitionBy("device_id").orderBy("_bucket")
    across = edges.select(
        "device_id", F.lag("_last").over(edge_w).alias("gap_start"), F.col("_first").alias("gap_end")
    )
    return inner.unionByName(across).filter(F.col("gap_start").isNotNull())


def offline_intervals(
    silver: DataFrame, rules: HealthRules = DEFAULT_HEALTH, bucket_hours: int = 1
) -> DataFrame:
    """Gaps longer than the offline limit between a device's consecutive events."""
    minutes = minutes_between("gap_end", "gap_start")
    return (
        consecutive_gaps(silver, bucket_hours)
        .filter(minutes > F.lit(rules.offline_after_minutes))
        .select("device_id", "gap_start", "gap_end", round2(minutes).alias("gap_minutes"))
    )


def device_uptime(silver: DataFrame, rules: HealthRules = DEFAULT_HEALTH, bucket_hours: int = 1) -> DataFrame:
    """Per device and UTC day of the earlier event: minutes covered by consecutive events at
    most the offline limit apart, minutes of longer silences, and the covered share."""
    # Sums are taken in whole microseconds, so they do not depend on the order rows are added.
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    online = micros <= F.lit(int(rules.offline_after_minutes * 60_000_000))
    zero = F.lit(0).cast("bigint")
    per_day = (
        consecutive_gaps(silver, bucket_hours)
        .select("device_id", utc_date("gap_start").alias("event_date"), micros.alias("_us"), online.alias("_on"))
        .groupBy("device_id", "event_date")
        .agg(
            F.sum(F.when(F.col("_on"), F.col("_us")).otherwise(zero)).alias("_covered"),
            F.sum(F.when(~F.col("_on"), F.col("_us")).otherwise(zero)).alias("_silent"),
            F.count_if(~F.col("_on")).alias("silences"),
        )
    )
    per_minute = F.lit(60_000_000.0)
    return per_day.select(
        "device_id",
        "event_date",
        round2(F.col("_covered") / per_minute).alias("covered_minutes"),
        round2(F.col("_silent") / per_minute).alias("silent_minutes"),
        "silences",
        round2(F.col("_covered") / (F.col("_covered") + F.col("_silent"))).alias("uptime_share"),
    )


def reading_anomalies(silver: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Temperatures more than ``threshold`` population deviations from the device's mean.

    Per-device statistics are a partial aggregate (one row per device); the
    join back lets adaptive execution broadcast them when small and split
    the hot device's partition when not.
    """
    stats = silver.groupBy("device_id").agg(
        F.avg("temperature").alias("_mean"), F.stddev_pop("temperature").alias("_sd")
    ).filter(F.col("_sd") > 0)
    z = (F.col("temperature") - F.col("_mean")) / F.col("_sd")
    return (
        silver.select("event_id", "device_id", "timestamp", "temperature")
        .join(stats, "device_id")
        .select("event_id", "device_id", "timestamp", "temperature", z.alias("z"))
        .filter(F.abs("z") > F.lit(threshold))
    )
