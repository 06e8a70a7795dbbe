"""Predictive jobs over Silver: energy forecasts, anomaly scores, maintenance risk.

All three are aggregations and joins on Spark; the learned tables are small
(one row per room and hour of day, per room type and metric, or per device),
and scoring joins them back to the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.numeric import round2
from sensorhouse.functions.timefn import minutes_between, utc_hour
from sensorhouse.operators.barriers import fence
from sensorhouse.operators.joins import broadcast_if_small
from sensorhouse.settings import DEFAULT_HEALTH, READINGS, HealthRules

_HOUR_MICROS = 3_600_000_000


def _recent(silver: DataFrame, as_of: Column, days: int) -> DataFrame:
    """Rows in the ``days`` before ``as_of`` (clock resets to 1970 fall outside)."""
    start = F.timestamp_micros(F.unix_micros(as_of) - F.lit(days * 24 * _HOUR_MICROS))
    return silver.filter((F.col("timestamp") >= start) & (F.col("timestamp") <= as_of))


def energy_forecast(silver: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Each room's energy use for each hour of the coming day.

    A room's hourly energy totals over its whole history give its overall hourly mean and a mean per UTC hour of day.  The hour-of-day
    deviation is trusted only as far as it exceeds noise: it is scaled by
    ``max(0, 1 - (noise / n) / spread)``, where noise is the variance of
    totals within an hour slot, n the totals per slot and spread the
    variance of the slot means (empirical-Bayes shrinkage).  A room with no
    daily pattern is forecast at its mean; bounds are two deviations.  The
    coming day is the 24 hours after the latest hour in the data, or after
    ``as_of``.
    """
    silver = fence(silver)
    latest = as_of if as_of is not None else silver.agg(F.max("timestamp")).scalar()
    # Device clocks reset to the first day of 1970; those readings have no known hour.
    recent = silver.filter((F.col("timestamp") >= F.lit("1970-01-02").cast("timestamp")) & (F.col("timestamp") <= latest))
    hourly = recent.groupBy("room_id", utc_hour("timestamp").alias("hour")).agg(
        F.sum("energy_usage").alias("energy")
    )
    slots = hourly.groupBy("room_id", F.hour("hour").alias("hour_of_day")).agg(
        F.avg("energy").alias("_slot_mean"),
        F.var_samp("energy").alias("_slot_var"),
        F.count(F.lit(1)).alias("history_hours"),
    )
    rooms = hourly.groupBy("room_id").agg(
        F.avg("energy").alias("_room_mean"), F.stddev_samp("energy").alias("_room_sd")
    )
    spread = slots.groupBy("room_id").agg(
        F.var_samp("_slot_mean").alias("_spread"),
        F.avg("_slot_var").alias("_noise"),
        F.avg("history_hours").alias("_n"),
    )
    trust = F.greatest(
        F.lit(0.0),
        F.lit(1.0) - F.coalesce(F.col("_noise") / F.col("_n") / F.col("_spread"), F.lit(1.0)),
    )
    profile = (
        slots.join(rooms, "room_id")
        .join(spread, "room_id")
        .select(
            "room_id",
            "hour_of_day",
            "history_hours",
            (F.col("_room_mean") + trust * (F.col("_slot_mean") - F.col("_room_mean"))).alias("_mean"),
            F.coalesce("_room_sd", F.lit(0.0)).alias("_sd"),
        )
    )
    first_hour = F.timestamp_micros(
        F.unix_micros(latest) - F.pmod(F.unix_micros(latest), F.lit(_HOUR_MICROS)) + F.lit(_HOUR_MICROS)
    )
    ahead = rooms.select(F.col("room_id").alias("_r"), "_room_mean", "_room_sd").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("step")
    ).withColumn(
        "forecast_hour", F.timestamp_micros(F.unix_micros(first_hour) + F.col("step") * F.lit(_HOUR_MICROS))
    )
    joined = ahead.join(
        profile,
        (F.col("_r") == F.col("room_id")) & (F.hour("forecast_hour") == F.col("hour_of_day")),
        "left",
    )
    mean = F.coalesce("_mean", "_room_mean")
    sd = F.coalesce("_sd", "_room_sd", F.lit(0.0))
    return joined.select(
        F.col("_r").alias("room_id"),
        "forecast_hour",
        round2(mean).alias("forecast_energy_usage"),
        round2(F.greatest(F.lit(0.0), mean - 2 * sd)).alias("lower_bound"),
        round2(mean + 2 * sd).alias("upper_bound"),
        F.coalesce("history_hours", F.lit(0)).cast("bigint").alias("history_hours"),
    )


def anomaly_model(silver: DataFrame) -> DataFrame:
    """Normal reading patterns: mean and deviation of each reading per room type."""
    stacked = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in READINGS)
    long = silver.selectExpr("room_type", f"stack({len(READINGS)}, {stacked}) as (metric, value)")
    return long.groupBy("room_type", "metric").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("deviation"),
    )


def score_anomalies(
    silver: DataFrame, model: DataFrame, templates: DataFrame | None = None, threshold: float = 4.0
) -> DataFrame:
    """Score each reading by its largest deviation from its room type's normal pattern.

    ``anomaly_score`` is the largest |value - mean| / deviation over the five
    readings, ``top_metric`` the reading that gave it.  A reading is
    anomalous above ``threshold``, or when outside its room type's template
    range (if templates are given).  The model has one row per room type, and
    adaptive execution broadcasts it when its measured size is small.
    """
    wide = model.groupBy("room_type").pivot("metric", list(READINGS)).agg(
        F.first("mean").alias("mean"), F.first("deviation").alias("sd")
    )
    scored = silver.select("event_id", "device_id", "room_type", "timestamp", *READINGS).join(
        wide, "room_type", "left"
    )
    z = {
        m: F.when(F.col(f"{m}_sd") > 0, F.abs(F.col(m) - F.col(f"{m}_mean")) / F.col(f"{m}_sd")).otherwise(F.lit(0.0))
        for m in READINGS
    }
    best = F.greatest(*[F.struct(z[m].alias("z"), F.lit(m).alias("metric")) for m in READINGS])
    out = scored.select("event_id", "device_id", "room_type", "timestamp", *READINGS, best.alias("_best"))
    flag = F.col("_best.z") > F.lit(threshold)
    if templates is not None:
        ranges = {
            "temperature": "temperature_range",
            "humidity": "humidity_range",
            "energy_usage": "energy_range",
            "air_quality": "air_quality_range",
            "occupancy": "occupancy_range",
        }
        out = out.join(broadcast_if_small(templates.select("room_type", *ranges.values())), "room_type", "left")
        outside = F.greatest(
            *[
                F.coalesce(
                    (F.col(m) < F.element_at(r, 1).cast("double")) | (F.col(m) > F.element_at(r, 2).cast("double")),
                    F.lit(False),
                )
                for m, r in ranges.items()
            ]
        )
        out = out.withColumn("outside_template", outside)
        flag = flag | F.col("outside_template")
    else:
        out = out.withColumn("outside_template", F.lit(False))
    return out.select(
        "event_id",
        "device_id",
        "room_type",
        "timestamp",
        F.col("_best.z").alias("anomaly_score"),
        F.col("_best.metric").alias("top_metric"),
        "outside_template",
        flag.alias("is_anomaly"),
    )


def maintenance_risk(
    silver: DataFrame,
    as_of: Column | None = None,
    recent_hours: int = 6,
    rules: HealthRules = DEFAULT_HEALTH,
) -> DataFrame:
    """Per device: is it likely to overheat or go offline soon?

    Features over the ``recent_hours`` before ``as_of`` (default: the latest
    event): reading count and rate against the device's rate over the day
    before, the temperature trend (least-squares slope per hour) and its
    value projected one hour ahead, and the silence so far.  A device is at
    overheat risk when the projection or the recent maximum is above the
    alert threshold, and at offline risk when it is already silent longer
    than the offline limit or its recent rate fell below half its usual rate.
    """
    silver = fence(silver)
    latest = as_of if as_of is not None else silver.agg(F.max("timestamp")).scalar()
    recent_start = F.timestamp_micros(F.unix_micros(latest) - F.lit(recent_hours * _HOUR_MICROS))
    day_start = F.timestamp_micros(F.unix_micros(latest) - F.lit(24 * _HOUR_MICROS))
    seen = silver.filter(F.col("timestamp") <= latest).withColumns(
        {"_recent": F.col("timestamp") >= recent_start, "_day": F.col("timestamp") >= day_start}
    )
    hours = (F.unix_micros("timestamp") - F.unix_micros(latest)) / F.lit(float(_HOUR_MICROS))
    r = F.col("_recent")
    stats = seen.groupBy("device_id").agg(
        F.count_if(r).alias("recent_events"),
        F.count_if("_day").alias("day_events"),
        F.max("timestamp").alias("last_event_timestamp"),
        F.max(F.when(r, F.col("temperature"))).alias("recent_max_temperature"),
        F.avg(F.when(r, F.col("temperature"))).alias("_t_mean"),
        F.avg(F.when(r, hours)).alias("_h_mean"),
        F.covar_pop(F.when(r, hours), F.when(r, F.col("temperature"))).alias("_cov"),
        F.var_pop(F.when(r, hours)).alias("_var"),
    )
    slope = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var")).otherwise(F.lit(0.0))
    projected = F.col("_t_mean") + slope * (F.lit(1.0) - F.col("_h_mean"))
    usual_rate = F.col("day_events") / F.lit(24.0)
    recent_rate = F.col("recent_events") / F.lit(float(recent_hours))
    silence = minutes_between(latest, "last_event_timestamp")
    return stats.select(
        "device_id",
        "recent_events",
        round2(recent_rate).alias("recent_events_per_hour"),
        round2(usual_rate).alias("usual_events_per_hour"),
        round2(slope).alias("temperature_trend_per_hour"),
        round2(projected).alias("projected_temperature"),
        round2(F.col("recent_max_temperature")).alias("recent_max_temperature"),
        round2(silence).alias("minutes_since_last_event"),
        F.coalesce(
            (projected > F.lit(rules.alert_above_temperature))
            | (F.col("recent_max_temperature") > F.lit(rules.alert_above_temperature)),
            F.lit(False),
        ).alias("overheat_risk"),
        (
            (round2(silence) > F.lit(rules.offline_after_minutes)) | (recent_rate < usual_rate * F.lit(0.5))
        ).alias("offline_risk"),
    )



