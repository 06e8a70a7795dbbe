"""Estimates stay within their stated error bounds, checked against exact counts."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from sensorhouse.operators.estimates import approx_unique_devices
from sensorhouse.plans import estimates
from sensorhouse.plans.silver_sql import TYPED_SILVER_SQL
from tests.reference import data_dir, duck_frame


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unique_devices_within_error(spark, scale):
    folder = data_dir(scale)
    exact = duck_frame(
        f"""WITH {TYPED_SILVER_SQL}
        SELECT building_id, date_trunc('hour', "timestamp") AS event_hour, COUNT(DISTINCT device_id) AS c
        FROM typed_silver GROUP BY ALL""",
        folder,
    )
    got = estimates.approx_unique_devices(spark, folder).toPandas()
    exact["event_hour"] = exact.event_hour.dt.tz_convert("UTC").dt.tz_localize(None)
    m = exact.merge(got, on=["building_id", "event_hour"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    err = (m.approx_devices - m.c).abs()
    assert (err <= np.maximum(2, 0.15 * m.c)).all()
    assert (err > np.maximum(1, 0.05 * m.c)).mean() <= 0.05


def _shuffled_bytes(plan) -> int:
    size = plan.metrics().get("dataSize")
    children = plan.children()
    below = sum(_shuffled_bytes(children.apply(i)) for i in range(children.size()))
    return below + (size.get().value() if size.isDefined() else 0)


def test_a_device_count_takes_no_more_memory_than_its_devices(spark):
    hours = 3000
    readings = spark.range(2 * hours).select(
        F.lit("harbour").alias("building_id"),
        F.timestamp_seconds(F.col("id") % hours * 3600).alias("timestamp"),
        F.when(F.col("id") < hours, "").otherwise("sensor_0417").alias("device_id"),  # an empty id is an id
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counts = approx_unique_devices(readings)
        assert [r.approx_devices for r in counts.collect()] == [2] * hours
        assert _shuffled_bytes(counts._jdf.queryExecution().executedPlan()) < 1000 * hours
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    temps = duck_frame(f"WITH {TYPED_SILVER_SQL} SELECT room_id, temperature FROM typed_silver", folder)
    got = estimates.approx_temperature_quantiles(spark, folder).toPandas().set_index("room_id")
    for room, group in temps.groupby("room_id"):
        values = np.sort(group.temperature.to_numpy())
        n = len(values)
        assert got.loc[room, "n"] == n
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            v = got.loc[room, col]
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_devices_within_error(spark, scale):
    folder = data_dir(scale)
    exact = duck_frame(
        "SELECT device_id, COUNT(*) AS c FROM sensor_events WHERE device_id IS NOT NULL GROUP BY 1", folder
    )
    n = exact.c.sum()
    got = estimates.approx_heavy_devices(spark, folder).toPandas().merge(exact, on="device_id", how="left")
    must = set(exact[exact.c >= 0.01 * n].device_id)
    assert must <= set(got.device_id)
    assert (got.c >= 0.005 * n).all()
    assert ((got.approx_rows - got.c).abs() <= 0.002 * n).all()
