"""SQL statement of typed Silver, shared by the reference SQL of many jobs."""

# Valid rows of sensor_events, then the first per event_id by arrival.
TYPED_SILVER_SQL = """
typed_silver AS (
  SELECT * EXCLUDE (arrival_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY source_file, source_line) AS arrival_rank
    FROM sensor_events
    WHERE event_id IS NOT NULL AND device_id IS NOT NULL AND building_id IS NOT NULL
      AND building IS NOT NULL AND floor IS NOT NULL AND room_id IS NOT NULL AND room IS NOT NULL
      AND room_type IS NOT NULL AND "timestamp" IS NOT NULL
      AND isfinite(temperature) AND isfinite(humidity) AND isfinite(energy_usage)
      AND isfinite(air_quality) AND isfinite(occupancy)
      AND temperature BETWEEN 50 AND 120 AND humidity BETWEEN 0 AND 100
      AND air_quality BETWEEN 0 AND 500 AND energy_usage >= 0 AND occupancy >= 0
  ) WHERE arrival_rank = 1
)
"""


def exact_mean_sql(c: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(18,6))) AS DOUBLE) / COUNT({c})"


def exact_sum_sql(c: str) -> str:
    return f"COALESCE(CAST(SUM(CAST({c} AS DECIMAL(18,6))) AS DOUBLE), 0)"


def round2_sql(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"
