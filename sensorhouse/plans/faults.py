"""Jobs that damage clean Silver on purpose and measure what validation catches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorhouse.operators import faults
from sensorhouse.operators.silver import SILVER_COLUMNS
from sensorhouse.plans.gold import silver_of
from sensorhouse.plans.silver_sql import TYPED_SILVER_SQL


def inject_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Silver with at most one reproducible fault per row, and the fault's name."""
    return faults.inject_faults(silver_of(spark, folder).select(*SILVER_COLUMNS))


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows each followed by a reproducible, geometric number of copies."""
    return faults.inject_duplicates(silver_of(spark, folder).select(*SILVER_COLUMNS))


def fault_detection_check(spark: SparkSession, folder: str) -> DataFrame:
    """Inject faults and copies into Silver, validate and dedup, count the catch per fault."""
    damaged = faults.inject_duplicates(faults.inject_faults(silver_of(spark, folder).select(*SILVER_COLUMNS)))
    return faults.detection_report(damaged, ("source_file", "source_line", "copy_no"))


_DRAW = "CAST(('0x' || substr(md5('42|{p}|' || event_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0"

_FAULTED = f"""
drawn AS (SELECT *, {_DRAW.format(p='fault')} AS u FROM typed_silver),
faulted AS (
  SELECT event_id,
    CASE WHEN u >= 0.04 AND u < 0.06 THEN NULL ELSE device_id END AS device_id,
    building_id, building, floor, room_id, room, room_type, "timestamp",
    CASE WHEN u < 0.02 THEN 999.0 ELSE temperature END AS temperature,
    CASE WHEN u >= 0.02 AND u < 0.04 THEN NULL ELSE humidity END AS humidity,
    CASE WHEN u >= 0.06 AND u < 0.08 THEN -5.0 ELSE energy_usage END AS energy_usage,
    air_quality, occupancy, source_file, source_line,
    CASE WHEN u < 0.02 THEN 'temperature' WHEN u < 0.04 THEN 'humidity'
         WHEN u < 0.06 THEN 'device_id' WHEN u < 0.08 THEN 'energy' END AS fault
  FROM drawn
)"""

# Silver with reproducible faults.
INJECT_FAULTS_SQL = f"""
WITH {TYPED_SILVER_SQL}, {_FAULTED}
SELECT * FROM faulted
"""

_COPIES = f"""
copies AS (
  SELECT t.*, CAST(c.copy_no AS BIGINT) AS copy_no FROM {{src}} t,
    LATERAL (SELECT unnest(range(0, CAST(floor(ln(1 - {_DRAW.format(p='duplicate')}) / ln(0.05)) AS BIGINT) + 1)) AS copy_no) c
)"""

# Silver rows with reproducible geometric resends.
INJECT_DUPLICATES_SQL = f"""
WITH {TYPED_SILVER_SQL}, {_COPIES.format(src='typed_silver')}
SELECT event_id, device_id, building_id, building, floor, room_id, room, room_type, "timestamp",
  temperature, humidity, energy_usage, air_quality, occupancy, source_file, source_line, copy_no
FROM copies
"""

# What validation and dedup catch per injected fault.
FAULT_DETECTION_CHECK_SQL = f"""
WITH {TYPED_SILVER_SQL}, {_FAULTED}, {_COPIES.format(src='faulted')},
flagged AS (
  SELECT *, COALESCE(device_id IS NOT NULL AND humidity IS NOT NULL AND temperature BETWEEN 50 AND 120
    AND humidity BETWEEN 0 AND 100 AND energy_usage >= 0, false) AS ok FROM copies
),
ranked AS (
  SELECT *, CASE WHEN ok THEN row_number() OVER (PARTITION BY event_id, ok
    ORDER BY source_file, source_line, copy_no) END AS rnk FROM flagged
)
SELECT COALESCE(fault, 'none') AS fault, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ok) AS rejected,
  COUNT(*) FILTER (WHERE ok AND rnk > 1) AS duplicates_removed, COUNT(*) FILTER (WHERE rnk = 1) AS kept
FROM ranked GROUP BY 1
"""
