"""Reproducible damage for testing what validation catches.

Each row's draws come from its event_id (see :mod:`sensorhouse.functions.draws`),
so an injected table is the same in every run and every plan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.draws import DEFAULT_SEED, uniform_draw
from sensorhouse.operators.validation import is_valid
from sensorhouse.settings import DEFAULT_RULES, ValidationRules


@dataclass(frozen=True)
class FaultBands:
    """Probability of each fault; one draw picks at most one, in this order."""

    temperature: float = 0.02
    humidity: float = 0.02
    device_id: float = 0.02
    energy: float = 0.02


def inject_faults(
    df: DataFrame, bands: FaultBands = FaultBands(), seed: int = DEFAULT_SEED, draw=None
) -> DataFrame:
    """Damage rows: temperature 999, null humidity, null device_id or energy -5.

    ``draw`` may be passed as a column to choose faults directly (tests do);
    by default it is the 'fault' draw of the row's event_id.  Adds ``fault``,
    the name of the fault applied, or null.
    """
    u = uniform_draw("event_id", "fault", seed) if draw is None else draw
    edges = []
    upper = 0.0
    for name in ("temperature", "humidity", "device_id", "energy"):
        upper += getattr(bands, name)
        edges.append((name, upper))
    fault = F.when(u < edges[0][1], "temperature")
    for name, edge in edges[1:]:
        fault = fault.when(u < edge, name)
    marked = df.withColumn("fault", fault)
    f = F.col("fault")
    return marked.withColumns(
        {
            "temperature": F.when(f == "temperature", F.lit(999.0)).otherwise(F.col("temperature")),
            "humidity": F.when(f == "humidity", F.lit(None).cast("double")).otherwise(F.col("humidity")),
            "device_id": F.when(f == "device_id", F.lit(None).cast("string")).otherwise(F.col("device_id")),
            "energy_usage": F.when(f == "energy", F.lit(-5.0)).otherwise(F.col("energy_usage")),
        }
    )


def inject_duplicates(
    df: DataFrame, probability: float = 0.05, seed: int = DEFAULT_SEED, draw=None
) -> DataFrame:
    """Follow each row by k exact copies, k geometric: P(k >= j) = probability ** j.

    k = floor(ln(1 - u) / ln(p)) from the row's 'duplicate' draw.  Adds
    ``copy_no`` 0..k.  The copies are generated inside each task with no
    shuffle.
    """
    if not 0.0 <= probability < 1.0:
        raise ValueError("duplicate probability must be in [0, 1)")
    u = uniform_draw("event_id", "duplicate", seed) if draw is None else draw
    if probability == 0.0:
        k = F.lit(0)
    else:
        k = F.floor(F.log(1.0 - u) / F.lit(math.log(probability))).cast("bigint")
    return df.withColumn("copy_no", F.explode(F.sequence(F.lit(0).cast("bigint"), k)))


def detection_report(
    injected: DataFrame, order: tuple[str, ...], rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Per fault kind ('none' for clean rows): rows, rejected, duplicates removed and kept.

    Copies of an event are exact copies, so all of them carry the same fault
    and validity; the first valid copy by ``order`` is kept, so an event is
    kept exactly once when it has any valid copy.  Kept rows per fault are
    therefore its distinct valid event ids, and the whole report is one
    aggregation with a map-side partial step, however many copies an event has.
    """
    valid = is_valid(rules)
    return (
        injected.withColumn("_valid", valid)
        .withColumn("fault", F.coalesce("fault", F.lit("none")))
        .groupBy("fault")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~F.col("_valid")).alias("rejected"),
            F.count_if("_valid").alias("_valid_rows"),
            F.count_distinct(F.when(F.col("_valid"), F.col("event_id"))).alias("kept"),
        )
        .select(
            "fault",
            "rows",
            "rejected",
            (F.col("_valid_rows") - F.col("kept")).alias("duplicates_removed"),
            "kept",
        )
    )
