"""Validation rules for telemetry events.

Every rule is null-safe, so a row always lands on exactly one side of a
valid/invalid split.  An empty string counts as present.  NaN and infinite
readings are never valid (Spark orders NaN above every number, so a bare
``>= 0`` would let it through).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.numeric import is_finite
from sensorhouse.settings import DEFAULT_RULES, EVENT_FIELDS, READINGS, ValidationRules


def missing_field() -> Column:
    """True when any of the 14 event fields is null."""
    return F.greatest(*[F.col(c).isNull() for c in EVENT_FIELDS])


def non_finite() -> Column:
    """True when any reading is NaN or infinite (nulls are not counted)."""
    return F.coalesce(F.greatest(*[~is_finite(c) for c in READINGS]), F.lit(False))


def _outside(c: str, lo: float, hi: float | None) -> Column:
    """True for a finite reading outside [lo, hi]; never true for null or NaN."""
    x = F.col(c)
    out = x < lo if hi is None else (x < lo) | (x > hi)
    return F.coalesce(is_finite(x) & out, F.lit(False))


def rule_checks(rules: ValidationRules = DEFAULT_RULES) -> dict[str, Column]:
    """Each rule name with a never-null Boolean that is true when it is broken."""
    return {
        "missing_field": missing_field(),
        "temperature_range": _outside("temperature", rules.temperature_min, rules.temperature_max),
        "humidity_range": _outside("humidity", rules.humidity_min, rules.humidity_max),
        "air_quality_range": _outside("air_quality", rules.air_quality_min, rules.air_quality_max),
        "energy_negative": _outside("energy_usage", rules.energy_usage_min, None),
        "occupancy_negative": _outside("occupancy", rules.occupancy_min, None),
        "non_finite": non_finite(),
    }


def is_valid(rules: ValidationRules = DEFAULT_RULES) -> Column:
    """One never-null Boolean: no rule is broken."""
    return ~F.greatest(*rule_checks(rules).values())


def with_validity(df: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_valid``."""
    return df.withColumn("is_valid", is_valid(rules))


def rule_violations(
    df: DataFrame, keys: tuple[str, ...], rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """One row per (keys, broken rule) with the row's event_id."""
    return rule_violations_of_checks(df, keys, rule_checks(rules))


def rule_violations_of_checks(df: DataFrame, keys: tuple[str, ...], checks: dict[str, Column]) -> DataFrame:
    """One row per (keys, check that is true) with the row's event_id.

    The checks are unpivoted with a stack over a narrow projection, so the
    plan stays one scan with no shuffle.
    """
    flagged = df.select(
        *keys, "event_id", *[c.alias(f"_broken_{name}") for name, c in checks.items()]
    )
    pairs = ", ".join(f"'{name}', `_broken_{name}`" for name in checks)
    return (
        flagged.selectExpr(
            *[f"`{k}`" for k in keys], "event_id", f"stack({len(checks)}, {pairs}) as (rule, broken)"
        )
        .filter("broken")
        .select(*keys, "rule", "event_id")
    )
