"""Silver from the typed event feed: validate first, then keep-first by arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorhouse.operators.dedup import keep_first
from sensorhouse.operators.validation import is_valid
from sensorhouse.settings import DEFAULT_RULES, EVENT_FIELDS, TYPED_ARRIVAL, ValidationRules

SILVER_COLUMNS: tuple[str, ...] = (*EVENT_FIELDS, *TYPED_ARRIVAL)


def valid_events(events: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Rows of the typed feed that break no rule."""
    return events.filter(is_valid(rules))


def typed_silver(events: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """One row per event_id: its first valid delivery by (source_file, source_line).

    Validation runs before dedup, so an invalid first copy never hides a
    valid later one.  Later valid copies are dropped whatever their payload.
    All input columns are kept (``ingested_at`` included) for callers that
    need them; :data:`SILVER_COLUMNS` is the published projection.
    """
    return keep_first(valid_events(events, rules), "event_id", TYPED_ARRIVAL)
