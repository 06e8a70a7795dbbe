"""The landing parser agrees with the plain-Python rules on generated lines.

The lines are made up for the test: a valid event line, then random damage of
the kinds producers and transports cause.
"""

import datetime as dt
import json

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorhouse.plans import landing
from tests import landing_reference as ref
from tests.reference import assert_frame_equal_rows

BASE = {
    "event_id": "e1", "device_id": "sensor_0001", "building_id": "b1", "building": "B", "floor": 1,
    "room_id": "r1", "room": "R", "room_type": "office", "timestamp": "2026-03-04T10:00:00+00:00",
    "temperature": 72.5, "humidity": 40, "energy_usage": 1.5, "air_quality": 30, "occupancy": 2,
}

VALUES = st.sampled_from(
    ['"72.5"', '" 7e1 "', '"abc"', '"1d"', "true", "null", "[1]", '{"x": 1}', "NaN", "-Infinity", "1e999",
     "72.50", "-0.0", "3", '""', '"2026-02-30T10:00:00"', '"2026-03-04 10:00:00.5Z"', '"12:00:00"']
)
KEYS = st.sampled_from(list(BASE))


@st.composite
def damaged_line(draw):
    text = json.dumps(BASE)
    for _ in range(draw(st.integers(min_value=0, max_value=2))):
        key, value = draw(KEYS), draw(VALUES)
        text = text.replace(f'"{key}": {json.dumps(BASE[key])}', f'"{key}": {value}')
    damage = draw(st.sampled_from(["none", "truncate", "junk", "quotes", "twice", "pad", "drop_key", "bare"]))
    if damage == "truncate":
        text = text[: draw(st.integers(min_value=0, max_value=len(text) - 1))]
    elif damage == "junk":
        text = text + draw(st.sampled_from([" x", "}", ",", " {}"]))
    elif damage == "quotes":
        text = text.replace('"', "'")
    elif damage == "twice":
        text = text + text
    elif damage == "pad":
        text = draw(st.sampled_from(["  ", "\t", " \t "])) + text + draw(st.sampled_from(["", " ", "\t"]))
    elif damage == "drop_key":
        key = draw(KEYS)
        obj = json.loads(text, parse_constant=lambda c: c)
        obj.pop(key, None)
        text = json.dumps(obj)
    elif damage == "bare":
        text = draw(st.sampled_from(["42", "null", "[1]", '"x"', "{}", "   "]))
    return text


def _frame(df) -> pd.DataFrame:
    # Collected rows keep nulls as None, where toPandas would turn a null integer into NaN.
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def _nulls(pdf: pd.DataFrame) -> pd.DataFrame:
    # Coerced values are never NaN (non-finite readings become null), so NaN here is pandas' null.
    return pdf.astype(object).where(pdf.notna(), None)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(damaged_line(), min_size=1, max_size=30))
def test_parse_and_coercion_agree_with_python_rules(spark, lines):
    pdf = pd.DataFrame({"source_file": "f.jsonl", "line_no": range(1, len(lines) + 1),
                        "arrived_at": dt.datetime(2026, 3, 4), "line": lines})
    df = spark.createDataFrame(pdf, "source_file string, line_no bigint, arrived_at timestamp, line string")
    got = _frame(landing.bronze_scan_lines(df))
    want = ref.bronze_scan(pdf)
    want = _nulls(want[list(got.columns)]) if len(want) else pd.DataFrame(columns=got.columns)
    assert_frame_equal_rows(got, want)
    typed = landing.bronze.coerce(landing.bronze.parse_lines(df)).filter("NOT _parse_error")
    got_typed = _frame(typed.select("_source_file", "_source_line", *ref.EVENT_FIELDS))
    want_typed = ref.coerce_events(pdf)
    want_typed = (
        _nulls(want_typed[list(got_typed.columns)]) if len(want_typed) else pd.DataFrame(columns=got_typed.columns)
    )
    assert_frame_equal_rows(got_typed, want_typed)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(damaged_line(), min_size=1, max_size=30), ids=st.lists(st.sampled_from(["e1", "e2", "e3"]), min_size=30, max_size=30))
def test_run_counts_agree_with_python_rules(spark, lines, ids):
    # Spread the generated lines over a few event ids so that copies and first arrivals occur.
    lines = [line.replace('"event_id": "e1"', f'"event_id": "{i}"') for line, i in zip(lines, ids)]
    pdf = pd.DataFrame({"source_file": "f.jsonl", "line_no": range(1, len(lines) + 1),
                        "arrived_at": dt.datetime(2026, 3, 4), "line": lines})
    df = spark.createDataFrame(pdf, "source_file string, line_no bigint, arrived_at timestamp, line string")
    got = landing.silver_run_counts_of(df).first().asDict()
    want = ref.silver_run_counts(pdf).iloc[0].to_dict()
    assert got == {k: int(v) for k, v in want.items()}
