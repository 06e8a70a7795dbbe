"""Property checks against brute-force statements, on small generated inputs."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorhouse.functions.numeric import round2
from sensorhouse.operators.silver import typed_silver
from tests.events import event, ts, typed_frame

READINGS = st.sampled_from([60.0, 75.5, 999.0, -1.0, None, float("nan"), float("inf")])

ROW = st.fixed_dictionaries(
    {
        "event_id": st.sampled_from(["a", "b", "c", "d", None]),
        "device_id": st.sampled_from(["sensor_0001", "sensor_0002", "", None]),
        "temperature": READINGS,
        "energy_usage": READINGS,
        "source_file": st.sampled_from(["f1", "f2", "f3"]),
        "source_line": st.integers(min_value=1, max_value=6),
        "minute": st.integers(min_value=0, max_value=59),
    }
)


def _valid(r):
    t, e = r["temperature"], r["energy_usage"]
    return (
        r["event_id"] is not None
        and r["device_id"] is not None
        and t is not None and e is not None
        and math.isfinite(t) and math.isfinite(e)
        and 50 <= t <= 120 and e >= 0
    )


def _rows(spark, raw):
    # Rows delivered twice whole share (file, line); keep the generated feed consistent with that.
    seen, rows = {}, []
    for r in raw:
        key = (r["source_file"], r["source_line"])
        r = seen.setdefault(key, r)
        rows.append(
            event(event_id=r["event_id"], device_id=r["device_id"], temperature=r["temperature"],
                  energy_usage=r["energy_usage"], timestamp=ts(2026, 3, 4, 12, r["minute"]),
                  source_file=r["source_file"], source_line=r["source_line"])
        )
    return rows


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=st.lists(ROW, min_size=0, max_size=12))
def test_silver_equals_brute_force_keep_first(spark, raw):
    rows = _rows(spark, raw)
    expected = {}
    for r in sorted(rows, key=lambda r: (r["source_file"], r["source_line"])):
        if _valid(r) and r["event_id"] not in expected:
            expected[r["event_id"]] = (r["source_file"], r["source_line"], r["temperature"])
    got = {
        r.event_id: (r.source_file, r.source_line, r.temperature)
        for r in typed_silver(typed_frame(spark, rows)).collect()
    }
    assert got == expected


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=200))
def test_round2_is_scaled_rint(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    want = [float(np.rint(v * 100) / 100) for v in values]
    assert got == want
