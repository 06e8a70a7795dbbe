"""Landing-line jobs against a plain-Python statement of the same rules."""

import json
import os
import tempfile

import pandas as pd
import pytest

from sensorhouse.operators import bronze
from sensorhouse.plans import landing
from tests import landing_reference as ref
from tests.events import event
from tests.reference import assert_frame_equal_rows, data_dir

JOBS = [
    "malformed_lines",
    "parse_readings",
    "parse_timestamps",
    "coerce_events",
    "silver_run_counts",
    "quality_by_file",
    "quarantine_records",
    "quarantine_reasons",
]


def _compare(got_df, want: pd.DataFrame):
    got = got_df.toPandas()
    want = want[list(got.columns)] if len(want) else pd.DataFrame(columns=got.columns)
    assert_frame_equal_rows(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_landing_job_matches_python_rules(spark, name, scale):
    folder = data_dir(scale)
    lines = pd.read_parquet(os.path.join(folder, "sensor_lines.parquet"))
    _compare(getattr(landing, name)(spark, folder), getattr(ref, name)(lines))


def test_run_counts_add_up(spark):
    row = landing.silver_run_counts(spark, data_dir("sf0.01")).first()
    assert row.loaded == row.rejected + row.duplicates_removed + row.written


def test_quality_by_file_adds_up(spark):
    df = landing.quality_by_file(spark, data_dir("odd")).toPandas()
    total = df.blank_lines + df.parse_errors + df.invalid + df.duplicates_removed + df.kept
    assert (df.lines == total).all()


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_silver_run_counts_while_it_writes(spark, monkeypatch):
    good = json.dumps(event(event_id="reading-a", timestamp="2026-03-04T09:15:00Z"))
    rows = [("f", n, None, line) for n, line in enumerate([good, good, "", "not json", good.replace("66.5", "900")], 1)]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, arrived_at timestamp, line string")

    def counted(frame):
        raise AssertionError("the lines were read once more to count them")

    monkeypatch.setattr(type(lines), "count", counted)
    run = landing.run_silver_layer(lines, tempfile.mkdtemp(prefix="silver-"))
    assert (run.loaded, run.rejected, run.duplicates_removed, run.written) == (4, 2, 1, 1)


def test_rerun_replaces_outputs(spark):
    folder = data_dir("sf0.001")
    lines = spark.read.parquet(os.path.join(folder, "sensor_lines.parquet"))
    out = tempfile.mkdtemp(prefix="silver-")
    first = landing.run_silver_layer(lines, out)
    second = landing.run_silver_layer(lines, out)
    assert first == second
    assert landing.read_silver(spark, second.silver_path).count() == second.written
    assert landing.read_quarantine(spark, second.quarantine_path).count() == second.rejected


# Made-up lines whose values a JSON parser would rewrite: number formats, nested and repeated keys, objects.
WRITTEN = [
    ('{"meta": {"device_id": 5}, "device_id": 7}', {"device_id": "7"}),
    ('{"temperature": 72.50, "humidity": 1e999, "occupancy": -0.0}', {"temperature": "72.50", "humidity": "1e999", "occupancy": "-0.0"}),
    ('{"room": {"b": 72.50,  "a": [1, 2.0]}, "floor": [ 1.0 ]}', {"room": '{"b": 72.50,  "a": [1, 2.0]}', "floor": "[ 1.0 ]"}),
    ('{"room": "a \\"quoted\\" \\u00e9 é\\n", "floor": null, "event_id": true}', {"room": 'a "quoted" é é\n', "event_id": "true"}),
    ('{"temperature": NaN,\r "energy_usage": 12345678901234567890123}', {"temperature": "NaN", "energy_usage": "12345678901234567890123"}),
]


def test_event_text_is_kept_as_written(spark):
    lines = spark.createDataFrame(
        [("f", i, None, line) for i, (line, _) in enumerate(WRITTEN)] + [("f", 99, None, "{broken} \u00e9")],
        "source_file string, line_no bigint, arrived_at timestamp, line string",
    )
    rows = {row["_source_line"]: row.asDict() for row in landing.bronze_scan_lines(lines).collect()}
    for i, (_, written) in enumerate(WRITTEN):
        values = {name: value for name, value in rows[i].items() if not name.startswith("_") and value is not None}
        assert values == written and not rows[i]["_parse_error"]
    assert (rows[99]["_parse_error"], rows[99]["_raw_record"], rows[99]["room"]) == (True, "{broken} é", None)
