"""Edge cases where the obvious Spark call gives a different answer."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorhouse.functions.numeric import round2
from sensorhouse.operators import bronze, catalog
from sensorhouse.operators.silver import typed_silver
from sensorhouse.operators.validation import with_validity
from sensorhouse.plans import landing
from tests.events import event, ts, typed_frame


@pytest.mark.parametrize(
    "changes",
    [{"temperature": 50.0}, {"temperature": 120.0}, {"humidity": 0.0}, {"humidity": 100.0},
     {"air_quality": 0.0}, {"air_quality": 500.0}, {"energy_usage": 0.0}, {"occupancy": 0.0},
     {"room": ""}, {"occupancy": 1.5}],
)
def test_values_on_bounds_are_valid(spark, changes):
    assert with_validity(typed_frame(spark, [event(**changes)])).first().is_valid


@pytest.mark.parametrize(
    "changes",
    [{"temperature": 49.99}, {"temperature": 120.01}, {"humidity": -0.01}, {"humidity": 100.01},
     {"air_quality": -0.01}, {"air_quality": 500.01}, {"energy_usage": -0.01}, {"occupancy": -0.01},
     {"energy_usage": float("nan")}, {"energy_usage": float("inf")}, {"occupancy": float("inf")},
     {"temperature": float("nan")}],
)
def test_values_past_bounds_are_invalid(spark, changes):
    assert not with_validity(typed_frame(spark, [event(**changes)])).first().is_valid


@pytest.mark.parametrize("field", ["event_id", "device_id", "building_id", "building", "floor", "room_id", "room",
                                   "room_type", "timestamp", "temperature", "humidity", "energy_usage",
                                   "air_quality", "occupancy"])
def test_each_missing_field_is_invalid(spark, field):
    r = with_validity(typed_frame(spark, [event(**{field: None})])).first()
    assert r.is_valid is False


@pytest.mark.parametrize("x,expected", [(0.125, 0.12), (0.545, 0.55), (0.575, 0.57), (1.015, 1.01), (2.5, 2.5)])
def test_rounding_matches_scaled_half_even(spark, x, expected):
    assert spark.range(1).select(round2(F.lit(x))).first()[0] == expected


def test_first_arrival_wins_even_with_earlier_timestamp(spark):
    rows = [event(event_id="x", temperature=70.0, timestamp=ts(2026, 3, 4, 12)),
            event(event_id="x", temperature=71.0, timestamp=ts(2026, 3, 4, 11))]
    assert typed_silver(typed_frame(spark, rows)).first().temperature == 70.0


def test_invalid_first_copy_does_not_hide_valid_second(spark):
    rows = [event(event_id="x", temperature=999.0), event(event_id="x", temperature=71.0)]
    out = typed_silver(typed_frame(spark, rows)).collect()
    assert len(out) == 1 and out[0].temperature == 71.0


def _lines(spark, texts):
    return spark.createDataFrame(
        [("f.jsonl", i, dt.datetime(2026, 3, 4), t) for i, t in enumerate(texts, start=1)],
        "source_file string, line_no bigint, arrived_at timestamp, line string",
    )


BASE_LINE = ('{"event_id": "e1", "device_id": "sensor_0001", "building_id": "b", "building": "B", "floor": 1, '
             '"room_id": "r", "room": "R", "room_type": "office", "timestamp": "2026-03-04T10:00:00+00:00", '
             '"temperature": 72.5, "humidity": 40, "energy_usage": 1.5, "air_quality": 30, "occupancy": 2}')


def _with(key, raw):
    import json

    obj = json.loads(BASE_LINE)
    text = json.dumps(obj)
    return text.replace(f'"{key}": {json.dumps(obj[key])}', f'"{key}": {raw}')


@pytest.mark.parametrize(
    "line",
    ['{"event_id": "e1"', "{'event_id': 'e1'}", BASE_LINE + " junk", BASE_LINE + BASE_LINE, "42", "null", "[1]",
     "\t" + BASE_LINE[:-1]],
)
def test_parse_errors_keep_raw_text(spark, line):
    r = landing.bronze_scan_lines(_lines(spark, [line])).first()
    assert r._parse_error is True and r._raw_record == line.strip()
    assert r.event_id is None


def test_empty_object_is_rejected_but_not_a_parse_error(spark):
    out = bronze.typed_lines(_lines(spark, ["{}"])).first()
    assert out._parse_error is False and out._ok is False


@pytest.mark.parametrize(
    "raw,expected",
    [('"72.5"', 72.5), ('" 72.5 "', 72.5), ("72.50", 72.5), ('"abc"', None), ('"1d"', None), ('"0x1p3"', None),
     ("1e999", None), ('"1e999"', None), ("NaN", None), ("Infinity", None), ("true", None), ("[1]", None),
     ('{"a": 1}', None), ("null", None)],
)
def test_reading_coercion(spark, raw, expected):
    r = bronze.coerce(bronze.parse_lines(_lines(spark, [_with("energy_usage", raw)]))).first()
    assert r._parse_error is False
    assert r.energy_usage == expected


@pytest.mark.parametrize("raw,expected", [("1.0", 1), ('"2"', 2), ("2.5", None), ('"B1"', None), ("-1", -1)])
def test_floor_coercion(spark, raw, expected):
    r = bronze.coerce(bronze.parse_lines(_lines(spark, [_with("floor", raw)]))).first()
    assert r.floor == expected


@pytest.mark.parametrize(
    "raw,expected",
    [('"2026-03-04T09:00:00+02:00"', dt.datetime(2026, 3, 4, 7)),
     ('"2026-03-04 09:00:00"', dt.datetime(2026, 3, 4, 9)),
     ('"2026-03-04T09:00:00Z"', dt.datetime(2026, 3, 4, 9)),
     ('"2026-03-04T09:00:00.123456"', dt.datetime(2026, 3, 4, 9, 0, 0, 123456)),
     ('"bad"', None), ('"12:00:00"', None), ('"2026-02-30T10:00:00"', None), ('"04/03/2026 10:00"', None),
     ('""', None), ("1709539200", None), ('"2026-03-04T09:00"', None), ('"2026-03-04T9:00:00"', None)],
)
def test_timestamp_coercion(spark, raw, expected):
    r = bronze.coerce(bronze.parse_lines(_lines(spark, [_with("timestamp", raw)]))).first()
    assert r.timestamp == expected


def test_numbers_keep_their_written_text(spark):
    line = _with("temperature", "72.50").replace('"humidity": 40', '"humidity": 1e999')
    r = landing.bronze_scan_lines(_lines(spark, [line])).first()
    assert (r.temperature, r.humidity, r.floor) == ("72.50", "1e999", "1")


def test_catalog_fails_on_unknown_room_type_and_empty_registry(spark):
    ddl = ("building_id string, list_position bigint, name string, city string, state string, timezone string, "
           "floors array<struct<floor_number:bigint, rooms:array<struct<room_id:string, name:string, room_type:string>>>>")
    templates = spark.createDataFrame(
        [("office", [60.0, 80.0], [30.0, 60.0], [1.0, 5.0], [10, 70], [0, 20])],
        "room_type string, temperature_range array<double>, humidity_range array<double>, "
        "energy_range array<double>, air_quality_range array<bigint>, occupancy_range array<bigint>",
    )
    unknown = spark.createDataFrame([("b", 1, "B", None, None, None, [(1, [("r1", "R1", "office"), ("r2", "R2", "lab")])])], ddl)
    with pytest.raises(catalog.CatalogError, match="r2"):
        catalog.device_catalog(unknown, templates)
    empty = spark.createDataFrame([("b", 1, "B", None, None, None, [(1, [])]), ("c", 2, "C", None, None, None, None)], ddl)
    with pytest.raises(catalog.CatalogError, match="no rooms"):
        catalog.device_catalog(empty, templates)


def test_device_numbers_pad_to_at_least_four_digits(spark):
    ddl = ("building_id string, list_position bigint, name string, city string, state string, timezone string, "
           "floors array<struct<floor_number:bigint, rooms:array<struct<room_id:string, name:string, room_type:string>>>>")
    rooms = [(f"r{i}", f"R{i}", "office") for i in range(10_000)]
    b = spark.createDataFrame([("a", 1, "A", None, None, None, [(1, rooms[:9_999])]),
                               ("b", 2, "B", None, None, None, [(1, []), (2, rooms[9_999:])])], ddl)
    ids = {r.room_id: r.device_id for r in catalog.catalog_rooms(b).select("room_id", "device_id").collect()}
    assert ids["r0"] == "sensor_0001" and ids["r9999"] == "sensor_10000"


def test_timestamp_with_a_final_line_break_is_rejected(spark):
    from sensorhouse.functions.coercion import timestamp_from_text

    rows = spark.createDataFrame([("2026-03-04T10:00:00",), ("2026-03-04T10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(timestamp_from_text(F.col("t"))).collect()] == [False, True]


def test_only_the_three_allowed_non_finite_tokens_are_json(spark):
    from sensorhouse.operators.bronze import parse_lines

    tokens = ["NaN", "Infinity", "-Infinity", "+Infinity", "-INF", "INF", '"INF +Infinity"']
    lines = [("f", i, '{"device_id": "a\\"INF", "humidity": %s}' % token) for i, token in enumerate(tokens)]
    parsed = parse_lines(spark.createDataFrame(lines, "source_file string, line_no long, line string"))
    errors = {r._source_line: r._parse_error for r in parsed.collect()}
    assert [errors[i] for i in range(7)] == [False, False, False, True, True, True, False]
