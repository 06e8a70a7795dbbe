"""Location periods and overheating episodes against a plain walk over each device's readings."""

import random
from itertools import groupby

from sensorhouse.operators.runs import location_history, overheating_episodes
from tests.events import event, ts, typed_frame


def _rows():
    """A third of all readings come from one device; times repeat and cross hours."""
    rng = random.Random(6)
    rows = []
    for i in range(900):
        device = "sensor_0001" if i % 3 == 0 else f"sensor_{rng.randint(2, 30):04d}"
        rows.append(event(
            event_id=f"e{i}", device_id=device, timestamp=ts(2026, 3, rng.choice([4, 4, 5]), rng.randint(0, 5), rng.choice([0, 20, 59])),
            room_id=rng.choice(["a", "a", "a", "b", ""]), floor=rng.choice([1, 1, 1, -1]), room=rng.choice(["Lab", "Lab (new)"]),
            temperature=rng.choice([77.0, 78.0, 78.001, 90.5]),
        ))
    return rows


def _walk(rows, state):
    """Each device's runs of equal ``state``, with the time of the row that follows."""
    order = {id(row): (row["device_id"], row["timestamp"], "f1", i) for i, row in enumerate(rows, 1)}
    for device, readings in groupby(sorted(rows, key=lambda row: order[id(row)]), key=lambda row: row["device_id"]):
        runs = [(value, list(run)) for value, run in groupby(readings, key=state)]
        followed_by = [run[0]["timestamp"] for _, run in runs[1:]] + [None]
        yield device, [(value, run, following) for (value, run), following in zip(runs, followed_by, strict=True)]


def _found(df):
    return sorted((tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in row) for row in df.collect()), key=repr)


def _plain(rows):
    return sorted((tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in row) for row in rows), key=repr)


def test_location_periods_follow_each_move(spark):
    rows = _rows()
    expected = [
        (device, version, *place, run[0]["timestamp"], following, len(run))
        for device, runs in _walk(rows, lambda row: (row["building_id"], row["floor"], row["room_id"]))
        for version, (place, run, following) in enumerate(runs, 1)
    ]
    found = location_history(typed_frame(spark, rows).repartition(5))
    assert _found(found) == _plain(expected)


def test_episodes_end_at_the_next_cooler_reading(spark):
    rows = _rows()
    expected = []
    for device, runs in _walk(rows, lambda row: row["temperature"] > 78):
        hot = [(run, following) for value, run, following in runs if value]
        expected += [
            (device, n, run[0]["timestamp"], run[-1]["timestamp"], following, len(run), max(row["temperature"] for row in run))
            for n, (run, following) in enumerate(hot, 1)
        ]
    assert _found(overheating_episodes(typed_frame(spark, rows).repartition(5))) == _plain(expected)


def test_no_readings_give_no_runs(spark):
    assert location_history(typed_frame(spark, [])).isEmpty() and overheating_episodes(typed_frame(spark, [])).isEmpty()
