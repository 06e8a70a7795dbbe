"""A plain-Python statement of the landing rules, to check the Spark jobs against.

Lines are parsed one by one with the standard json module, which accepts
NaN and infinities as numbers, exactly as the rules state.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd

EVENT_FIELDS = [
    "event_id", "device_id", "building_id", "building", "floor", "room_id", "room", "room_type",
    "timestamp", "temperature", "humidity", "energy_usage", "air_quality", "occupancy",
]
TEXT = {"event_id", "device_id", "building_id", "building", "room_id", "room", "room_type"}
READINGS = ["temperature", "humidity", "energy_usage", "air_quality", "occupancy"]
PLAIN = re.compile(r"^[ \t\n\r\f\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\v]*$")
ISO = re.compile(
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def parse(line: str):
    """('blank', None), ('error', stripped) or ('ok', dict)."""
    s = line.strip()
    if not s:
        return "blank", None
    try:
        obj = json.loads(s)
    except ValueError:
        return "error", s
    if not isinstance(obj, dict):
        return "error", s
    return "ok", obj


def written_number(line: str, key: str):
    m = re.search(
        '"' + key + r'"\s*:\s*(-?(?:[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity))\s*[,}]', line
    )
    return m.group(1) if m else None


def text_of(obj: dict, key: str, line: str):
    v = obj.get(key)
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return written_number(line, key) or json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


def reading(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and PLAIN.match(v):
        x = float(v.strip(" \t\n\r\f\v"))
    else:
        return None
    return x if math.isfinite(x) else None


def floor_of(v):
    x = reading(v)
    return int(x) if x is not None and x == math.floor(x) else None


def timestamp_of(v):
    if not isinstance(v, str):
        return None
    m = ISO.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micros = int((frac or ".0")[1:].ljust(6, "0"))
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t = t - sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return pd.Timestamp(t)


def coerce(obj: dict, line: str) -> dict:
    out = {}
    for c in EVENT_FIELDS:
        if c in TEXT:
            out[c] = text_of(obj, c, line)
        elif c == "floor":
            out[c] = floor_of(obj.get(c))
        elif c == "timestamp":
            out[c] = timestamp_of(obj.get(c))
        else:
            out[c] = reading(obj.get(c))
    return out


def valid(ev: dict) -> bool:
    if any(ev[c] is None for c in EVENT_FIELDS):
        return False
    return (
        50 <= ev["temperature"] <= 120
        and 0 <= ev["humidity"] <= 100
        and 0 <= ev["air_quality"] <= 500
        and ev["energy_usage"] >= 0
        and ev["occupancy"] >= 0
    )


def outcomes(lines: pd.DataFrame) -> list[dict]:
    """Every line's fate, in (file, line) order."""
    rows = []
    seen = set()
    for f, n, arrived, line in sorted(
        lines[["source_file", "line_no", "arrived_at", "line"]].itertuples(index=False, name=None),
        key=lambda r: (r[0].encode(), r[1]),
    ):
        kind, payload = parse(line)
        row = {"source_file": f, "line_no": n, "arrived_at": arrived, "line": line, "kind": kind}
        if kind == "error":
            row["raw"] = payload
        elif kind == "ok":
            ev = coerce(payload, line.strip())
            row["obj"] = payload
            row["ev"] = ev
            if not valid(ev):
                row["kind"] = "invalid"
                row["raw"] = line.strip()
            elif ev["event_id"] in seen:
                row["kind"] = "duplicate"
            else:
                seen.add(ev["event_id"])
                row["kind"] = "kept"
        rows.append(row)
    return rows


def bronze_scan(lines):
    out = []
    for r in outcomes(lines):
        if r["kind"] == "blank":
            continue
        err = r["kind"] == "error"
        text = {c: (None if err else text_of(r["obj"], c, r["line"].strip())) for c in EVENT_FIELDS}
        out.append({"_source_file": r["source_file"], "_source_line": r["line_no"], "_parse_error": err,
                    "_raw_record": r["raw"] if err else None, **text})
    return pd.DataFrame(out)


def malformed_lines(lines):
    return pd.DataFrame(
        [{"source_file": r["source_file"], "line_no": r["line_no"], "arrived_at": r["arrived_at"],
          "raw_record": r["raw"]} for r in outcomes(lines) if r["kind"] == "error"]
    )


def _parsed(lines):
    return [r for r in outcomes(lines) if r["kind"] in ("invalid", "duplicate", "kept")]


def parse_readings(lines):
    return pd.DataFrame([{"_source_file": r["source_file"], "_source_line": r["line_no"], "floor": r["ev"]["floor"],
                          **{c: r["ev"][c] for c in READINGS}} for r in _parsed(lines)])


def parse_timestamps(lines):
    out = []
    for r in _parsed(lines):
        v = r["obj"].get("timestamp")
        out.append({"_source_file": r["source_file"], "_source_line": r["line_no"],
                    "timestamp_text": v if isinstance(v, str) else None, "timestamp": r["ev"]["timestamp"]})
    return pd.DataFrame(out)


def coerce_events(lines):
    return pd.DataFrame([{"_source_file": r["source_file"], "_source_line": r["line_no"], **r["ev"]}
                         for r in _parsed(lines)])


def silver_layer(lines):
    return pd.DataFrame([{**r["ev"], "_source_file": r["source_file"], "_source_line": r["line_no"]}
                         for r in outcomes(lines) if r["kind"] == "kept"])


def quarantine_records(lines):
    out = []
    for r in outcomes(lines):
        if r["kind"] == "error":
            out.append({"_source_file": r["source_file"], "_source_line": r["line_no"], "_parse_error": True,
                        "_raw_record": r["raw"], **{c: None for c in EVENT_FIELDS}})
        elif r["kind"] == "invalid":
            out.append({"_source_file": r["source_file"], "_source_line": r["line_no"], "_parse_error": False,
                        "_raw_record": r["raw"], **r["ev"]})
    return pd.DataFrame(out)


def silver_run_counts(lines):
    kinds = [r["kind"] for r in outcomes(lines)]
    return pd.DataFrame([{
        "loaded": sum(k != "blank" for k in kinds),
        "rejected": sum(k in ("error", "invalid") for k in kinds),
        "duplicates_removed": kinds.count("duplicate"),
        "written": kinds.count("kept"),
    }])


def quality_by_file(lines):
    per = {}
    for r in outcomes(lines):
        d = per.setdefault(r["source_file"], {"lines": 0, "blank": 0, "error": 0, "invalid": 0, "duplicate": 0, "kept": 0})
        d["lines"] += 1
        d[r["kind"]] += 1
    return pd.DataFrame([{"source_file": f, "lines": d["lines"], "blank_lines": d["blank"], "parse_errors": d["error"],
                          "invalid": d["invalid"], "duplicates_removed": d["duplicate"], "kept": d["kept"]}
                         for f, d in per.items()])


RULES = [
    ("missing_field", lambda ev: any(ev[c] is None for c in EVENT_FIELDS)),
    ("temperature_range", lambda ev: ev["temperature"] is not None and not 50 <= ev["temperature"] <= 120),
    ("humidity_range", lambda ev: ev["humidity"] is not None and not 0 <= ev["humidity"] <= 100),
    ("air_quality_range", lambda ev: ev["air_quality"] is not None and not 0 <= ev["air_quality"] <= 500),
    ("energy_negative", lambda ev: ev["energy_usage"] is not None and ev["energy_usage"] < 0),
    ("occupancy_negative", lambda ev: ev["occupancy"] is not None and ev["occupancy"] < 0),
]


def quarantine_reasons(lines):
    out = []
    for r in outcomes(lines):
        if r["kind"] == "error":
            out.append({"source_file": r["source_file"], "line_no": r["line_no"], "rule": "parse_error",
                        "event_id": None})
        elif r["kind"] == "invalid":
            for name, broken in RULES:
                if broken(r["ev"]):
                    out.append({"source_file": r["source_file"], "line_no": r["line_no"], "rule": name,
                                "event_id": r["ev"]["event_id"]})
    return pd.DataFrame(out)
