"""Plain-Python statements of the decoding rules, row by row, to check the Spark jobs against.

Deliberately simple and slow: they read whole tables with pyarrow and loop.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

FIELDS = ("event_id", "event_time", "sensor_id", "sensor_name", "sensor_type", "latitude", "longitude")


class Num(str):
    """A JSON number kept as its source text."""


def _loads(text: str):
    return json.loads(
        text,
        parse_int=Num,
        parse_float=Num,
        parse_constant=lambda c: Num(c),
    )


def _compact(v) -> str:
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    return json.dumps(v, ensure_ascii=False)


def decode(value: bytes | None) -> dict:
    """The seven reading fields of one payload; all None unless it is one JSON object."""
    out = dict.fromkeys(FIELDS)
    if value is None:
        return out
    text = value.decode("utf-8", "replace")
    try:
        obj = _loads(text)
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    for f in FIELDS[:5]:
        v = obj.get(f)
        out[f] = None if v is None else (v if isinstance(v, str) and not isinstance(v, Num) else _compact(v))
    for f in FIELDS[5:]:
        v = obj.get(f)
        out[f] = float(v) if isinstance(v, Num) else None
    return out


ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?")


def event_time(text: str | None) -> dt.datetime | None:
    """A UTC instant (naive) truncated to milliseconds, or None when unreadable."""
    if text is None:
        return None
    if re.fullmatch(r"[0-9]+", text):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(text))
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    if h is None and zone is not None:
        return None
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None
    if frac:
        t += dt.timedelta(milliseconds=int((frac + "000")[:3]))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def reason(fields: dict) -> str | None:
    lat, lon = fields["latitude"], fields["longitude"]
    if fields["event_time"] is not None and event_time(fields["event_time"]) is None:
        return "bad_time"
    if any(x is not None and (math.isnan(x) or math.isinf(x)) for x in (lat, lon)):
        return "not_finite"
    if (lat is not None and abs(lat) > 90) or (lon is not None and abs(lon) > 180):
        return "out_of_range"
    return None


def log_records(path: str, topic: str) -> list[dict]:
    return [r for r in pq.read_table(path).to_pylist() if r["topic"] == topic]
