"""Plain-Python statement of how feed snapshots and topic messages read.

Used by the tests as an independent, row-at-a-time account of the rules the
Spark jobs implement with column expressions.
"""

from __future__ import annotations

import ast
import json
import re

import pyarrow.parquet as pq

INT64 = (-(1 << 63), (1 << 63) - 1)
ALERT_FIELDS = ["reportBy", "nThumbsUp", "country", "city", "type", "subtype", "street",
                "reportRating", "reliability", "location", "timestamp", "id", "additional_info"]
ALERT_FEED = {"timestamp": "pubMillis", "additional_info": "additionalInfo"}
ALERT_LONGS = {"nThumbsUp", "reportRating", "reliability", "timestamp"}
JAM_FIELDS = ["severity", "country", "city", "speedKMH", "length", "roadType", "delay", "street",
              "id", "timestamp", "updateMillis"]
JAM_FEED = {"timestamp": "pubMillis"}
JAM_LONGS = {"severity", "speedKMH", "length", "delay", "timestamp", "updateMillis"}
MISSING = object()


def load(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def strict_object(body):
    try:
        v = json.loads(body)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def as_long(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT64[0] <= v <= INT64[1] else None


def as_double(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def arrays(obj):
    """(name, elements or None, bad) for alerts and jams of a parsed body."""
    out = []
    for name in ("alerts", "jams"):
        v = obj.get(name)
        if v is None:
            out.append((name, [], False))
        elif isinstance(v, list):
            out.append((name, v, False))
        else:
            out.append((name, [], True))
    return out


def alert_ok(e):
    return isinstance(e, dict) and isinstance(e.get("location"), dict)


def snapshot_elements(snapshots):
    """Yield (snapshot, array, position, element, accepted, reason) for every element."""
    for s in snapshots:
        obj = strict_object(s["body"])
        if obj is None:
            continue
        for name, elems, _bad in arrays(obj):
            for i, e in enumerate(elems):
                if not isinstance(e, dict):
                    yield s, name, i, e, False, "not_object"
                elif name == "alerts" and not alert_ok(e):
                    yield s, name, i, e, False, "no_location"
                else:
                    yield s, name, i, e, True, None


def rejects(snapshots):
    out = []
    for s in snapshots:
        obj = strict_object(s["body"])
        if obj is None:
            out.append((s["url"], s["fetched_at"], None, None, "bad_body"))
            continue
        for name, _elems, bad in arrays(obj):
            if bad:
                out.append((s["url"], s["fetched_at"], name, None, "bad_array"))
    for s, name, i, _e, ok, reason in snapshot_elements(snapshots):
        if not ok:
            out.append((s["url"], s["fetched_at"], name, i, reason))
    return out


def typed_incident(e):
    row = []
    for f in ALERT_FIELDS:
        if f == "location":
            loc = e["location"]
            row += [as_double(loc.get("x")), as_double(loc.get("y"))]
            continue
        v = e.get(ALERT_FEED.get(f, f))
        row.append(as_long(v) if f in ALERT_LONGS else as_text(v))
    return row


def typed_jam(e):
    return [as_long(e.get(JAM_FEED.get(f, f))) if f in JAM_LONGS else as_text(e.get(JAM_FEED.get(f, f)))
            for f in JAM_FIELDS]


def incidents(snapshots):
    return [(s["url"], s["fetched_at"], i, *typed_incident(e))
            for s, name, i, e, ok, _ in snapshot_elements(snapshots) if ok and name == "alerts"]


def jams(snapshots):
    return [(s["url"], s["fetched_at"], i, *typed_jam(e))
            for s, name, i, e, ok, _ in snapshot_elements(snapshots) if ok and name == "jams"]


def region_of(region_urls):
    best = {}
    for r in sorted(region_urls, key=lambda r: r["position"]):
        best.setdefault(r["url"], r)
    return best


def message_value(name, e):
    if name == "alerts":
        rec = {}
        for f in ALERT_FIELDS:
            if f == "location":
                rec[f] = {"longitude": e["location"].get("x"), "latitude": e["location"].get("y")}
            else:
                rec[f] = e.get(ALERT_FEED.get(f, f))
        return rec
    return {f: e.get(JAM_FEED.get(f, f)) for f in JAM_FIELDS}


def crawl(snapshots, region_urls):
    best = region_of(region_urls)
    out = []
    for s, name, i, e, ok, _ in snapshot_elements(snapshots):
        if not ok:
            continue
        region = best[s["url"]]["region"] if s["url"] in best else "unknown_city"
        key = "None" if e.get("id") is None else as_text(e.get("id"))
        out.append((s["url"], s["fetched_at"], region, "incidents" if name == "alerts" else "jams", i, key,
                    json.dumps(message_value(name, e), sort_keys=True)))
    return out


def lenient_object(value: bytes | None):
    """Spark's lenient reading: trailing text and single quotes accepted."""
    if value is None:
        return None
    text = value.decode("utf-8", errors="replace")
    if not text.strip():
        return None
    try:
        obj, _end = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        try:
            lit = re.sub(r"\bnull\b", "None", re.sub(r"\btrue\b", "True", re.sub(r"\bfalse\b", "False", text)))
            obj = ast.literal_eval(lit.strip())
        except (ValueError, SyntaxError):
            return None
    return obj if isinstance(obj, dict) else None


def decode(value, fields, longs, fractional_speed=False):
    obj = lenient_object(value)
    if obj is None:
        return [None] * len(fields)
    row = []
    for f in fields:
        v = obj.get(f)
        if f == "location":
            row.append(None if not isinstance(v, dict) else (as_double(v.get("longitude")),
                                                               as_double(v.get("latitude"))))
        elif f == "speedKMH" and fractional_speed:
            row.append(as_double(v))
        elif f in longs:
            row.append(as_long(v))
        else:
            row.append(as_text(v))
    return row
