"""Event operators against a plain-Python reading of the same records.

The Python side decodes bytes with replacement, parses with ``json.loads``
and applies the rules field by field; it is slow but obviously right, and
runs only over the small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from platewise.operators import events
from platewise.sources.event_topic import read_topic

from .conftest import data_root

FOLDERS = ["sf0.001", "odd"]


def payload(value):
    if value is None:
        return None, "null_value"
    try:
        obj = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return None, "bad_json"
    return (obj, None) if isinstance(obj, dict) else (None, "not_object")


def kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if v is None:
        return "null"
    return "object" if isinstance(v, dict) else "array"


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def falsy(obj, key):
    v = obj.get(key)
    return v is None or v is False or v == "" or (kind(v) == "number" and v == 0)


def predicted(obj):
    x = obj.get("predicted_rating") if falsy(obj, "prediction") else obj.get("prediction")
    return float(x) if kind(x) == "number" else None


def message(obj):
    t = (json_text(obj.get("event")) or "").lower()
    if t == "recommendation":
        city = json_text(obj.get("city"))
        city = "unknown city" if city is None else city
        if obj.get("results") is not None:
            return t, f"Update trending restaurants: {json_text(obj['results'])} recommendations for {city}"
        return t, f"Update trending restaurants for {city}"
    if t == "chat_query":
        query = json_text(obj.get("query"))
        return t, f"Update popular queries: '{'unknown query' if query is None else query}'"
    if t == "rating_prediction":
        x = predicted(obj)
        return t, ("Update ML stats" if x is None else f"Update ML stats: predicted rating = {x:.2f}")
    return "unhandled", f"Unhandled analytics event type: {t}"


def records_of(folder):
    return pq.read_table(os.path.join(data_root(), folder, "event_records.parquet")).to_pylist()


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = os.path.join(data_root(), request.param)
    return read_topic(spark, os.path.join(folder, "event_records.parquet")), records_of(request.param)


def same_text_or_number(got, want):
    if want is None or got is None:
        return got == want
    if isinstance(want, bool):
        return got == ("true" if want else "false")
    if isinstance(want, (int, float)):
        return math.isclose(float(got), float(want), rel_tol=1e-12)
    if isinstance(want, (dict, list)):
        return True
    return got == want


def test_decode(case):
    df, rows = case
    got = {(r.partition, r.offset): r for r in events.decode_events(df).collect()}
    assert len(got) == len({(r["partition"], r["offset"]) for r in rows})
    for rec in rows:
        obj, _ = payload(rec["value"])
        row = got[(rec["partition"], rec["offset"])]
        for name in events.DECODED_FIELDS:
            want = None if obj is None else obj.get(name)
            assert same_text_or_number(row[name], want), (rec["offset"], name, row[name], want)


def test_route_and_quarantine(case):
    df, rows = case
    got = {(r.partition, r.offset): r for r in events.route_events(df).collect()}
    reasons = {(r.partition, r.offset): r.reason for r in events.quarantine(df).collect()}
    for rec in rows:
        key = (rec["partition"], rec["offset"])
        obj, reason = payload(rec["value"])
        assert reasons.get(key) == reason, (key, reasons.get(key), reason)
        if obj is None:
            assert (got[key].is_valid, got[key].route, got[key].message) == (False, "invalid", None)
        else:
            route, text = message(obj)
            assert (got[key].route, got[key].message) == (route, text), key


def test_field_types(case):
    df, rows = case
    got = sorted((r.partition, r.offset, r.field, r.json_type) for r in events.field_types(df).collect())
    want = []
    for rec in rows:
        obj, _ = payload(rec["value"])
        for k, v in (obj or {}).items():
            want.append((rec["partition"], rec["offset"], k, kind(v)))
    assert got == sorted(want)


def _epoch(v):
    if kind(v) == "number":
        if not 946684800 <= v < 4102444800:
            return None
        t = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(v * 1_000_000))
    elif isinstance(v, str):
        try:
            t = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        if len(v) != 19:
            return None
    else:
        return None
    return t if dt.datetime(2000, 1, 1) <= t < dt.datetime(2100, 1, 1) else None


def test_normalize(case):
    df, rows = case
    got = {(r.partition, r.offset): r for r in events.normalize_events(df).collect()}
    valid = 0
    for rec in rows:
        obj, _ = payload(rec["value"])
        if obj is None:
            continue
        valid += 1
        row = got[(rec["partition"], rec["offset"])]
        for name in events.NORMALIZED_TEXT + ["event"]:
            v = obj.get(name)
            assert row[name] == (v if isinstance(v, str) else None), (rec["offset"], name)
        for name in events.NORMALIZED_NUMBERS:
            v = obj.get(name)
            want = float(v) if kind(v) == "number" else None
            assert row[name] == pytest.approx(want) if want is not None else row[name] is None, (rec["offset"], name)
        for name in events.NORMALIZED_WHOLE:
            v = obj.get(name)
            want = int(v) if kind(v) == "number" and float(v).is_integer() else None
            assert row[name] == want, (rec["offset"], name, row[name], v)
        want_time = _epoch(obj.get("timestamp"))
        if want_time is None or row.event_time is None:
            assert row.event_time == want_time, (rec["offset"], row.event_time, obj.get("timestamp"))
        else:
            assert abs((row.event_time - want_time).total_seconds()) < 2e-6
    assert len(got) == len({(r["partition"], r["offset"]) for r in rows if payload(r["value"])[0] is not None})
    assert valid > 0


def test_lateness_bands(case):
    df, rows = case
    got = {(r.broker_hour, r.band): (r.events, r.max_lateness_s) for r in events.event_lateness(df).collect()}
    want = {}
    for rec in rows:
        obj, _ = payload(rec["value"])
        if obj is None:
            continue
        broker = rec["timestamp"].replace(tzinfo=None)
        t = _epoch(obj.get("timestamp"))
        if t is None:
            band, late = "no_event_time", None
        else:
            late = (broker - t).total_seconds()
            band = ("early" if late < -60 else "on_time" if late < 60 else "minutes" if late < 3600
                    else "hours" if late < 86400 else "days")
        key = (broker.replace(minute=0, second=0, microsecond=0), band)
        n, m = want.get(key, (0, None))
        want[key] = (n + 1, late if m is None else (m if late is None else max(m, late)))
    assert got.keys() == want.keys()
    for key, (n, m) in want.items():
        assert got[key][0] == n
        assert (got[key][1] is None and m is None) or abs(got[key][1] - m) < 1e-5


def _event_type(value):
    obj, _ = payload(value)
    if obj is None:
        return "invalid"
    e = obj.get("event")
    return e.lower() if isinstance(e, str) else ""


@pytest.mark.parametrize("block", [events.OFFSET_BLOCK, 7])
def test_duplicate_sends(case, block):
    df, rows = case
    got = {r.event: (r.records, r.retries, r.redelivered) for r in events.duplicate_event_sends(df).collect()}
    # Small blocks exercise the carry from one block to the next.
    marked = {(r.topic, r.partition, r.offset): r.retry for r in events.with_retries(df, block=block).collect()}
    seen, extra = {}, {}
    for rec in rows:
        key = (rec["topic"], rec["partition"], rec["offset"])
        if key in seen:
            extra[key] = extra.get(key, 0) + 1
        else:
            seen[key] = rec
    want = {}
    last = {}
    for key in sorted(seen):
        rec = seen[key]
        before = last.get(key[:2])
        retry = before is not None and rec["value"] is not None and rec["value"] == before["value"]
        assert marked.pop(key) == retry
        t = _event_type(rec["value"])
        n, r, x = want.get(t, (0, 0, 0))
        want[t] = (n + 1, r + int(retry), x + extra.get(key, 0))
        last[key[:2]] = rec
    assert got == want and not marked
