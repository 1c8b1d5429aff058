"""Message decoding: hand-made bodies, a brute-force Python decoder, and round trips."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest

from helpers import norm
from readings import raw_frame, reading
from voltlake.schemas import READING_COLUMNS
from voltlake.sources.messages import decode_messages_loose, encode_messages, parse_messages

GOOD = {"vehicle_id": "EV-0042", "timestamp": "2026-09-15T10:00:00+00:00", "battery_soc": 50.5}

# Made-up message bodies, each with whether the strict parser keeps it.
BODIES = [
    (json.dumps(GOOD), True),
    (json.dumps({"vehicle_id": "EV-1", "timestamp": "2026-09-15T10:00:00.123456+05:30"}), True),
    (json.dumps({**GOOD, "extra": "x" * 5000, "nested": {"a": [1, 2]}}), True),
    ('{"vehicle_id": "EV-1", "timestamp": "2026-09-15T10:00:00+00:00", "speed": NaN}', True),
    (json.dumps({**GOOD, "speed": None, "charging_status": None}), True),
    ("  " + json.dumps(GOOD) + " \n", True),
    ("", False),
    (json.dumps(GOOD)[:-5], False),
    ("{'vehicle_id': 'EV-1', 'timestamp': '2026-09-15T10:00:00+00:00'}", False),
    (json.dumps(GOOD) + " junk", False),
    (json.dumps(GOOD) + " {}", False),
    ("42", False),
    ("null", False),
    (json.dumps([GOOD]), False),
    (json.dumps({**GOOD, "vehicle_id": None}), False),
    (json.dumps({**GOOD, "vehicle_id": ""}), False),
    (json.dumps({**GOOD, "vehicle_id": 0}), False),
    (json.dumps({**GOOD, "vehicle_id": False}), False),
    (json.dumps({"timestamp": GOOD["timestamp"]}), False),
    (json.dumps({**GOOD, "timestamp": ""}), False),
    (json.dumps({**GOOD, "timestamp": "17:05"}), False),
    (json.dumps({**GOOD, "timestamp": 0}), False),
    (json.dumps({**GOOD, "battery_soc": "hot"}), False),
    (json.dumps({**GOOD, "charging_status": 1}), False),
    (json.dumps({**GOOD, "speed": True}), False),
]


def _frame(spark, bodies):
    return spark.createDataFrame([(b if isinstance(b, bytes) else b.encode("utf-8"),) for b in bodies], "value binary")


def test_strict_parser_on_hand_made_bodies(spark):
    bodies = [b for b, _ in BODIES] + [b"\xff\xfe{}"]
    kept = parse_messages(_frame(spark, bodies)).count()
    assert kept == sum(1 for _, k in BODIES if k)


@pytest.mark.parametrize("body,keep", BODIES)
def test_strict_parser_each_body(spark, body, keep):
    assert parse_messages(_frame(spark, [body])).count() == (1 if keep else 0)


def test_timestamps_convert_to_utc_and_nan_becomes_null(spark):
    body = '{"vehicle_id": "EV-1", "timestamp": "2026-09-15T10:00:00+05:30", "speed": NaN, "odometer": 7}'
    row = parse_messages(_frame(spark, [body])).first()
    assert row.timestamp == dt.datetime(2026, 9, 15, 4, 30)
    assert row.speed is None and row.odometer == 7.0 and row.battery_soc is None


def test_loose_decoder_keeps_objects_and_nulls_bad_fields(spark):
    bodies = [
        json.dumps({"latitude": 1.5}),
        json.dumps({**GOOD, "battery_soc": "hot", "timestamp": "17:05", "vehicle_id": 0}),
        "[1]",
        "",
        json.dumps(GOOD) + " junk",
    ]
    rows = decode_messages_loose(_frame(spark, bodies)).collect()
    assert len(rows) == 2
    odd = [r for r in rows if r.latitude is None][0]
    assert (odd.vehicle_id, odd.timestamp, odd.battery_soc) == (None, None, None)


def _python_keep(body: bytes):
    """The strict rule written out plainly in Python, one message at a time."""
    try:
        record = json.loads(body.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(record, dict):
        return None
    vid, ts = record.get("vehicle_id"), record.get("timestamp")
    if not isinstance(vid, str) or not vid or not isinstance(ts, str) or not ts:
        return None
    try:
        instant = dt.datetime.fromisoformat(ts)
    except ValueError:
        return None
    if instant.tzinfo is None or "T" not in ts or len(ts.split("T")[1]) < 8:
        return None
    out = {"vehicle_id": vid, "timestamp": instant.astimezone(dt.timezone.utc).replace(tzinfo=None)}
    for col in READING_COLUMNS[2:]:
        v = record.get(col)
        if col == "charging_status":
            if v is not None and not isinstance(v, bool):
                return None
        elif v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return None
        elif isinstance(v, float) and math.isnan(v):
            v = None
        out[col] = float(v) if isinstance(v, int) and not isinstance(v, bool) else v
    return tuple(norm(out[c]) for c in READING_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strict_parser_matches_python_decoder(spark, data_root, folder):
    path = os.path.join(data_root, folder, "stream_messages.parquet")
    messages = spark.read.parquet(path).withColumnRenamed("body", "value")
    got = sorted((tuple(norm(x) for x in r) for r in parse_messages(messages).collect()), key=str)
    bodies = [bytes(r.value) for r in messages.select("value").collect()]
    want = sorted((k for k in map(_python_keep, bodies) if k is not None), key=str)
    assert got == want


def test_encode_then_parse_gives_back_values(spark):
    rows = [
        reading(0),
        reading(1, battery_soc=float("nan"), speed=None, charging_status=None),
        reading(2, vehicle_id="EV-0001", timestamp=dt.datetime(2026, 9, 15, 1, 2, 3, 456789)),
    ]
    raw = raw_frame(spark, rows)
    encoded = encode_messages(raw)
    bodies = [json.loads(r.value) for r in encoded.collect()]
    assert all(list(b) == READING_COLUMNS for b in bodies)
    assert any(b["timestamp"] == "2026-09-15T01:02:03.456789+00:00" for b in bodies)
    back = parse_messages(encoded.select(encoded["value"].cast("binary").alias("value")))
    got = sorted(tuple(norm(x) for x in r) for r in back.collect())
    cleaned = raw.select(*READING_COLUMNS).na.replace(float("nan"), None)
    want = sorted(tuple(norm(x) for x in r) for r in cleaned.collect())
    assert got == want


def test_encode_limit_takes_first_by_vehicle_and_time(spark):
    rows = [reading(i, vehicle_id=f"EV-{i % 3:04d}") for i in range(60)]
    out = encode_messages(raw_frame(spark, rows), limit=50).collect()
    assert len(out) == 50
    keys = [(r.vehicle_id, r.timestamp) for r in out]
    assert keys == sorted(keys)


def _python_loose(body: bytes):
    """The landing rule in Python: any JSON object; bad or missing fields become None."""
    try:
        record = json.loads(body.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(record, dict):
        return None
    out = []
    for col in READING_COLUMNS:
        v = record.get(col)
        if col == "vehicle_id":
            v = v if isinstance(v, str) else None
        elif col == "timestamp":
            try:
                instant = dt.datetime.fromisoformat(v) if isinstance(v, str) else None
            except ValueError:
                instant = None
            ok = instant is not None and instant.tzinfo is not None and "T" in v and len(v.split("T")[1]) >= 8
            v = instant.astimezone(dt.timezone.utc).replace(tzinfo=None) if ok else None
        elif col == "charging_status":
            v = v if isinstance(v, bool) else None
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool) and not (isinstance(v, float) and math.isnan(v))
            v = float(v) if ok else None
        out.append(norm(v))
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loose_decoder_matches_python(spark, data_root, folder):
    path = os.path.join(data_root, folder, "stream_messages.parquet")
    messages = spark.read.parquet(path).withColumnRenamed("body", "value")
    got = sorted((tuple(norm(x) for x in r) for r in decode_messages_loose(messages).collect()), key=str)
    bodies = [bytes(r.value) for r in messages.select("value").collect()]
    want = sorted((k for k in map(_python_loose, bodies) if k is not None), key=str)
    assert got == want
