"""Charging-session starts: the chunked window equals a plain ordered scan."""

from __future__ import annotations

import os

from helpers import norm
from readings import fact_frame, reading
from voltlake.operators.sessions import charging_session_starts


def test_example_flags(spark):
    flags = [True, True, False, True, None, True]
    rows = [reading(5 * i, charging_status=f, battery_soc=float(10 + i)) for i, f in enumerate(flags)]
    starts = sorted(r.battery_soc for r in charging_session_starts(fact_frame(spark, rows)).collect())
    assert starts == [10.0, 13.0, 15.0]


def test_session_crosses_midnight_and_chunks(spark):
    rows = [reading(m, charging_status=True) for m in (13 * 60 + 55, 14 * 60 + 5, 14 * 60 + 80)]
    assert charging_session_starts(fact_frame(spark, rows), chunk="1 hour").count() == 1
    assert charging_session_starts(fact_frame(spark, rows), chunk="1 minute").count() == 1


def test_twin_of_a_start_is_not_a_start(spark):
    rows = [reading(0, charging_status=True), reading(0, charging_status=True)]
    assert charging_session_starts(fact_frame(spark, rows)).count() == 1


def _python_starts(rows):
    """Starts by sorting each vehicle's readings in plain Python."""
    by_vehicle = {}
    for r in rows:
        by_vehicle.setdefault(r.vehicle_id, []).append(r)
    rank = {None: 0, False: 1, True: 2}
    out = []
    for series in by_vehicle.values():
        series.sort(key=lambda r: (r.timestamp is not None, r.timestamp or 0, rank[r.charging_status],
                                   r.battery_soc is not None, r.battery_soc if r.battery_soc is not None else 0))
        prev = None
        for r in series:
            if r.charging_status is True and prev is not True:
                out.append((r.vehicle_id, r.timestamp, norm(r.battery_soc)))
            prev = r.charging_status
    return sorted(out, key=str)


def test_matches_plain_scan_on_table(spark, data_root):
    from voltlake.operators.warehouse import fact_telemetry, raw_telemetry

    lake = spark.read.parquet(os.path.join(data_root, "odd", "telemetry_raw.parquet"))
    fact = fact_telemetry(raw_telemetry(lake))
    cols = ["vehicle_id", "timestamp", "battery_soc", "charging_status"]
    want = _python_starts(fact.select(*cols).collect())
    for chunk in ("1 hour", "10 minutes"):
        got = sorted((tuple(norm(x) for x in r) for r in charging_session_starts(fact, chunk).collect()), key=str)
        assert got == want


def test_random_series_match_plain_scan(spark):
    import datetime as dt
    import random

    from readings import BASE

    rnd = random.Random(7)
    rows = []
    for v in range(6):
        t = BASE
        for _ in range(rnd.randint(1, 120)):
            t += dt.timedelta(seconds=rnd.choice([0, 10, 300, 3599, 3600, 7200, 90000]))
            ts = None if rnd.random() < 0.03 else t
            flag = rnd.choice([True, True, False, None])
            soc = rnd.choice([None, 10.0, 20.0, 30.0])
            rows.append(reading(0, vehicle_id=rnd.choice([f"EV-{v:04d}", None]) if v == 0 else f"EV-{v:04d}",
                                timestamp=ts, charging_status=flag, battery_soc=soc))
    fact = fact_frame(spark, rows)
    want = _python_starts(fact.select("vehicle_id", "timestamp", "battery_soc", "charging_status").collect())
    for chunk in ("1 minute", "1 hour", "1 day"):
        got = sorted((tuple(norm(x) for x in r) for r in charging_session_starts(fact, chunk).collect()), key=str)
        assert got == want
    from voltlake.operators.sessions import charging_sessions

    cols = ["vehicle_id", "timestamp", "battery_soc", "charging_status", "power_consumption"]
    want_sessions = _python_sessions(fact.select(*cols).collect())
    for chunk in ("1 minute", "1 hour", "1 day"):
        got = sorted((tuple(norm(x) for x in r) for r in charging_sessions(fact, chunk).collect()), key=str)
        assert got == want_sessions


def _python_sessions(rows):
    """Sessions by walking each vehicle's sorted readings in plain Python."""
    by_vehicle = {}
    for r in rows:
        by_vehicle.setdefault(r.vehicle_id, []).append(r)
    rank = {None: 0, False: 1, True: 2}
    out = []
    for vid, series in by_vehicle.items():
        series.sort(key=lambda r: (r.timestamp is not None, r.timestamp or 0, rank[r.charging_status],
                                   r.battery_soc is not None, r.battery_soc if r.battery_soc is not None else 0))
        prev, current, n = None, None, 0
        for r in series:
            if r.charging_status is True:
                if prev is not True:
                    n += 1
                    current = [vid, n, r.timestamp, r.timestamp, 0, r.battery_soc, r.battery_soc, 0.0]
                    out.append(current)
                current[3], current[4], current[6] = r.timestamp, current[4] + 1, r.battery_soc
                p = r.power_consumption
                current[7] += 0.0 if p is None or p != p else -p
            prev = r.charging_status
    return sorted((tuple(norm(x) for x in s[:7]) + (round(s[7] / 12 + (1e-9 if s[7] > 0 else -1e-9), 2) + 0.0,)
                   for s in out), key=str)


def test_sessions_match_plain_walk(spark, data_root):
    from voltlake.operators.sessions import charging_sessions
    from voltlake.operators.warehouse import fact_telemetry, raw_telemetry

    lake = spark.read.parquet(os.path.join(data_root, "odd", "telemetry_raw.parquet"))
    fact = fact_telemetry(raw_telemetry(lake))
    cols = ["vehicle_id", "timestamp", "battery_soc", "charging_status", "power_consumption"]
    want = _python_sessions(fact.select(*cols).collect())
    for chunk in ("1 hour", "10 minutes"):
        got = sorted((tuple(norm(x) for x in r) for r in charging_sessions(fact, chunk).collect()), key=str)
        assert got == want
    assert len(want) == charging_session_starts(fact).count()
