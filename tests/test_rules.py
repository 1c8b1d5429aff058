"""The anomaly rules in their nightly (SQL null logic) and stream (defaults) forms."""

from __future__ import annotations

import pytest

from readings import fact_frame, reading
from voltlake.operators.rules import Thresholds, detect_anomalies, enrich_batch, enrich_readings

NOW = "2026-09-29 00:00:00"
ALL = "battery_temp_high,motor_temp_high,low_soc_while_driving"

# (battery C, motor C, SOC, speed, charging) -> (batch flag, batch reason), (stream flag, stream reason)
CASES = [
    ((30, 50, 80, 40, False), (False, ""), (False, None)),
    ((38, 70, 15, 40, False), (False, ""), (False, None)),
    ((38.01, 70.01, 14.99, 1, False), (True, ALL), (True, ALL)),
    ((30, 50, 10, 0, False), (False, ""), (False, None)),
    ((30, 50, 10, 5, True), (False, ""), (False, None)),
    ((None, 50, 80, 40, False), (None, ""), (False, None)),
    ((None, 75, 80, 40, False), (True, "motor_temp_high"), (True, "motor_temp_high")),
    ((30, 50, 10, 5, None), (None, ""), (True, "low_soc_while_driving")),
    ((float("nan"), 50, 80, 40, False), (None, ""), (False, None)),
]


def _rows(case):
    bt, mt, soc, speed, chg = case
    return reading(
        battery_temperature=None if bt is None else float(bt),
        motor_temperature=float(mt),
        battery_soc=float(soc),
        speed=float(speed),
        charging_status=chg,
    )


@pytest.mark.parametrize("case,batch,stream", CASES)
def test_batch_rules(spark, case, batch, stream):
    out = enrich_batch(fact_frame(spark, [_rows(case)]), "2026-09-15", NOW).collect()
    assert [(r.is_anomaly, r.anomaly_reason) for r in out] == [batch]


@pytest.mark.parametrize("case,batch,stream", CASES)
def test_stream_rules(spark, case, batch, stream):
    out = enrich_readings(fact_frame(spark, [_rows(case)]), now=NOW).collect()
    assert [(r.is_anomaly, r.anomaly_reason) for r in out] == [stream]


def test_batch_selects_lake_day_only(spark):
    rows = [reading(0), reading(60, event_date=reading().get("event_date").replace(day=16))]
    out = enrich_batch(fact_frame(spark, rows), "2026-09-15", NOW)
    assert out.count() == 1
    assert out.first().processed_at.isoformat() == "2026-09-29T00:00:00"


def test_detect_anomalies_lists_codes_in_order_and_never_null(spark):
    rows = [
        reading(battery_temperature=40.0, motor_temperature=80.0, battery_soc=5.0, speed=3.0),
        reading(battery_temperature=None, motor_temperature=None, battery_soc=None, speed=None, charging_status=None),
    ]
    out = detect_anomalies(fact_frame(spark, rows)).collect()
    reasons = sorted(tuple(r.anomaly_reasons) for r in out)
    assert reasons == [(), ("battery_temp_high", "motor_temp_high", "low_soc_while_driving")]
    assert any(r.battery_temperature is None for r in out)


def test_thresholds_are_parameters(spark):
    rows = [reading(battery_temperature=36.0)]
    out = detect_anomalies(fact_frame(spark, rows), Thresholds(battery_temp_max=35.0)).first()
    assert list(out.anomaly_reasons) == ["battery_temp_high"]


def _batch_python(bt, mt, soc, speed, chg):
    """SQL three-valued logic written out in Python; None is unknown."""
    def gt(x, t):
        return None if x is None or x != x else x > t

    def lt(x, t):
        return None if x is None or x != x else x < t

    def and3(*xs):
        return False if any(x is False for x in xs) else (None if any(x is None for x in xs) else True)

    def or3(*xs):
        return True if any(x is True for x in xs) else (None if any(x is None for x in xs) else False)

    a, b = gt(bt, 38), gt(mt, 70)
    c = and3(lt(soc, 15), gt(speed, 0), None if chg is None else not chg)
    codes = [code for ok, code in zip((a, b, c), ALL.split(",")) if ok is True]
    return or3(a, b, c), ",".join(codes)


def _stream_python(bt, mt, soc, speed, chg):
    def val(x, default):
        return default if x is None or x != x else x

    codes = []
    if val(bt, 0) > 38:
        codes.append("battery_temp_high")
    if val(mt, 0) > 70:
        codes.append("motor_temp_high")
    if val(soc, 100) < 15 and val(speed, 0) > 0 and not (chg or False):
        codes.append("low_soc_while_driving")
    return bool(codes), ",".join(codes) or None


def test_rules_match_python_on_random_rows(spark):
    import random

    rnd = random.Random(5)

    def pick(*vals):
        return rnd.choice(list(vals))

    cases = []
    for i in range(400):
        cases.append((
            pick(None, float("nan"), 38.0, 38.01, 25.0, 45.0),
            pick(None, float("nan"), 70.0, 70.5, 40.0),
            pick(None, float("nan"), 14.99, 15.0, 60.0),
            pick(None, float("nan"), 0.0, 0.1, 50.0),
            pick(None, True, False),
        ))
    rows = [reading(i, battery_temperature=c[0], motor_temperature=c[1], battery_soc=c[2], speed=c[3],
                    charging_status=c[4], odometer=float(i)) for i, c in enumerate(cases)]
    fact = fact_frame(spark, rows)
    batch = enrich_batch(fact, "2026-09-15", NOW)
    got_batch = sorted((r.timestamp, r.is_anomaly, r.anomaly_reason) for r in batch.collect())
    want_batch = sorted((reading(i)["timestamp"], *_batch_python(*c)) for i, c in enumerate(cases))
    assert got_batch == want_batch
    stream = enrich_readings(fact, now=NOW)
    got_stream = sorted((r.timestamp, r.is_anomaly, r.anomaly_reason) for r in stream.collect())
    want_stream = sorted((reading(i)["timestamp"], *_stream_python(*c)) for i, c in enumerate(cases))
    assert got_stream == want_stream
