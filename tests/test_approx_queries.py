"""Approximate-percentile queries: within their rank error, and exact everywhere else."""

from __future__ import annotations

import bisect
import math
import os

import pytest

from voltlake.plans import runs


def _clean(values):
    return [v for v in values if v is not None and not math.isnan(v)]


def _within(p, ordered, lo=0.94, hi=0.96):
    """``ordered`` is sorted; p occurs in it with rank error within [lo, hi]."""
    n = len(ordered)
    below = bisect.bisect_left(ordered, p)
    at_most = bisect.bisect_right(ordered, p)
    return at_most > below and below <= hi * n and at_most >= lo * n


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_temperature_profile_approx(spark, folder):
    temps = sorted(_clean([r.battery_temperature for r in runs.load(spark, folder, "telemetry_raw").collect()]))
    row = runs.run_temperature_profile_approx(spark, folder).first()
    assert row.min_value == min(temps) and row.max_value == max(temps)
    assert row.mean_value == pytest.approx(sum(temps) / len(temps), rel=1e-12)
    assert _within(row.p95_value, temps)


def test_label_anomalies_approx_uses_one_valid_cut(spark, folder):
    rows = runs.run_label_anomalies_approx(spark, folder).collect()
    exact = {(r.vehicle_id, r.event_date): r.max_batt_temp for r in runs.run_label_anomalies(spark, folder).collect()}
    assert {(r.vehicle_id, r.event_date): r.max_batt_temp for r in rows} == exact
    maxima = sorted(_clean([r.max_batt_temp for r in rows]))
    assert all(r.is_anomaly is None for r in rows if r.max_batt_temp is None)
    top_false = max((r.max_batt_temp for r in rows if r.is_anomaly is False), default=-math.inf)
    low_true = min((r.max_batt_temp for r in rows if r.is_anomaly), default=math.inf)
    cuts = [v for v in set(maxima) if top_false <= v < low_true]
    assert any(_within(v, maxima) for v in cuts)


def test_hot_battery_vehicles_approx_equals_rule_for_a_valid_cut(spark, folder):
    readings = runs.load(spark, folder, "telemetry_raw").collect()
    temps = sorted(_clean([r.battery_temperature for r in readings]))
    got = [tuple(r) for r in runs.run_hot_battery_vehicles_approx(spark, folder).collect()]

    by_vehicle = {}
    for r in readings:
        t = r.battery_temperature
        series = by_vehicle.setdefault(r.vehicle_id, [])
        if t is not None and not math.isnan(t):
            series.append(t)
    for series in by_vehicle.values():
        series.sort()

    def expected(p):
        kept = []
        for vid, series in by_vehicle.items():
            above = len(series) - bisect.bisect_right(series, p)
            if above > 0:
                kept.append((vid, above, round(series[-1] + 1e-9, 2)))
        kept.sort(key=lambda x: (-x[1], x[0] is None, x[0] or ""))
        return kept[:5]

    candidates = sorted({v for v in temps if _within(v, temps)})
    assert any(expected(p) == got for p in candidates)
