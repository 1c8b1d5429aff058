"""Quality checks and alert rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from readings import fact_frame, raw_frame, reading
from voltlake.operators import quality


def test_plausibility_counts_nan_but_not_null(spark):
    nan = float("nan")
    rows = [
        reading(0, battery_soc=101.5, speed=-1.0),
        reading(1, battery_soc=nan, battery_temperature=127.0),
        reading(2, battery_soc=None, odometer=-5.0, battery_temperature=-273.15),
        reading(3, charging_status=True, power_consumption=2.0),
        reading(4, charging_status=True, power_consumption=nan, speed=nan),
        reading(5, charging_status=True, power_consumption=None),
        reading(6, battery_soc=0.0, speed=0.0, battery_temperature=-40.0),
    ]
    got = {r.rule: r.violations for r in quality.plausibility_report(raw_frame(spark, rows)).collect()}
    assert got == {
        "soc_range": 2,
        "speed_non_negative": 2,
        "odometer_non_negative": 1,
        "battery_temperature_range": 2,
        "charging_power_non_positive": 2,
    }


def test_plausibility_has_five_rows_on_empty_input(spark):
    empty = raw_frame(spark, [reading()]).limit(0)
    assert quality.plausibility_report(empty).count() == 5


def test_completeness_interval_checks(spark):
    fact = fact_frame(spark, [reading(0), reading(5)])
    row = quality.completeness_report(fact, 3600).first()
    assert (row.actual, row.expected, row.completeness) == (2, 24, 2 / 24)
    with pytest.raises(ValueError):
        quality.completeness_report(fact, 7000)
    with pytest.raises(ValueError):
        quality.completeness_report(fact, 0)


def test_ingestion_gaps_closed_open_and_exact(spark):
    h = 60
    rows = [reading(0), reading(25 * h), reading(25 * h + 26 * h), reading(0, vehicle_id="EV-0001")]
    as_of = reading(25 * h + 26 * h + 30 * h)["timestamp"]
    gaps = quality.ingestion_gaps(raw_frame(spark, rows), as_of).collect()
    got = sorted((g.vehicle_id, g.gap_hours, g.is_open) for g in gaps)
    assert got == [("EV-0001", 81.0, True), ("EV-0042", 26.0, False), ("EV-0042", 30.0, True)]


def test_freshness(spark):
    as_of = dt.datetime(2026, 9, 16, 12, 0)
    row = quality.ingestion_freshness(raw_frame(spark, [reading(0), reading(60)]), as_of).first()
    assert (row.hours_since, row.stale) == (25.0, False)
    none = quality.ingestion_freshness(raw_frame(spark, [reading(0)]).limit(0), as_of).first()
    assert (none.last_reading, none.hours_since, none.stale) == (None, None, True)


def _samples(spark, values):
    base = dt.datetime(2026, 9, 1, 0, 0)
    rows = [("sub-a", base + dt.timedelta(minutes=i), v) for i, v in enumerate(values) if v != "gap"]
    return spark.createDataFrame(rows, "subscription string, sample_time timestamp, undelivered_messages double")


def test_sustained_threshold_runs(spark):
    hi = 20000.0
    assert quality.sustained_threshold(_samples(spark, [hi] * 4)).count() == 0
    assert quality.sustained_threshold(_samples(spark, [hi] * 5)).count() == 1
    assert quality.sustained_threshold(_samples(spark, [hi] * 6)).count() == 2
    assert quality.sustained_threshold(_samples(spark, [hi, hi, "gap", hi, hi, hi])).count() == 0
    assert quality.sustained_threshold(_samples(spark, [hi, hi, None, hi, hi, hi])).count() == 0
    assert quality.sustained_threshold(_samples(spark, [hi, hi, 10000.0, hi, hi, hi])).count() == 0


def test_failure_windows(spark):
    base = dt.datetime(2026, 9, 1, 0, 0)
    rows = [
        ("job", base + dt.timedelta(seconds=s), state)
        for s, state in [(10, "FAILED"), (250, "FAILED"), (301, "FAILED"), (320, "failed"), (400, "CANCELLED")]
    ]
    runs = spark.createDataFrame(rows, "job_name string, started_at timestamp, state string")
    got = sorted((r.window_start, r.window_end, r.failures) for r in quality.failure_windows(runs).collect())
    assert got == [
        (base, base + dt.timedelta(seconds=300), 2),
        (base + dt.timedelta(seconds=300), base + dt.timedelta(seconds=600), 1),
    ]


def test_fleet_wide_gaps(spark):
    h = 60
    rows = [reading(0), reading(10 * h, vehicle_id="EV-0001"), reading(40 * h)]
    gaps = quality.ingestion_gaps(raw_frame(spark, rows), reading(41 * h)["timestamp"], by=()).collect()
    assert [(g.gap_hours, g.is_open) for g in gaps] == [(30.0, False)]
