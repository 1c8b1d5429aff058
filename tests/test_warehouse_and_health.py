"""Dimension attributes, energy formulas and the health score on hand-built rows."""

from __future__ import annotations

import pytest

from readings import fact_frame, raw_frame, reading
from voltlake.operators.analytics import charging_behavior, top_energy_consumers
from voltlake.operators.health import battery_health, score_column
from voltlake.operators.warehouse import dim_vehicle


def test_dimension_from_trailing_digits(spark):
    ids = ["EV-0042", "EV-10001", "EV-X", "EV-0042 ", None, "ev-0007", "EV-99999999999999999999"]
    raw = raw_frame(spark, [reading(vehicle_id=i) for i in ids])
    got = {r.vehicle_id: r for r in dim_vehicle(raw).collect()}
    assert len(got) == len(ids)
    a = got["EV-0042"]
    assert (a.model, a.manufacture_year, a.battery_capacity_kwh, a.fleet, a.region) == (
        "Model C", 2019, 75.0, "east", "Tamil Nadu")
    b = got["EV-10001"]
    assert (b.model, b.manufacture_year, b.battery_capacity_kwh, b.fleet, b.region) == (
        "Model B", 2024, 60.0, "south", "Karnataka")
    for missing in ("EV-X", "EV-0042 ", None):
        r = got[missing]
        assert (r.model, r.manufacture_year, r.battery_capacity_kwh, r.fleet, r.region) == (None,) * 5
    assert got["ev-0007"].model == "Model D"
    assert got["EV-99999999999999999999"].model == "Model D"


def _energy_rows():
    pairs = [(12.0, False), (24.0, False), (-36.0, True), (-12.0, False)]
    return [reading(5 * i, power_consumption=p, charging_status=c) for i, (p, c) in enumerate(pairs)]


def test_energy_by_flag_and_by_sign(spark):
    fact = fact_frame(spark, _energy_rows())
    dim = dim_vehicle(fact)
    assert top_energy_consumers(fact, dim).first().energy_kwh == 3.0
    q4 = charging_behavior(fact).first()
    assert (q4.charging_intervals, q4.charging_hours, q4.energy_charged_kwh) == (1, 0.08, 3.0)
    health = battery_health(fact).first()
    assert (health.total_energy_kwh, health.total_charged_kwh, health.charging_hours) == (3.0, 4.0, 0.08)


def test_null_power_draws_nothing_and_charging_null_energy(spark):
    fact = fact_frame(spark, [reading(0, power_consumption=None, charging_status=True)])
    assert top_energy_consumers(fact, dim_vehicle(fact)).first().energy_kwh == 0.0
    assert charging_behavior(fact).first().energy_charged_kwh is None


@pytest.mark.parametrize("mean,score", [(20.0, 110.0), (25.0, 100.0), (33.3, 83.4), (80.0, 0.0), (None, 0.0)])
def test_health_score_examples(spark, mean, score):
    df = spark.createDataFrame([(mean,)], "avg_batt_temp_c double")
    assert df.select(score_column(df["avg_batt_temp_c"]).alias("s")).first().s == score


def test_rounding_is_half_away_from_zero(spark):
    from voltlake.functions.columns import round_half_away

    df = spark.createDataFrame([(36.115,), (-2.345,), (1.005,), (None,)], "x double")
    got = [r.r for r in df.select(round_half_away("x", 2).alias("r")).collect()]
    assert got == [36.12, -2.35, 1.01, None]
