"""Battery ageing and heat: steps at chunk borders, odd rows, and what the model may see."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import duck_rows, rows_of
from readings import raw_frame, reading
from voltlake.operators import reference_sql
from voltlake.operators.capacity import battery_capacity
from voltlake.operators.heat import battery_heat_excess
from voltlake.schemas import LAKE_SCHEMA


def _charging(minutes, soc, power=-12.0, **more):
    return reading(minutes, battery_soc=soc, power_consumption=power, charging_status=True, **more)


def test_capacity_of_a_plain_charge(spark):
    # Two steps of 10 minutes at 12 kW, 2 kWh each for 5 %, one across the hour.
    rows = [_charging(45, 20.0), _charging(55, 25.0), _charging(55, 25.0), _charging(65, 30.0)]
    rows += [_charging(76, 35.0)]  # too late
    rows += [_charging(80, 36.0), _charging(80, 37.0), _charging(84, 38.0)]  # rows that disagree
    rows += [_charging(90, 40.0), reading(92), _charging(94, 42.0)]  # not charging in between
    rows += [_charging(200, 50.0), _charging(205, float("nan")), _charging(210, 52.0, power=None)]
    (row,) = battery_capacity(raw_frame(spark, rows)).collect()
    assert (row.steps, row.soc_gained, str(row.week_start)) == (3, 12.0, "2026-09-14")
    assert row.energy_kwh == pytest.approx(2 + 2 + 12 * 6 / 60)
    assert row.nominal_kwh == 75.0 and row.state_of_health == pytest.approx(row.capacity_kwh / 75)


@pytest.mark.parametrize("chunk", ["10 minutes", "7 hours"])
def test_capacity_is_the_same_for_any_chunk(spark, data_root, chunk):
    folder = os.path.join(data_root, "odd")
    lake = spark.read.schema(LAKE_SCHEMA).parquet(os.path.join(folder, "telemetry_raw.parquet"))
    assert rows_of(battery_capacity(lake, chunk=chunk)) == duck_rows(folder, reference_sql("battery_capacity"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_heat_model_explains_most_and_is_right_on_average(spark, data_root, folder):
    lake = spark.read.schema(LAKE_SCHEMA).parquet(os.path.join(data_root, folder, "telemetry_raw.parquet"))
    known = lake.where("vehicle_id is not null and battery_temperature between -40 and 120")
    want = {r.vehicle_id: (r.n, r.m) for r in known.groupBy("vehicle_id").agg(F.count("*").alias("n"), F.avg("battery_temperature").alias("m")).collect()}
    n, variance = known.agg(F.count("*"), F.var_pop("battery_temperature")).first()
    got = battery_heat_excess(lake).collect()
    assert {r.vehicle_id: r.readings for r in got} == {k: v[0] for k, v in want.items()}
    for r in got:
        assert r.avg_batt_temp == pytest.approx(want[r.vehicle_id][1])
        assert r.excess == pytest.approx(r.avg_batt_temp - r.expected_batt_temp)
    assert sum(r.readings * r.mean_squared_error for r in got) / n <= variance / 2
    assert abs(sum(r.readings * r.excess for r in got)) / n < 0.01


def test_heat_excess_finds_the_warm_vehicle_and_takes_gaps(spark):
    rows = []
    for k in range(40):
        load = {"speed": float(k), "motor_temperature": 40.0 + k, "power_consumption": k / 2}
        rows += [reading(k, vehicle_id=f"EV-{v}", battery_temperature=20 + k / 4 + (6 if v == 3 else 0), **load) for v in range(4)]
    rows += [reading(0, vehicle_id="gaps", battery_soc=None, motor_temperature=None, speed=float("nan"), power_consumption=None, charging_status=None)]
    found = {r.vehicle_id: r for r in battery_heat_excess(raw_frame(spark, rows)).collect()}
    assert found["EV-3"].excess > 4 and all(found[f"EV-{v}"].excess < 0 for v in range(3))
    assert found["gaps"].expected_batt_temp is not None
    same = battery_heat_excess(raw_frame(spark, [reading(k) for k in range(3)])).first()
    assert same.expected_batt_temp == pytest.approx(30.0)
    assert battery_heat_excess(raw_frame(spark, rows).limit(0)).count() == 0
