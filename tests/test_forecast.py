"""Forecasts of hot days: labels by a plain walk, and no look into the future."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from voltlake.operators.features import ml_features_filled
from voltlake.operators.forecast import forecast_anomalies
from voltlake.operators.warehouse import fact_telemetry, raw_telemetry
from voltlake.schemas import HEALTH_SCHEMA, LAKE_SCHEMA

SPLIT = dt.date(2026, 9, 22)


@pytest.fixture(scope="module")
def feature_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lake = spark.read.schema(LAKE_SCHEMA).parquet(os.path.join(folder, "telemetry_raw.parquet"))
    health = spark.read.schema(HEALTH_SCHEMA).parquet(os.path.join(folder, "health_store.parquet"))
    return ml_features_filled(fact_telemetry(raw_telemetry(lake)), health).checkpoint()


def test_forecast_labels_and_independence(feature_rows):
    rows = feature_rows.where("vehicle_id is not null").collect()
    past = sorted(r.max_batt_temp for r in rows if r.event_date < SPLIT and r.max_batt_temp is not None)
    limit = past[math.ceil(0.95 * len(past)) - 1]
    days: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.vehicle_id, r.event_date)):
        days.setdefault(r.vehicle_id, []).append(r)
    want = {}
    for vehicle, own in days.items():
        for now, after in zip(own, [*own[1:], None]):
            if now.event_date >= SPLIT:
                hot = None if after is None or after.max_batt_temp is None else after.max_batt_temp > limit
                want[vehicle, now.event_date] = (after and after.event_date, hot)

    got = {(r.vehicle_id, r.event_date): r for r in forecast_anomalies(feature_rows, SPLIT).collect()}
    assert {k: (r.next_date, r.next_is_anomaly) for k, r in got.items()} == want
    assert all(0 <= r.anomaly_probability <= 1 for r in got.values())

    day = dt.date(2026, 9, 24)
    hotter = F.when(F.col("event_date") == F.lit(day), F.col("max_batt_temp") + 40).otherwise(F.col("max_batt_temp"))
    changed = forecast_anomalies(feature_rows.withColumn("max_batt_temp", hotter), SPLIT).collect()
    for r in changed:
        if r.event_date != day:
            assert r.anomaly_probability == pytest.approx(got[r.vehicle_id, r.event_date].anomaly_probability, abs=1e-9)


def test_forecast_needs_both_classes(feature_rows):
    with pytest.raises(ValueError):
        forecast_anomalies(feature_rows.withColumn("max_batt_temp", F.lit(30.0)), SPLIT)
