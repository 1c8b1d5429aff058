"""Build small reading tables for tests; every value here is made up."""

from __future__ import annotations

import datetime as dt

from voltlake.schemas import RAW_SCHEMA, READING_COLUMNS

BASE = dt.datetime(2026, 9, 15, 10, 0, 0)

DEFAULTS = {
    "vehicle_id": "EV-0042",
    "latitude": 12.0,
    "longitude": 77.0,
    "battery_soc": 80.0,
    "battery_voltage": 400.0,
    "battery_temperature": 30.0,
    "motor_temperature": 50.0,
    "speed": 40.0,
    "odometer": 1000.0,
    "charging_status": False,
    "power_consumption": 10.0,
}


def reading(minutes: float = 0, **values) -> dict:
    row = dict(DEFAULTS)
    row["timestamp"] = BASE + dt.timedelta(minutes=minutes)
    row.update(values)
    if "event_date" not in row:
        ts = row["timestamp"]
        row["event_date"] = ts.date() if ts is not None else BASE.date()
    return row


def raw_frame(spark, rows: list[dict]):
    """A raw-table frame (twelve reading columns and event_date) from dicts."""
    cols = READING_COLUMNS + ["event_date"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], RAW_SCHEMA)


def fact_frame(spark, rows: list[dict]):
    from voltlake.operators.warehouse import fact_telemetry

    return fact_telemetry(raw_frame(spark, rows))
