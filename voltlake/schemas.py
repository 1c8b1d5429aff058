"""Declared schemas of every table the fleet jobs read or write.

Schemas are fixed: column order is pinned, every column is nullable and no
file schema is ever inferred.  Timestamps are UTC instants with microsecond
precision; measures are doubles in percent, volts, degrees C, km/h, km and kW
(power is negative while charging).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of one reading, in canonical order.
READING_FIELDS = [
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("battery_soc", T.DoubleType()),
    T.StructField("battery_voltage", T.DoubleType()),
    T.StructField("battery_temperature", T.DoubleType()),
    T.StructField("motor_temperature", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("odometer", T.DoubleType()),
    T.StructField("charging_status", T.BooleanType()),
    T.StructField("power_consumption", T.DoubleType()),
]
READING_SCHEMA = T.StructType(READING_FIELDS)
READING_COLUMNS = [f.name for f in READING_FIELDS]
MEASURE_COLUMNS = [
    f.name for f in READING_FIELDS if isinstance(f.dataType, T.DoubleType)
]

# The lake: readings plus the day directory they were landed under.
LAKE_SCHEMA = T.StructType(READING_FIELDS + [T.StructField("date", T.DateType())])

# The raw warehouse table: readings plus the lake day as event_date.
RAW_SCHEMA = T.StructType(READING_FIELDS + [T.StructField("event_date", T.DateType())])

# The fact table keeps the same 13 columns in fact order.
FACT_COLUMNS = [
    "vehicle_id",
    "timestamp",
    "event_date",
    "battery_soc",
    "battery_voltage",
    "battery_temperature",
    "motor_temperature",
    "speed",
    "odometer",
    "power_consumption",
    "charging_status",
    "latitude",
    "longitude",
]
FACT_SCHEMA = T.StructType([RAW_SCHEMA[c] for c in FACT_COLUMNS])

DIM_VEHICLE_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("manufacture_year", T.LongType()),
        T.StructField("battery_capacity_kwh", T.DoubleType()),
        T.StructField("fleet", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("battery_soc", T.DoubleType()),
        T.StructField("battery_temperature", T.DoubleType()),
        T.StructField("motor_temperature", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("power_consumption", T.DoubleType()),
        T.StructField("charging_status", T.BooleanType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("anomaly_reason", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

# Messages landed by the raw stream, stamped with their landing time.
STREAM_RAW_SCHEMA = T.StructType(
    READING_FIELDS + [T.StructField("ingest_time", T.TimestampType())]
)

HEALTH_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("avg_soc_pct", T.DoubleType()),
        T.StructField("avg_batt_temp_c", T.DoubleType()),
        T.StructField("max_batt_temp_c", T.DoubleType()),
        T.StructField("avg_voltage", T.DoubleType()),
        T.StructField("avg_motor_temp_c", T.DoubleType()),
        T.StructField("avg_speed_kmh", T.DoubleType()),
        T.StructField("avg_power_kw", T.DoubleType()),
        T.StructField("total_energy_kwh", T.DoubleType()),
        T.StructField("total_charged_kwh", T.DoubleType()),
        T.StructField("charging_hours", T.DoubleType()),
        T.StructField("total_readings", T.LongType()),
        T.StructField("health_score", T.DoubleType()),
    ]
)

DAILY_ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("avg_soc", T.DoubleType()),
        T.StructField("min_soc", T.DoubleType()),
        T.StructField("avg_batt_temp", T.DoubleType()),
        T.StructField("max_batt_temp", T.DoubleType()),
        T.StructField("avg_voltage", T.DoubleType()),
        T.StructField("voltage_stddev", T.DoubleType()),
        T.StructField("avg_motor_temp", T.DoubleType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("avg_power", T.DoubleType()),
        T.StructField("daily_energy_kwh", T.DoubleType()),
        T.StructField("charging_intervals", T.LongType()),
        T.StructField("reading_count", T.LongType()),
    ]
)

FEATURES_SCHEMA = T.StructType(
    [f for f in DAILY_ROLLUP_SCHEMA.fields if f.name != "reading_count"]
    + [
        T.StructField("health_score", T.DoubleType()),
        T.StructField("lifetime_energy_kwh", T.DoubleType()),
        T.StructField("lifetime_charging_hours", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()),
    ]
)

# The fourteen model inputs: eleven daily aggregates, then three health columns.
MODEL_FEATURES = [
    "avg_soc",
    "min_soc",
    "avg_batt_temp",
    "max_batt_temp",
    "avg_voltage",
    "voltage_stddev",
    "avg_motor_temp",
    "avg_speed",
    "avg_power",
    "daily_energy_kwh",
    "charging_intervals",
    "health_score",
    "lifetime_energy_kwh",
    "lifetime_charging_hours",
]

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("predicted_is_anomaly", T.BooleanType()),
        T.StructField("anomaly_probability", T.DoubleType()),
        T.StructField("max_batt_temp", T.DoubleType()),
        T.StructField("avg_batt_temp", T.DoubleType()),
        T.StructField("health_score", T.DoubleType()),
        T.StructField("refreshed_at", T.TimestampType()),
    ]
)

# Message bodies as the broker delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)

JOB_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

BACKLOG_SCHEMA = T.StructType(
    [
        T.StructField("subscription", T.StringType()),
        T.StructField("sample_time", T.TimestampType()),
        T.StructField("undelivered_messages", T.DoubleType()),
    ]
)
