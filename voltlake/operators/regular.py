"""Readings at one fixed interval, whatever rate a unit reports at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlake.functions.columns import clean, duration_seconds
from voltlake.schemas import READING_COLUMNS, READING_FIELDS


def regular_readings(readings: DataFrame, interval: str | float = "300 seconds") -> DataFrame:
    """One row per vehicle and time slot with a reading, so that each slot counts once.

    Slots begin at multiples of ``interval`` since the epoch.  A measure is the mean of its
    values in the slot, without NULL and NaN.  The charging flag is true if at least half
    of the known flags are.  Readings equal in all columns count once; those without id or
    timestamp don't count.  ``readings`` says how many a slot holds.
    """
    width = int(duration_seconds(interval) * 1_000_000)
    slot = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / F.lit(width)) * F.lit(width))
    # Dealt by slot first: neither the distinct nor the means need another shuffle.
    known = readings.select(*READING_COLUMNS, slot.alias("slot")).where("vehicle_id is not null and timestamp is not null").repartition("vehicle_id", "slot")
    means = [
        (F.avg(F.col(f.name).cast("int")) >= 0.5 if isinstance(f.dataType, T.BooleanType) else F.avg(clean(f.name))).alias(f.name)
        for f in READING_FIELDS if f.name not in ("vehicle_id", "timestamp")
    ]
    found = known.distinct().groupBy("vehicle_id", "slot").agg(*means, F.count("*").alias("readings"))
    return found.withColumnRenamed("slot", "timestamp")
