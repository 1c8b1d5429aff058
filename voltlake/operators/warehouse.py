"""The star schema: raw table, fact table and vehicle dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.schemas import DIM_VEHICLE_SCHEMA, FACT_COLUMNS, READING_COLUMNS

# Vehicle attributes by the id's trailing number n.  manufacture_year is
# 2019 + n mod 6; the other four are looked up by n mod 4, in this order.
MODELS = ["Model A", "Model B", "Model C", "Model D"]
BATTERY_CAPACITY_KWH = [40.0, 60.0, 75.0, 90.0]
FLEETS = ["north", "south", "east", "west"]
REGIONS = ["Maharashtra", "Karnataka", "Tamil Nadu", "Gujarat"]
FIRST_MODEL_YEAR = 2019

# The run of ASCII digits that ends the id (\z: the very end, no line break).
TRAILING_DIGITS = r"([0-9]+)\z"


def raw_telemetry(lake: DataFrame) -> DataFrame:
    """The lake as the raw table: twelve reading columns, then the lake day as event_date."""
    return lake.select(*READING_COLUMNS, F.col("date").alias("event_date"))


def fact_telemetry(raw: DataFrame) -> DataFrame:
    """The fact table: every raw row, the same 13 columns in fact order."""
    return raw.select(*FACT_COLUMNS)


def vehicle_attributes(vehicle_id: F.Column) -> list[F.Column]:
    """Dimension attributes derived from the trailing number of an id."""
    found = F.regexp_extract(vehicle_id, TRAILING_DIGITS, 1)
    digits = F.when(found != "", found)
    # Remainders come from the digits, so the number may have any length: by 4 from the
    # last two, by 3 from the digit sum, and by 6 from those by 2 and 3.
    i = F.right(digits, F.lit(2)).cast("int") % 4
    by_3 = (F.length(F.translate(digits, "0235689", "")) + 2 * F.length(F.translate(digits, "0134679", ""))) % 3
    year = (F.lit(FIRST_MODEL_YEAR) + (3 * (i % 2) + 4 * by_3) % 6).cast("long")

    def pick(values):
        return F.get(F.array(*[F.lit(v) for v in values]), i)

    return [
        pick(MODELS).alias("model"),
        year.alias("manufacture_year"),
        pick(BATTERY_CAPACITY_KWH).cast("double").alias("battery_capacity_kwh"),
        pick(FLEETS).alias("fleet"),
        pick(REGIONS).alias("region"),
    ]


def dim_vehicle(raw: DataFrame) -> DataFrame:
    """One row per distinct vehicle id (exact string) with its derived attributes.

    Ids are deduplicated first (a partial aggregate per task, then one
    shuffle of distinct ids), and the attributes are computed on the
    distinct ids only.  A NULL id gives one row of NULLs.
    """
    ids = raw.select("vehicle_id").distinct()
    out = ids.select("vehicle_id", *vehicle_attributes(F.col("vehicle_id")))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in DIM_VEHICLE_SCHEMA.fields])
