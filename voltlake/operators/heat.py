"""Predictive maintenance: vehicles whose battery runs warmer than its load explains."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import clean

#: What a battery's warmth is explained by, with the range in which a value is believed.
LOAD = {"battery_soc": (0, 100), "motor_temperature": (-40, 200), "speed": (0, 300), "power_consumption": (-1000, 1000)}
PLAUSIBLE = (-40, 120)


def _load_features() -> dict[str, F.Column]:
    """Each load value, 0 where it is unknown, and beside it whether it is unknown."""
    out = {}
    for name, (low, high) in LOAD.items():
        value = F.when(clean(name).between(low, high), F.col(name).cast("double"))
        out[f"{name}_value"] = F.coalesce(value, F.lit(0.0))
        out[f"{name}_unknown"] = value.isNull().cast("double")
    out["charging"] = F.coalesce(F.col("charging_status"), F.lit(False)).cast("double")
    out["charging_unknown"] = F.col("charging_status").isNull().cast("double")
    return out


def battery_heat_excess(readings: DataFrame) -> DataFrame:
    """Mean battery temperature per vehicle beside the one expected under the same load.

    A linear model of all readings gives the expected value, from charge, motor
    temperature, speed, power and charging flag alone.  It is fitted by least squares in one pass that
    gathers sums of products only, so over all readings the excess averages 0.  A steady
    excess is an early sign of failing cooling.  No plausible readings give no rows.
    """
    features = _load_features()
    known = readings.where(F.col("vehicle_id").isNotNull() & clean("battery_temperature").between(*PLAUSIBLE))
    rows = VectorAssembler(inputCols=list(features), outputCol="load").transform(known.select("vehicle_id", F.col("battery_temperature").alias("found"), *[c.alias(n) for n, c in features.items()]))
    if known.isEmpty():
        scored = rows.withColumn("expected", F.lit(0.0))
    else:
        scored = LinearRegression(featuresCol="load", labelCol="found", predictionCol="expected", solver="normal").fit(rows).transform(rows)
    off = F.col("found") - F.col("expected")
    return scored.groupBy("vehicle_id").agg(
        F.count("*").alias("readings"),
        F.avg("found").alias("avg_batt_temp"),
        F.avg("expected").alias("expected_batt_temp"),
        (F.avg("found") - F.avg("expected")).alias("excess"),
        F.avg(off * off).alias("mean_squared_error"),
    )
