"""Battery ageing: usable capacity per vehicle and week, measured while charging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import clean, duration_seconds, hours_between, utc_day
from voltlake.operators.warehouse import vehicle_attributes


def battery_capacity(readings: DataFrame, max_step: str | float = "10 minutes", chunk: str | float = "1 hour") -> DataFrame:
    """Energy that charging took per percent gained, against the capacity a vehicle was built with.

    A step is two neighbouring instants of a vehicle, at most ``max_step`` apart, that
    both charge and between which the charge rises.  An instant charges if all its rows
    agree on charge, power and flag and these are plausible.  Steps are summed by the week,
    from Monday, of their first instant.

    Vehicles are split into time chunks, each of which also gets the last ``max_step`` of
    the one before.  All steps that end in a chunk are thus found there, and a vehicle with a
    large share of the readings spreads over many tasks.
    """
    reach, width = (int(duration_seconds(d) * 1_000_000) for d in (max_step, chunk))
    if width < reach:
        raise ValueError("a chunk must be at least as long as a step")
    micros = F.unix_micros("timestamp")
    own = F.floor(micros / F.lit(width))
    after = F.floor((micros + F.lit(reach)) / F.lit(width))
    soc, power = clean("battery_soc"), clean("power_consumption")
    charging = F.coalesce(soc.between(0, 100) & (power < 0) & F.col("charging_status"), F.lit(False))
    rows = (
        readings.where("vehicle_id is not null and timestamp is not null")
        .select("vehicle_id", "timestamp", soc.alias("soc"), (-power).alias("kw"), charging.alias("charging"), own.alias("own"), F.explode(F.sequence(own, after)).alias("chunk"))
        .repartition("vehicle_id", "chunk")
    )
    agreed = F.bool_and("charging") & (F.min("soc") == F.max("soc")) & (F.min("kw") == F.max("kw"))
    instants = rows.groupBy("vehicle_id", "chunk", "own", "timestamp").agg(F.max("soc").alias("soc"), F.max("kw").alias("kw"), agreed.alias("clean"))
    along = Window.partitionBy("vehicle_id", "chunk").orderBy("timestamp")
    before = F.lag(F.struct("timestamp", "soc", "kw", "clean")).over(along)
    steps = instants.withColumn("before", before).where(
        (F.col("own") == F.col("chunk")) & F.col("clean") & F.col("before.clean")
        & (F.col("soc") > F.col("before.soc")) & (micros - F.unix_micros("before.timestamp") <= F.lit(reach))
    )
    energy = (F.col("kw") + F.col("before.kw")) / 2 * hours_between("timestamp", "before.timestamp")
    weeks = steps.groupBy("vehicle_id", F.trunc(utc_day("before.timestamp"), "week").alias("week_start")).agg(
        F.count("*").alias("steps"), F.sum(F.col("soc") - F.col("before.soc")).alias("soc_gained"), F.sum(energy).alias("energy_kwh")
    )
    return (
        weeks.select("*", (100 * F.col("energy_kwh") / F.col("soc_gained")).alias("capacity_kwh"), *vehicle_attributes(F.col("vehicle_id")))
        .withColumnRenamed("battery_capacity_kwh", "nominal_kwh")
        .select("vehicle_id", "week_start", "steps", "soc_gained", "energy_kwh", "capacity_kwh", "nominal_kwh", (F.col("capacity_kwh") / F.col("nominal_kwh")).alias("state_of_health"))
    )
