"""Trips: when each vehicle drove, how far, how fast, and what it took."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import clean, duration_seconds


def trips(readings: DataFrame, max_pause: str | float = "15 minutes", chunk: str | float = "1 day", interval_seconds: int = 300) -> DataFrame:
    """One row per trip of each vehicle; trips end at a pause longer than ``max_pause``.

    A vehicle drives at an instant if a reading there has a speed above 0.  Of several
    readings at one instant the lowest value of each other measure counts.  Energy is drawn
    power times the reporting interval, pauses included; distance and charge are
    differences between the ends, NULL if one is missing or the odometer went back.
    Readings without id or timestamp don't count.

    Each vehicle's series is cut into chunks of time, at least as long as a pause, that
    become a few pieces each; only pieces are put in order per vehicle.
    """
    pause, width = int(duration_seconds(max_pause) * 1_000_000), int(duration_seconds(chunk) * 1_000_000)
    if width < pause:
        raise ValueError("a chunk must be at least as long as the longest pause")
    speed, power = clean("speed"), clean("power_consumption")
    instants = (
        readings.where("vehicle_id is not null and timestamp is not null")
        .groupBy("vehicle_id", F.floor(F.unix_micros("timestamp") / F.lit(width)).alias("chunk"), F.unix_micros("timestamp").alias("t"))
        .agg(F.max(speed).alias("speed"), F.min(clean("odometer")).alias("odometer"), F.min(clean("battery_soc")).alias("soc"), F.min(power).alias("power"))
        .select("*", F.when(F.col("speed") > 0, F.col("t")).alias("driven"), F.greatest(F.coalesce("power", F.lit(0.0)), F.lit(0.0)).alias("drawn"))
    )
    along = Window.partitionBy("vehicle_id", "chunk").orderBy("t")
    before = F.last("driven", ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("driven") - before > pause, F.col("driven").isNotNull())
    numbered = instants.withColumn("begins", begins.cast("int")).withColumn("piece", F.sum("begins").over(along))
    # A piece is a run of driving and what follows it; piece 0 is what comes before the first run.
    ended = numbered.withColumn("until", F.max("driven").over(Window.partitionBy("vehicle_id", "chunk", "piece")))
    end = F.when(F.col("driven").isNotNull(), F.struct("t", "odometer", "soc"))
    inside = F.coalesce(F.col("t") <= F.col("until"), F.lit(False))
    pieces = ended.groupBy("vehicle_id", "chunk", "piece").agg(
        F.min(end).alias("first"), F.max(end).alias("last"), F.max("speed").alias("max_speed"),
        F.sum(F.when(inside, F.col("drawn")).otherwise(0.0)).alias("drawn"), F.sum(F.when(inside, 0.0).otherwise(F.col("drawn"))).alias("loose"),
    )
    order = Window.partitionBy("vehicle_id").orderBy("chunk", "piece")
    last_end = F.last("last.t", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    # Between two runs of one trip lie the loose ends of the first and of the next chunk's start.
    opening = F.coalesce(F.lag("piece").over(order) == 0, F.lit(False))
    between = F.coalesce(F.lag("loose").over(order), F.lit(0.0)) + F.when(opening, F.coalesce(F.lag("loose", 2).over(order), F.lit(0.0))).otherwise(0.0)
    joined = pieces.withColumns({"new": F.coalesce(F.col("first.t") - last_end > pause, F.lit(True)), "between": between}).where(F.col("first").isNotNull())
    trip = F.sum(F.col("new").cast("int")).over(order).alias("trip")
    whole = joined.select("*", trip).groupBy("vehicle_id", "trip").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("max_speed").alias("max_speed"),
        F.sum(F.col("drawn") + F.when(F.col("new"), 0.0).otherwise(F.col("between"))).alias("drawn"),
    )
    distance = F.col("last.odometer") - F.col("first.odometer")
    return whole.select(
        "vehicle_id", F.timestamp_micros("first.t").alias("started_at"), F.timestamp_micros("last.t").alias("ended_at"), "max_speed",
        F.when(distance >= 0, distance).alias("distance_km"), (F.col("first.soc") - F.col("last.soc")).alias("soc_used"),
        (F.col("drawn") * F.lit(interval_seconds / 3600)).alias("energy_kwh"),
    )
