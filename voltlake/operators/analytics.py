"""Business queries over the fact table: energy, battery, charging, temperature.

Energy and hours assume the fleet's fixed reporting interval (300 s by
default): energy is power times interval, summed over readings, not an
integral over real timestamp gaps.  NaN counts as NULL everywhere.  Every
per-vehicle aggregate is computed before any join, so the fact side is
shuffled once as partial aggregates, never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import clean, round_half_away
from voltlake.functions.percentile import approx_profile, exact_percentile, percentile
from voltlake.operators.sessions import charging_session_starts
from voltlake.operators.warehouse import vehicle_attributes

DEFAULT_INTERVAL_SECONDS = 300


def interval_hours(interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> float:
    return interval_seconds / 3600.0


def _vid_asc() -> F.Column:
    return F.col("vehicle_id").asc_nulls_last()


def top_energy_consumers(
    fact: DataFrame, dim: DataFrame, k: int = 5, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """Top ``k`` vehicles by energy drawn: interval times the sum of max(power, 0).

    Idle draw counts, charging does not, NULL power adds nothing.  Vehicles
    are aggregated first; only the one-row-per-vehicle result meets the
    dimension, and the top-k is a bounded heap per task.
    """
    h = interval_hours(interval_seconds)
    per_vehicle = (
        fact.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.sum(F.greatest(clean("power_consumption"), F.lit(0.0))).alias("drawn"))
    )
    joined = per_vehicle.join(dim.select("vehicle_id", "model"), "vehicle_id", "inner")
    out = joined.select(
        "vehicle_id",
        "model",
        round_half_away(F.coalesce(F.col("drawn"), F.lit(0.0)) * F.lit(h), 2).alias("energy_kwh"),
    )
    return out.orderBy(F.col("energy_kwh").desc_nulls_last(), _vid_asc()).limit(k)


def hot_battery_vehicles(fact: DataFrame, q: float = 0.95, k: int = 5, exact: bool = True) -> DataFrame:
    """Top ``k`` vehicles by readings strictly above the fleet-wide battery-temperature percentile."""
    p = percentile(fact, "battery_temperature", q, exact)
    bt = clean("battery_temperature")
    above = F.count_if(bt > F.lit(p)) if p is not None else F.lit(0).cast("long")
    out = (
        fact.groupBy("vehicle_id")
        .agg(above.alias("readings_above_p95"), F.max(bt).alias("max_t"))
        .where(F.col("readings_above_p95") > 0)
        .select("vehicle_id", "readings_above_p95", round_half_away("max_t", 2).alias("max_batt_temp"))
    )
    return out.orderBy(F.col("readings_above_p95").desc(), _vid_asc()).limit(k)


def battery_metrics_by_model(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean SOC, battery temperature and voltage per model, over readings.

    Sums and counts are taken per vehicle first, then re-combined per model,
    which is exact for means and keeps the join at one row per vehicle.
    """
    measures = {"battery_soc": "soc", "battery_temperature": "bt", "battery_voltage": "v"}
    aggs = []
    for src, short in measures.items():
        aggs += [F.sum(clean(src)).alias(f"s_{short}"), F.count(clean(src)).alias(f"n_{short}")]
    per_vehicle = fact.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(*aggs)
    joined = per_vehicle.join(dim.select("vehicle_id", "model"), "vehicle_id", "inner")
    by_model = joined.groupBy("model").agg(
        *[F.sum(f"s_{s}").alias(f"s_{s}") for s in measures.values()],
        *[F.sum(f"n_{s}").alias(f"n_{s}") for s in measures.values()],
    )

    def mean(s):
        return round_half_away(F.when(F.col(f"n_{s}") > 0, F.col(f"s_{s}") / F.col(f"n_{s}")), 2)

    return by_model.select(
        "model",
        mean("soc").alias("avg_soc"),
        mean("bt").alias("avg_batt_temp"),
        mean("v").alias("avg_voltage"),
    ).orderBy(F.col("model").asc_nulls_last())


def charging_behavior(fact: DataFrame, k: int = 5, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Top ``k`` vehicles by energy charged while flagged as charging.

    The flag decides, not the sign of power: positive power while charging
    lowers the sum.  A vehicle whose every reading charges with NULL power
    has NULL energy and sorts last.
    """
    h = interval_hours(interval_seconds)
    charging = F.col("charging_status")
    out = fact.groupBy("vehicle_id").agg(
        F.count_if(charging).alias("charging_intervals"),
        F.sum(F.when(charging, -clean("power_consumption")).otherwise(F.lit(0.0))).alias("charged"),
    )
    out = out.select(
        "vehicle_id",
        "charging_intervals",
        round_half_away(F.col("charging_intervals") * F.lit(h), 2).alias("charging_hours"),
        round_half_away(F.col("charged") * F.lit(h), 2).alias("energy_charged_kwh"),
    )
    return out.orderBy(F.col("energy_charged_kwh").desc_nulls_last(), _vid_asc()).limit(k)


def charge_start_summary(fact: DataFrame) -> DataFrame:
    """One row: number of charging sessions and the SOC at which they start."""
    soc = clean("battery_soc")
    return charging_session_starts(fact).agg(
        F.count("*").alias("charging_sessions"),
        round_half_away(F.avg(soc), 2).alias("avg_soc_at_charge_start"),
        round_half_away(F.min(soc), 2).alias("min_soc_at_charge_start"),
        round_half_away(F.max(soc), 2).alias("max_soc_at_charge_start"),
    )


def charge_starts_by_vehicle(fact: DataFrame) -> DataFrame:
    """Sessions per vehicle and mean SOC at their start, lowest mean first."""
    out = (
        charging_session_starts(fact)
        .groupBy("vehicle_id")
        .agg(F.count("*").alias("sessions"), round_half_away(F.avg(clean("battery_soc")), 2).alias("avg_soc_at_start"))
    )
    return out.orderBy(F.col("avg_soc_at_start").asc_nulls_last(), _vid_asc())


def temperature_profile(fact: DataFrame, column: str = "battery_temperature", exact: bool = True) -> DataFrame:
    """One row: min, mean, 95th percentile and max of a reading column, unrounded."""
    if not exact:
        # The percentile is part of the same pass over the readings.
        found = approx_profile(fact, column, 0.95)
        return found.select(F.col("min").alias("min_value"), F.col("mean").alias("mean_value"), F.col("p").alias("p95_value"), F.col("max").alias("max_value"))
    v = clean(column)
    return fact.agg(
        F.min(v).alias("min_value"),
        F.avg(v).alias("mean_value"),
        F.lit(exact_percentile(fact, column, 0.95)).cast("double").alias("p95_value"),
        F.max(v).alias("max_value"),
    )


def daily_energy_by_region(
    fact: DataFrame, dim: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """Energy drawn and charged per region and lake day.

    Drawn is interval times the sum of max(power, 0); charged is interval
    times the sum of -power over readings flagged as charging (the flag
    decides, as in ``charging_behavior``).  Readings are summed per vehicle
    and day first, so only that small frame meets the dimension.  Ids
    without a region form the NULL region; NULL ids drop out.
    """
    h = interval_hours(interval_seconds)
    p = clean("power_consumption")
    per_vehicle_day = (
        fact.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id", "event_date")
        .agg(
            F.sum(F.coalesce(F.greatest(p, F.lit(0.0)), F.lit(0.0))).alias("drawn"),
            F.sum(F.when(F.col("charging_status"), F.coalesce(-p, F.lit(0.0))).otherwise(F.lit(0.0))).alias("charged"),
            F.count("*").alias("readings"),
        )
    )
    joined = per_vehicle_day.join(dim.select("vehicle_id", "region"), "vehicle_id", "inner")
    out = joined.groupBy("region", "event_date").agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.sum("readings").alias("readings"),
        round_half_away(F.sum("drawn") * F.lit(h), 2).alias("energy_drawn_kwh"),
        round_half_away(F.sum("charged") * F.lit(h), 2).alias("energy_charged_kwh"),
    )
    return out.orderBy(F.col("region").asc_nulls_last(), "event_date")


def efficiency_vs_peers(fact: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Driving energy per 100 km of each vehicle, against the median of its model.

    Only readings with a speed above zero and a known power count.  The median is over
    vehicles, one value each, and is one that occurs.
    """
    h, speed, power = interval_hours(interval_seconds), clean("speed"), clean("power_consumption")
    driven = (
        fact.where(F.col("vehicle_id").isNotNull() & (speed > 0) & power.isNotNull()).groupBy("vehicle_id")
        .agg((F.sum(speed) * h).alias("distance_km"), (F.sum(F.greatest(power, F.lit(0.0))) * h).alias("energy_kwh"))
        .select("vehicle_id", vehicle_attributes(F.col("vehicle_id"))[0], "distance_km", "energy_kwh", (100 * F.col("energy_kwh") / F.col("distance_km")).alias("kwh_per_100km"))
    )
    medians = driven.where("model is not null").groupBy("model").agg(F.expr("percentile_disc(0.5) within group (order by kwh_per_100km)").alias("model_median"))
    return driven.join(medians, "model", "left").select(
        "vehicle_id", "model", "distance_km", "energy_kwh", "kwh_per_100km", "model_median",
        F.when(F.col("model_median") != 0, F.col("kwh_per_100km") / F.col("model_median")).alias("ratio"),
    )
