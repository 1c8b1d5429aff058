"""Lifetime battery health per vehicle and its heat-penalty score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import clean, round_half_away
from voltlake.operators.analytics import DEFAULT_INTERVAL_SECONDS, interval_hours

# Score = max(0, 100 - PENALTY_PER_DEGREE * (mean battery temperature - REFERENCE_TEMP_C)).
REFERENCE_TEMP_C = 25.0
PENALTY_PER_DEGREE = 2.0


def battery_health(readings: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Lifetime metrics per vehicle over every reading, ordered by vehicle id.

    Charged energy here goes by the sign of power (power < 0), whatever the
    charging flag says; charging hours count flagged readings.  One
    ``groupBy`` with partial aggregation, so a very chatty vehicle costs one
    partial row per task before the shuffle.
    """
    h = interval_hours(interval_seconds)
    power = clean("power_consumption")
    out = readings.groupBy("vehicle_id").agg(
        round_half_away(F.avg(clean("battery_soc")), 2).alias("avg_soc_pct"),
        round_half_away(F.avg(clean("battery_temperature")), 2).alias("avg_batt_temp_c"),
        round_half_away(F.max(clean("battery_temperature")), 2).alias("max_batt_temp_c"),
        round_half_away(F.avg(clean("battery_voltage")), 2).alias("avg_voltage"),
        round_half_away(F.avg(clean("motor_temperature")), 2).alias("avg_motor_temp_c"),
        round_half_away(F.avg(clean("speed")), 2).alias("avg_speed_kmh"),
        round_half_away(F.avg(power), 3).alias("avg_power_kw"),
        round_half_away(F.coalesce(F.sum(F.when(power > 0, power)), F.lit(0.0)) * F.lit(h), 2).alias(
            "total_energy_kwh"
        ),
        round_half_away(F.coalesce(F.sum(F.when(power < 0, -power)), F.lit(0.0)) * F.lit(h), 2).alias(
            "total_charged_kwh"
        ),
        round_half_away(F.count_if(F.col("charging_status")) * F.lit(h), 2).alias("charging_hours"),
        F.count("*").alias("total_readings"),
    )
    return out.orderBy(F.col("vehicle_id").asc_nulls_last())


def score_column(avg_temp: F.Column) -> F.Column:
    """max(0, 100 - 2 (t - 25)) to one decimal; 0.0 for a NULL mean; no upper cap."""
    raw = F.lit(100.0) - F.lit(PENALTY_PER_DEGREE) * (avg_temp - F.lit(REFERENCE_TEMP_C))
    return F.coalesce(round_half_away(F.greatest(F.lit(0.0), raw), 1), F.lit(0.0))


def health_score(health: DataFrame) -> DataFrame:
    """Adds ``health_score`` computed from the rounded mean battery temperature."""
    return health.withColumn("health_score", score_column(F.col("avg_batt_temp_c")))
