"""Daily features and labels for the anomaly classifier.

The rollup is one row per vehicle and lake day, hundreds of times smaller
than the fact table.  The label needs a fleet-wide percentile of the rollup
and then the rollup itself again, so the feature builders cut the lineage
with a reliable ``checkpoint()`` into the cluster's checkpoint folder: the
fact table is scanned once, and a lost executor recomputes nothing upstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import clean, round_half_away
from voltlake.functions.percentile import percentile
from voltlake.operators.analytics import DEFAULT_INTERVAL_SECONDS, interval_hours
from voltlake.schemas import FEATURES_SCHEMA
from voltlake.session import shared_dir

# Fallbacks of the nightly feature table for a vehicle without a health row.
DEFAULT_HEALTH_SCORE = 100.0
READINGS_PER_HOUR = 12


def daily_rollup(fact: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Twelve aggregates per (vehicle_id, event_date)."""
    h = interval_hours(interval_seconds)
    return fact.groupBy("vehicle_id", "event_date").agg(
        round_half_away(F.avg(clean("battery_soc")), 2).alias("avg_soc"),
        round_half_away(F.min(clean("battery_soc")), 2).alias("min_soc"),
        round_half_away(F.avg(clean("battery_temperature")), 2).alias("avg_batt_temp"),
        round_half_away(F.max(clean("battery_temperature")), 2).alias("max_batt_temp"),
        round_half_away(F.avg(clean("battery_voltage")), 2).alias("avg_voltage"),
        round_half_away(F.stddev_samp(clean("battery_voltage")), 4).alias("voltage_stddev"),
        round_half_away(F.avg(clean("motor_temperature")), 2).alias("avg_motor_temp"),
        round_half_away(F.avg(clean("speed")), 2).alias("avg_speed"),
        round_half_away(F.avg(clean("power_consumption")), 3).alias("avg_power"),
        round_half_away(
            F.sum(F.coalesce(F.greatest(clean("power_consumption"), F.lit(0.0)), F.lit(0.0))) * F.lit(h), 2
        ).alias("daily_energy_kwh"),
        F.count_if(F.col("charging_status")).alias("charging_intervals"),
        F.count("*").alias("reading_count"),
    )


def label_anomalies(daily: DataFrame, q: float = 0.95, exact: bool = True) -> DataFrame:
    """``is_anomaly``: the day's max battery temperature strictly above the fleet percentile.

    The percentile is over the rounded daily maxima of all vehicle-days;
    NULL maxima give NULL labels.
    """
    p = percentile(daily, "max_batt_temp", q, exact)
    label = F.col("max_batt_temp") > F.lit(p) if p is not None else F.lit(None).cast("boolean")
    return daily.withColumn("is_anomaly", label)


def _with_health(labelled: DataFrame, health: DataFrame) -> DataFrame:
    stored = health.select(
        F.col("vehicle_id").alias("h_vehicle_id"),
        F.col("health_score").alias("h_score"),
        F.col("total_energy_kwh").alias("h_energy"),
        F.col("charging_hours").alias("h_hours"),
    )
    # One row per vehicle on the right; the planner broadcasts it when it is small.
    return labelled.join(stored, labelled["vehicle_id"] == stored["h_vehicle_id"], "left")


def _materialize(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ml_features(fact: DataFrame, health: DataFrame, exact: bool = True) -> DataFrame:
    """Rollup, label and stored lifetime health; health columns NULL without a health row."""
    daily = _materialize(daily_rollup(fact))
    joined = _with_health(label_anomalies(daily, exact=exact), health)
    out = joined.select(
        *[c for c in daily.columns if c != "reading_count"],
        F.col("h_score").alias("health_score"),
        F.col("h_energy").alias("lifetime_energy_kwh"),
        F.col("h_hours").alias("lifetime_charging_hours"),
        "is_anomaly",
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in FEATURES_SCHEMA.fields])


def ml_features_filled(fact: DataFrame, health: DataFrame, exact: bool = True) -> DataFrame:
    """Nightly feature table: missing health columns fall back to the day's own values.

    Score 100.0, lifetime energy the day's energy, lifetime charging hours
    ``charging_intervals / 12`` (not rounded).  A vehicle with a health row
    keeps its stored values.
    """
    plain = ml_features(fact, health, exact)
    return plain.withColumns(
        {
            "health_score": F.coalesce("health_score", F.lit(DEFAULT_HEALTH_SCORE)),
            "lifetime_energy_kwh": F.coalesce("lifetime_energy_kwh", "daily_energy_kwh"),
            "lifetime_charging_hours": F.coalesce(
                "lifetime_charging_hours", F.col("charging_intervals") / F.lit(float(READINGS_PER_HOUR))
            ),
        }
    )


def class_weights(features: DataFrame) -> DataFrame:
    """Per-label weight n / (2 * rows), so each class carries half the total weight."""
    counts = features.where(F.col("is_anomaly").isNotNull()).groupBy("is_anomaly").agg(F.count("*").alias("rows"))
    # At most two rows: the total is a window over that tiny frame.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("is_anomaly", "rows", (total / (F.lit(2.0) * F.col("rows"))).alias("weight"))


def split_bucket(vehicle_id: F.Column, event_date: F.Column) -> F.Column:
    """0..99 from the first 8 hex digits of md5(vehicle_id || 'YYYY-MM-DD')."""
    key = F.concat(vehicle_id, F.date_format(event_date, "yyyy-MM-dd"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") % 100


def train_eval_split(features: DataFrame, eval_fraction: float = 0.2) -> DataFrame:
    """Repeatable split by a hash of vehicle and day: ``eval`` below 100 * fraction."""
    bucket = split_bucket(F.col("vehicle_id"), F.col("event_date"))
    split = F.when(bucket < F.lit(100.0 * eval_fraction), "eval").otherwise("train")
    return features.select("vehicle_id", "event_date", F.coalesce(split, F.lit("train")).alias("split"))
