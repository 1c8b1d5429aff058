"""The workshop's daily list: vehicles that ran anomalous or fell silent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import date_literal, duration_seconds, ts_literal
from voltlake.operators.rules import CODES, DEFAULT_THRESHOLDS, Thresholds, batch_rules


def _local_day(t: F.Column, time_zone: str) -> F.Column:
    """Day of an instant in a time zone, whatever the session's own zone is."""
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=(F.unix_micros(t) / 1_000_000).cast("decimal(18,6)"))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc))


def maintenance_worklist(
    readings: DataFrame,
    health: DataFrame,
    now: str | dt.datetime,
    time_zone: str = "Asia/Kolkata",
    run_date: str | dt.date | None = None,
    max_silence: str | float = "25 hours",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """One row per vehicle with a reason to look at it, with its stored health score.

    ``reasons`` lists the anomaly rules that were true on ``run_date``, a day of
    ``time_zone`` (by default the one at ``now``), then ``silent`` if the last reading is
    more than ``max_silence`` before ``now``.  Later readings, and those without id or
    timestamp, don't count.  ``anomalous_readings`` counts instants, so repeats don't matter.
    """
    at = ts_literal(now)
    today = _local_day(F.col("timestamp"), time_zone) == (_local_day(at, time_zone) if run_date is None else date_literal(run_date))
    rules = [F.coalesce(today & rule, F.lit(False)) for rule in batch_rules(thresholds)]
    known = readings.where(F.col("vehicle_id").isNotNull() & (F.col("timestamp") <= at))
    # Instants first: a busy vehicle's day then spreads over many tasks.
    instants = known.groupBy("vehicle_id", "timestamp").agg(*[F.max(rule).alias(code) for rule, code in zip(rules, CODES)])
    any_rule = F.greatest(*CODES)
    found = instants.groupBy("vehicle_id").agg(F.max("timestamp").alias("last_seen"), F.count_if(any_rule).alias("anomalous_readings"), *[F.max(c).alias(c) for c in CODES])
    silent = F.unix_micros(at) - F.unix_micros("last_seen") > F.lit(int(duration_seconds(max_silence) * 1_000_000))
    reasons = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in CODES], F.when(silent, F.lit("silent"))))
    listed = found.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return listed.join(health.select("vehicle_id", "health_score"), "vehicle_id", "left").select("vehicle_id", "reasons", "last_seen", "anomalous_readings", "health_score")
