"""Alerts of all rules as incidents with a start and an end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import ts_literal
from voltlake.operators.quality import failure_windows, ingestion_gaps, sustained_threshold


def _chains(windows: DataFrame, policy: str, seconds: int, as_of: F.Column) -> DataFrame:
    """Merge windows (series, start, value) of one length that follow each other directly."""
    order = Window.partitionBy("series").orderBy("start")
    chain = F.unix_seconds("start") - F.row_number().over(order) * seconds
    closed = F.timestamp_seconds(F.unix_seconds("closed") + seconds)
    return (
        windows.withColumn("chain", chain).groupBy("series", "chain")
        .agg(F.min("start").alias("opened_at"), F.max("start").alias("closed"), F.count("*").alias("windows"), F.max("value").cast("double").alias("peak"))
        .select(F.lit(policy).alias("policy"), "series", "opened_at", F.when(closed <= as_of, closed).alias("closed_at"), "windows", "peak")
    )


def alert_incidents(samples: DataFrame, runs: DataFrame, readings: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """One row per incident of the backlog, job-failure and missing-data alerts.

    Alert windows of a series that touch are one incident; each silence of the whole
    fleet is one by itself.  ``closed_at`` is NULL while an incident is open at ``as_of``,
    and ``peak`` is the highest value of its windows, or a silence's length in hours.
    """
    cutoff = ts_literal(as_of)
    backlog = sustained_threshold(samples).select(F.col("subscription").alias("series"), F.col("period_start").alias("start"), F.col("mean_value").alias("value"))
    failures = failure_windows(runs).select(F.col("job_name").alias("series"), F.col("window_start").alias("start"), F.col("failures").alias("value"))
    gaps = ingestion_gaps(readings, as_of, by=()).select(
        F.lit("telemetry_gap").alias("policy"), F.lit("fleet").alias("series"), F.col("gap_start").alias("opened_at"),
        F.when(~F.col("is_open"), F.col("gap_end")).alias("closed_at"), F.lit(1).cast("long").alias("windows"), F.col("gap_hours").alias("peak"),
    )
    return _chains(backlog, "backlog", 60, cutoff).unionByName(_chains(failures, "job_failure", 300, cutoff)).unionByName(gaps)
