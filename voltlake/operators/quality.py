"""Data-quality checks and alert rules over readings, run logs and metric samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import (
    MICROS_PER_HOUR,
    duration_seconds,
    hours_between,
    ts_literal,
)

SECONDS_PER_DAY = 86_400


def warehouse_counts(fact: DataFrame) -> DataFrame:
    """One row: fact rows and distinct lake days."""
    return fact.agg(F.count("*").alias("rows"), F.count_distinct("event_date").alias("days"))


def label_balance(features: DataFrame) -> DataFrame:
    """Feature rows per label value, NULL labels as their own row."""
    return features.groupBy("is_anomaly").agg(F.count("*").alias("cnt"))


def _breaks(x: F.Column, ok: F.Column) -> F.Column:
    # NULL breaks nothing; NaN satisfies no comparison, so it breaks its rule.
    return x.isNotNull() & (F.isnan(x) | ~ok)


PLAUSIBILITY_RULES = {
    "soc_range": lambda: _breaks(F.col("battery_soc"), F.col("battery_soc").between(0.0, 100.0)),
    "speed_non_negative": lambda: _breaks(F.col("speed"), F.col("speed") >= 0.0),
    "odometer_non_negative": lambda: _breaks(F.col("odometer"), F.col("odometer") >= 0.0),
    "battery_temperature_range": lambda: _breaks(
        F.col("battery_temperature"), F.col("battery_temperature").between(-40.0, 120.0)
    ),
    "charging_power_non_positive": lambda: F.coalesce(F.col("charging_status"), F.lit(False))
    & _breaks(F.col("power_consumption"), F.col("power_consumption") <= 0.0),
}


def plausibility_report(readings: DataFrame) -> DataFrame:
    """Five rows, one per physical rule, with the number of readings breaking it.

    All five counts come from one scan with one global aggregate, then the
    single row is unpivoted.
    """
    counts = readings.agg(*[F.count_if(rule()).alias(name) for name, rule in PLAUSIBILITY_RULES.items()])
    return counts.unpivot([], list(PLAUSIBILITY_RULES), "rule", "violations")


def expected_per_day(interval_seconds: int) -> int:
    if interval_seconds <= 0 or SECONDS_PER_DAY % interval_seconds:
        raise ValueError("interval_seconds must be positive and divide 86400")
    return SECONDS_PER_DAY // interval_seconds


def completeness_report(fact: DataFrame, interval_seconds: int = 300) -> DataFrame:
    """Actual against expected readings per vehicle and lake day."""
    expected = expected_per_day(interval_seconds)
    return (
        fact.groupBy("vehicle_id", "event_date")
        .agg(F.count("*").alias("actual"))
        .select(
            "vehicle_id",
            "event_date",
            "actual",
            F.lit(expected).cast("long").alias("expected"),
            (F.col("actual") / F.lit(float(expected))).alias("completeness"),
        )
    )


def ingestion_gaps(
    readings: DataFrame,
    as_of: str | dt.datetime,
    max_gap: str | float | dt.timedelta = "25 hours",
    by: tuple[str, ...] = ("vehicle_id",),
    bucket: str = "1 hour",
) -> DataFrame:
    """Per key (vehicle by default), silences longer than ``max_gap``, including the open one.

    ``by=()`` watches the fleet as a whole.  Rows with a NULL key or timestamp,
    or after ``as_of``, are ignored.

    Readings are first reduced to the first and last instant per vehicle and
    hour bucket (a partial aggregate, so a chatty vehicle costs one row per
    hour).  A silence longer than a bucket always spans a bucket boundary,
    so it lies between one bucket's last reading and the next non-empty
    bucket's first; a ``lag`` over that small frame finds every one exactly.
    """
    gap_s = duration_seconds(max_gap)
    bucket_us = int(duration_seconds(bucket) * 1_000_000)
    if gap_s * 1_000_000 < bucket_us:
        bucket_us = max(int(gap_s * 1_000_000), 1)
    cutoff = ts_literal(as_of)
    keys = list(by)
    ok = F.col("timestamp").isNotNull() & (F.col("timestamp") <= cutoff)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    buckets = readings.where(ok).groupBy(
        *keys, F.floor(F.unix_micros("timestamp") / F.lit(bucket_us)).alias("b")
    ).agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    w = Window.partitionBy(*keys).orderBy("b")
    gap_hours = gap_s * 1_000_000 / MICROS_PER_HOUR
    edges = buckets.select(
        *keys,
        "first_ts",
        "last_ts",
        F.lag("last_ts").over(w).alias("prev_last"),
        F.lead("b").over(w).isNull().alias("is_last"),
    )
    # Each bucket yields at most two gaps: the silence before it, and for the
    # key's last bucket the silence still open at as_of.
    closed = F.when(
        F.col("prev_last").isNotNull() & (hours_between("first_ts", "prev_last") > F.lit(gap_hours)),
        F.struct(F.col("prev_last").alias("gap_start"), F.col("first_ts").alias("gap_end"), F.lit(False).alias("is_open")),
    )
    still_open = F.when(
        F.col("is_last") & (hours_between(cutoff, "last_ts") > F.lit(gap_hours)),
        F.struct(F.col("last_ts").alias("gap_start"), cutoff.alias("gap_end"), F.lit(True).alias("is_open")),
    )
    gaps = edges.select(*keys, F.inline(F.array_compact(F.array(closed, still_open))))
    return gaps.select(
        *keys, "gap_start", "gap_end", hours_between("gap_end", "gap_start").alias("gap_hours"), "is_open"
    )


def ingestion_freshness(
    readings: DataFrame, as_of: str | dt.datetime, max_gap: str | float | dt.timedelta = "25 hours"
) -> DataFrame:
    """One row: newest reading at or before ``as_of``, hours since, and whether that is stale."""
    gap_hours = duration_seconds(max_gap) / 3600.0
    cutoff = ts_literal(as_of)
    last = (
        readings.where(F.col("timestamp").isNotNull() & (F.col("timestamp") <= cutoff))
        .agg(F.max("timestamp").alias("last_reading"))
    )
    since = hours_between(cutoff, F.col("last_reading"))
    return last.select(
        "last_reading",
        since.alias("hours_since"),
        F.coalesce(since > F.lit(gap_hours), F.lit(True)).alias("stale"),
    )


def period_means(
    samples: DataFrame, key: str, ts: str, value: str, period: str | float = "60 seconds"
) -> DataFrame:
    """Mean of the non-null samples per key and epoch-aligned tumbling period."""
    period_s = int(duration_seconds(period))
    start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / F.lit(period_s)) * F.lit(period_s))
    return (
        samples.where(F.col(ts).isNotNull())
        .groupBy(F.col(key).alias(key), start.alias("period_start"))
        .agg(F.sum(value).alias("total"), F.count(value).alias("n"))
    )


def sustained_from_means(
    means: DataFrame,
    key: str,
    threshold: float = 10000,
    period: str | float = "60 seconds",
    duration: str | float = "300 seconds",
) -> DataFrame:
    """Periods that end a run of ``duration / period`` consecutive breaching periods.

    Only breaching periods are kept, then a range frame over the preceding
    ``duration - period`` seconds counts them: the full count means no
    period in the run is missing, empty or below the threshold.
    """
    period_s = int(duration_seconds(period))
    needed = int(duration_seconds(duration) // period_s)
    breaching = means.where(F.col("n") > 0).select(
        key, "period_start", (F.col("total") / F.col("n")).alias("mean_value")
    ).where(F.col("mean_value") > F.lit(float(threshold)))
    t = F.unix_seconds("period_start")
    w = Window.partitionBy(key).orderBy(t).rangeBetween(-(needed - 1) * period_s, 0)
    return (
        breaching.withColumn("run", F.count("*").over(w))
        .where(F.col("run") >= needed)
        .select(F.col(key).alias("subscription"), "period_start", "mean_value")
    )


def sustained_threshold(
    samples: DataFrame,
    key: str = "subscription",
    ts: str = "sample_time",
    value: str = "undelivered_messages",
    threshold: float = 10000,
    period: str | float = "60 seconds",
    duration: str | float = "300 seconds",
) -> DataFrame:
    """Backlog alert: per-period means above ``threshold`` for all of ``duration``."""
    means = period_means(samples, key, ts, value, period)
    return sustained_from_means(means, key, threshold, period, duration)


def failure_windows(
    runs: DataFrame,
    key: str = "job_name",
    ts: str = "started_at",
    period: str | float = "300 seconds",
    failed_state: str = "FAILED",
) -> DataFrame:
    """Failed runs per key and epoch-aligned tumbling window, kept when above zero."""
    period_s = int(duration_seconds(period))
    start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / F.lit(period_s)) * F.lit(period_s))
    return (
        runs.where((F.col("state") == F.lit(failed_state)) & F.col(ts).isNotNull())
        .groupBy(F.col(key).alias("job_name"), start.alias("window_start"))
        .agg(F.count("*").alias("failures"))
        .select(
            "job_name",
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {period_s} SECONDS")).alias("window_end"),
            "failures",
        )
    )
