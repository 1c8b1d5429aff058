"""Anomalous readings joined into episodes, so that one overheating raises one alert.

Each micro-batch lands the instants at which a rule fires, then works out anew the
episodes of only the days it touched.  They are stored day by day; those that meet at
midnight are joined on reading.  Late readings therefore correct what is stored, a
replayed batch changes nothing, and the work per trigger doesn't grow with the age of the table.

A day's new rows are written beside its old ones, under a higher version, and readers take
the highest.  Versions take turns in a fixed number of folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.functions.columns import duration_seconds, utc_day
from voltlake.operators.rules import DEFAULT_THRESHOLDS, Thresholds, detect_anomalies
from voltlake.streaming.jobs import land_partials, read_partials, start_batches, writer_name

#: Versions kept of a day: a reader may take as long as all but one of them need to be written.
VERSIONS = 8
SERIES = ("vehicle_id", "code")
STORED_SCHEMA = "vehicle_id string, code string, started_at timestamp, ended_at timestamp, readings long, peak double, version long, day date, slot int"
DEFAULT_GAP = "15 minutes"
LOW_CHARGE = "low_soc_while_driving"


def firing_instants(readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Each instant at which a rule fires for a vehicle, as an episode of its own.

    ``peak`` is the highest temperature or lowest charge at that instant, by rule.
    """
    known = readings.where("vehicle_id is not null and timestamp is not null")
    fired = detect_anomalies(known, thresholds).withColumn("code", F.explode("anomaly_reasons"))
    peak = (
        F.when(F.col("code") == "battery_temp_high", F.max("battery_temperature"))
        .when(F.col("code") == "motor_temp_high", F.max("motor_temperature"))
        .otherwise(F.min("battery_soc"))
    )
    return fired.groupBy(*SERIES, F.col("timestamp").alias("started_at")).agg(peak.alias("peak")).select(
        *SERIES, "started_at", F.col("started_at").alias("ended_at"), F.lit(1).cast("long").alias("readings"), "peak"
    )


def _worst() -> F.Column:
    return F.when(F.col("code") == LOW_CHARGE, F.min("peak")).otherwise(F.max("peak"))


def join_episodes(episodes: DataFrame, max_gap: str | float, *within: str) -> DataFrame:
    """Join episodes of one vehicle and rule that lie at most ``max_gap`` apart.

    Episodes must not overlap.  Those that differ in a column of ``within`` stay apart.
    """
    along = Window.partitionBy(*SERIES, *within).orderBy("started_at")
    gap = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(along))
    begins = F.coalesce(gap > F.lit(int(duration_seconds(max_gap) * 1_000_000)), F.lit(True))
    numbered = episodes.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(along))
    return numbered.groupBy(*SERIES, *within, "number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("readings").alias("readings"), _worst().alias("peak")
    ).drop("number")


def _stored(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(f"{table}/days")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _versions(stored: DataFrame) -> DataFrame:
    return stored.groupBy("day").agg(F.max("version").alias("version"))


def read_anomaly_episodes(spark: SparkSession, table: str, max_gap: str | float = DEFAULT_GAP) -> DataFrame:
    """The episodes stored by ``stream_anomaly_episodes``, with the gap given there."""
    stored = _stored(spark, table)
    if stored is None:
        return spark.createDataFrame([], STORED_SCHEMA).drop("version", "day", "slot")
    return join_episodes(stored.join(_versions(stored), ["day", "version"]), max_gap)


def stream_anomaly_episodes(
    readings: DataFrame,
    table: str,
    checkpoint: str,
    max_gap: str | float = DEFAULT_GAP,
    trigger: dict | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    name: str | None = None,
) -> StreamingQuery:
    """Keep a table of anomaly episodes per vehicle and rule, from readings as they land.

    An episode is a longest chain of instants at which a rule fires, each at most ``max_gap``
    after the one before.  Readings without id or timestamp are ignored.  One query at a time may write a table.
    """
    instants_path = f"{table}/instants"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = land_partials(firing_instants(batch, thresholds), instants_path, writer_name(batch, batch_id), "started_at")
        if not touched:
            return
        landed = read_partials(spark, instants_path, touched)
        instants = landed.groupBy(*SERIES, "started_at", "ended_at", "readings").agg(_worst().alias("peak"))
        dated = instants.withColumns({"day": utc_day("started_at"), "hour": F.date_trunc("hour", "started_at")})
        # By the hour first, so that a busy vehicle's day spreads over many tasks.
        days = join_episodes(join_episodes(dated, max_gap, "day", "hour"), max_gap, "day")
        stored = _stored(spark, table)
        last = F.lit(None).cast("long")
        if stored is not None:
            days, last = days.join(_versions(stored.where(F.col("day").isin(touched))), "day", "left"), F.col("version")
        version = F.coalesce(last + 1, F.lit(0))
        (
            days.withColumn("version", version).withColumn("slot", (F.col("version") % VERSIONS).cast("int"))
            .hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "slot")
            .parquet(f"{table}/days")
        )

    return start_batches(readings, sink, checkpoint, trigger, name)
