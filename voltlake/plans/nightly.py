"""The nightly refresh: lake to warehouse, day enrichment, features, model, alert count.

Each step is a function over a lake root and a warehouse folder; the full
night is ``nightly_refresh``, which calls them in order and stops at the
first error.  Every write is a Spark action that Catalyst plans end to end.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.columns import date_literal, utc_day
from voltlake.operators.features import ml_features_filled
from voltlake.operators.model import high_risk_count, predictions_table, train_anomaly_model
from voltlake.operators.rules import DEFAULT_THRESHOLDS, Thresholds, enrich_batch
from voltlake.operators.warehouse import dim_vehicle, fact_telemetry, raw_telemetry
from voltlake.session import configure_session
from voltlake.sources.lake import read_lake
from voltlake.sources.tables import (
    TABLES,
    WRITE_ID,
    free_write_id,
    landed_batches,
    read_table,
    replace_writer_batch,
    settle_days,
    write_table,
)


def warehouse_rebuild(spark: SparkSession, lake_root: str, warehouse: str) -> DataFrame:
    """Replace the raw table, the fact table and the vehicle dimension from the whole lake.

    The raw table is written first and both the fact table and the
    dimension are built from it, as stored.  The stored order serves the fact table too, so
    readings are shuffled once.  Returns the fact table as written.  Earlier content of all
    three tables is removed.
    """
    configure_session(spark)
    write_table(raw_telemetry(read_lake(spark, lake_root)), warehouse, "telemetry")
    raw = read_table(spark, warehouse, "telemetry")
    write_table(fact_telemetry(raw), warehouse, "fact_telemetry", shuffle=False)
    write_table(dim_vehicle(raw), warehouse, "dim_vehicle")
    return read_table(spark, warehouse, "fact_telemetry")


def enrich_day_job(
    spark: SparkSession,
    warehouse: str,
    run_date: str | dt.date,
    now: str | dt.datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Delete one UTC day from the enriched table, then insert that lake day's flagged rows.

    The delete goes by the day of each row's timestamp, whichever writer
    made it; the insert takes the fact rows whose lake date is the run day.
    Late readings, whose timestamp falls on an earlier day, land in their own
    day and stay: they are written first, under this run's ``write_id``, made of the day
    and ``now``.  The day itself is then swapped as a whole, so a run that fails leaves its
    old rows.  Repeating a run with the same ``now``, as after a failure, replaces its own
    rows; a later run leaves rows of other days as they are, like any insert.
    Returns the whole table afterwards.
    """
    configure_session(spark)
    day_text = dt.date.fromisoformat(str(run_date)).isoformat()
    day = TABLES["telemetry_enriched"].partition
    write_id = free_write_id(spark, warehouse, "telemetry_enriched", f"nightly-{day_text}-{re.sub('[^0-9]', '', str(now))}")
    fact = read_table(spark, warehouse, "fact_telemetry", run_date=day_text)
    fresh = enrich_batch(fact, day_text, now, thresholds).withColumn(day, utc_day("timestamp"))
    own = F.coalesce(F.col(day) == date_literal(day_text), F.lit(False))
    replace_writer_batch(fresh.where(~own), warehouse, "telemetry_enriched", write_id)
    landed = landed_batches(spark, warehouse, "telemetry_enriched").where(own)
    # The day is replaced even if no batch has landed in it.
    none = spark.range(1).select(date_literal(day_text).alias(day), F.lit("none").alias(WRITE_ID))
    settle_days(fresh.where(own), warehouse, "telemetry_enriched", landed.union(none))
    return read_table(spark, warehouse, "telemetry_enriched")


def backfill_enrichment(
    spark: SparkSession,
    warehouse: str,
    start_date: str | dt.date,
    end_date: str | dt.date,
    now: str | dt.datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the day enrichment for every day of a range, oldest first; stop at the first failure."""
    first = dt.date.fromisoformat(str(start_date))
    last = dt.date.fromisoformat(str(end_date))
    day = first
    while day <= last:
        enrich_day_job(spark, warehouse, day, now, thresholds)
        day += dt.timedelta(days=1)
    return read_table(spark, warehouse, "telemetry_enriched")


def refresh_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rebuild the nightly feature table from the fact and stored health tables."""
    fact = read_table(spark, warehouse, "fact_telemetry")
    health = read_table(spark, warehouse, "battery_health_spark")
    write_table(ml_features_filled(fact, health), warehouse, "ml_features")
    return read_table(spark, warehouse, "ml_features")


def retrain_and_score(
    spark: SparkSession, warehouse: str, model_path: str, now: str | dt.datetime, **train_options
) -> DataFrame:
    """Refit the classifier on the feature table, replace it, and rewrite all predictions."""
    configure_session(spark)
    features = read_table(spark, warehouse, "ml_features")
    model = train_anomaly_model(features, model_path, **train_options)
    write_table(predictions_table(model, features, now), warehouse, "predictions")
    return read_table(spark, warehouse, "predictions")


def nightly_refresh(
    spark: SparkSession,
    lake_root: str,
    warehouse: str,
    model_path: str,
    run_date: str | dt.date,
    now: str | dt.datetime,
    threshold: float = 0.6,
    **train_options,
) -> DataFrame:
    """The whole night: rebuild, enrich the run day, features, retrain, rescore, count.

    Returns the one-row high-risk count of the run day.  The stored health
    table is read but not rebuilt here.
    """
    configure_session(spark)
    warehouse_rebuild(spark, lake_root, warehouse)
    enrich_day_job(spark, warehouse, run_date, now)
    refresh_features(spark, warehouse)
    retrain_and_score(spark, warehouse, model_path, now, **train_options)
    predictions = read_table(spark, warehouse, "predictions")
    return high_risk_count(predictions, run_date, threshold)
