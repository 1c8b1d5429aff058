"""Run each fleet job against a folder of exported tables.

The folder holds one Parquet dataset per source table, named
``<table>.parquet``: ``telemetry_raw`` (the lake's readings with their lake
day), ``stream_messages``, ``health_store``, ``enriched_store``, ``job_runs``
and ``backlog_samples``.  Every function here takes ``(spark, data_dir)``,
reads those tables with their declared schemas and returns the job's result
as a DataFrame.  Jobs that write (tables, models, streams) write under a new
folder inside the cluster's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake import schemas as S
from voltlake.operators import analytics, capacity, curation, features, forecast, health, heat, incidents, model, quality, regular, rules, sessions, warehouse, worklist
from voltlake.operators import trips as trip_log
from voltlake.plans.nightly import retrain_and_score as retrain_and_score_job
from voltlake.session import configure_session, scratch_path, shared_dir
from voltlake.sources import lake, messages, tables
from voltlake.streaming import jobs as streams
from voltlake.streaming import dead_letters, episodes, live

RUN_DATE = "2026-09-15"
NOW = "2026-09-29 00:00:00"
FORECAST_FROM = "2026-09-22"

SOURCE_SCHEMAS = {
    "telemetry_raw": S.LAKE_SCHEMA,
    "stream_messages": S.MESSAGE_SCHEMA,
    "health_store": S.HEALTH_SCHEMA,
    "enriched_store": S.ENRICHED_SCHEMA,
    "job_runs": S.JOB_RUNS_SCHEMA,
    "backlog_samples": S.BACKLOG_SCHEMA,
}


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One exported table with its declared schema."""
    configure_session(spark)
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One exported table read as an unbounded file stream."""
    configure_session(spark)
    path = source_path(data_dir, name)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def message_source(data_dir: str) -> dict:
    path = source_path(data_dir, "stream_messages")
    if os.path.isfile(path):
        return {"path": os.path.dirname(path), "options": {"pathGlobFilter": os.path.basename(path)}}
    return {"path": path}


def raw_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.raw_telemetry(load(spark, data_dir, "telemetry_raw"))


def fact_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.fact_telemetry(raw_from(spark, data_dir))


def dim_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_vehicle(raw_from(spark, data_dir))


# Warehouse and rules


def run_raw_telemetry(spark, data_dir):
    return raw_from(spark, data_dir)


def run_fact_telemetry(spark, data_dir):
    return fact_from(spark, data_dir)


def run_dim_vehicle(spark, data_dir):
    return dim_from(spark, data_dir)


def run_detect_anomalies(spark, data_dir):
    return rules.detect_anomalies(load(spark, data_dir, "telemetry_raw"))


def run_enrich_batch(spark, data_dir, run_date=RUN_DATE, now=NOW):
    return rules.enrich_batch(fact_from(spark, data_dir), run_date, now)


def run_parse_messages(spark, data_dir):
    return messages.parse_messages(load(spark, data_dir, "stream_messages").withColumnRenamed("body", "value"))


def run_enrich_readings(spark, data_dir, now=NOW):
    return rules.enrich_readings(run_parse_messages(spark, data_dir), now=now)


def run_encode_messages(spark, data_dir, limit=None):
    return messages.encode_messages(load(spark, data_dir, "telemetry_raw"), limit)


def run_encode_messages_capped(spark, data_dir, limit=50):
    return messages.encode_messages(load(spark, data_dir, "telemetry_raw"), limit)


def run_conform_telemetry(spark, data_dir):
    raw = load(spark, data_dir, "telemetry_raw")
    return lake.conform_telemetry(raw.select(*reversed(raw.columns)))


# Analytics


def run_top_energy_consumers(spark, data_dir):
    return analytics.top_energy_consumers(fact_from(spark, data_dir), dim_from(spark, data_dir))


def run_daily_energy_by_region(spark, data_dir):
    return analytics.daily_energy_by_region(fact_from(spark, data_dir), dim_from(spark, data_dir))


def run_hot_battery_vehicles(spark, data_dir):
    return analytics.hot_battery_vehicles(fact_from(spark, data_dir))


def run_hot_battery_vehicles_approx(spark, data_dir):
    return analytics.hot_battery_vehicles(fact_from(spark, data_dir), exact=False)


def run_battery_metrics_by_model(spark, data_dir):
    return analytics.battery_metrics_by_model(fact_from(spark, data_dir), dim_from(spark, data_dir))


def run_charging_behavior(spark, data_dir):
    return analytics.charging_behavior(fact_from(spark, data_dir))


def run_charging_session_starts(spark, data_dir):
    return sessions.charging_session_starts(fact_from(spark, data_dir))


def run_charging_sessions(spark, data_dir):
    return sessions.charging_sessions(fact_from(spark, data_dir))


def run_charge_start_summary(spark, data_dir):
    return analytics.charge_start_summary(fact_from(spark, data_dir))


def run_charge_starts_by_vehicle(spark, data_dir):
    return analytics.charge_starts_by_vehicle(fact_from(spark, data_dir))


def run_temperature_profile(spark, data_dir):
    return analytics.temperature_profile(fact_from(spark, data_dir))


def run_temperature_profile_approx(spark, data_dir):
    return analytics.temperature_profile(fact_from(spark, data_dir), exact=False)


def run_battery_health(spark, data_dir):
    return health.battery_health(load(spark, data_dir, "telemetry_raw"))


def run_health_score(spark, data_dir):
    scored = health.health_score(run_battery_health(spark, data_dir))
    return scored.select("vehicle_id", "avg_batt_temp_c", "health_score")


def run_efficiency_vs_peers(spark, data_dir):
    return analytics.efficiency_vs_peers(fact_from(spark, data_dir))


# Features


def run_daily_rollup(spark, data_dir):
    return features.daily_rollup(fact_from(spark, data_dir))


def _labels(spark, data_dir, exact):
    shared_dir(spark)
    daily = features.daily_rollup(fact_from(spark, data_dir)).checkpoint(eager=True)
    labelled = features.label_anomalies(daily, exact=exact)
    return labelled.select("vehicle_id", "event_date", "max_batt_temp", "is_anomaly")


def run_label_anomalies(spark, data_dir):
    return _labels(spark, data_dir, True)


def run_label_anomalies_approx(spark, data_dir):
    return _labels(spark, data_dir, False)


def run_ml_features(spark, data_dir):
    return features.ml_features(fact_from(spark, data_dir), load(spark, data_dir, "health_store"))


def _filled(spark, data_dir) -> DataFrame:
    return features.ml_features_filled(fact_from(spark, data_dir), load(spark, data_dir, "health_store"))


def _feature_table(spark, data_dir) -> tuple[str, DataFrame]:
    wh = scratch_path(spark, "warehouse")
    tables.write_table(_filled(spark, data_dir), wh, "ml_features")
    return wh, tables.read_table(spark, wh, "ml_features")


def run_ml_features_filled(spark, data_dir):
    return _feature_table(spark, data_dir)[1]


def run_class_weights(spark, data_dir):
    return features.class_weights(_feature_table(spark, data_dir)[1])


def run_train_eval_split(spark, data_dir):
    return features.train_eval_split(_feature_table(spark, data_dir)[1])


def run_label_balance(spark, data_dir):
    return quality.label_balance(_feature_table(spark, data_dir)[1])


# Model


def _trained(spark, data_dir):
    wh, feats = _feature_table(spark, data_dir)
    path = scratch_path(spark, "model")
    model.train_anomaly_model(feats, path)
    return wh, feats, model.load_model(path)


def run_train_anomaly_model(spark, data_dir):
    return model.model_coefficients(_trained(spark, data_dir)[2])


def run_evaluate_model(spark, data_dir):
    _, feats, fitted = _trained(spark, data_dir)
    return model.evaluate_model(fitted, feats)


def run_predict(spark, data_dir):
    _, feats, fitted = _trained(spark, data_dir)
    return model.predict(fitted, feats)


def run_rank_anomalies(spark, data_dir):
    _, feats, fitted = _trained(spark, data_dir)
    return model.rank_anomalies(fitted, feats)


def _predictions(spark, data_dir, now=NOW) -> DataFrame:
    wh, feats, fitted = _trained(spark, data_dir)
    tables.write_table(model.predictions_table(fitted, feats, now), wh, "predictions")
    return tables.read_table(spark, wh, "predictions")


def run_predictions_table(spark, data_dir):
    return _predictions(spark, data_dir)


def run_high_risk_count(spark, data_dir, run_date=RUN_DATE):
    return model.high_risk_count(_predictions(spark, data_dir), run_date)


def run_prediction_summary(spark, data_dir, run_date=RUN_DATE):
    return model.prediction_summary(_predictions(spark, data_dir), run_date)


def run_forecast_anomalies(spark, data_dir, split_date=FORECAST_FROM):
    return forecast.forecast_anomalies(_filled(spark, data_dir), split_date)


def run_retrain_and_score(spark, data_dir, now=NOW):
    wh, _ = _feature_table(spark, data_dir)
    return retrain_and_score_job(spark, wh, scratch_path(spark, "model"), now)


# Quality and alerts


def run_warehouse_counts(spark, data_dir):
    return quality.warehouse_counts(fact_from(spark, data_dir))


def run_plausibility_report(spark, data_dir):
    return quality.plausibility_report(load(spark, data_dir, "telemetry_raw"))


def run_completeness_report(spark, data_dir):
    return quality.completeness_report(fact_from(spark, data_dir))


def run_ingestion_gaps(spark, data_dir, as_of=NOW):
    return quality.ingestion_gaps(load(spark, data_dir, "telemetry_raw"), as_of)


def run_ingestion_freshness(spark, data_dir, as_of=NOW):
    return quality.ingestion_freshness(load(spark, data_dir, "telemetry_raw"), as_of)


def run_sustained_threshold(spark, data_dir):
    return quality.sustained_threshold(load(spark, data_dir, "backlog_samples"))


def run_failure_windows(spark, data_dir):
    return quality.failure_windows(load(spark, data_dir, "job_runs"))


def run_trips(spark, data_dir):
    return trip_log.trips(load(spark, data_dir, "telemetry_raw"))


def run_regular_readings(spark, data_dir):
    return regular.regular_readings(load(spark, data_dir, "telemetry_raw"))


def run_maintenance_worklist(spark, data_dir, now="2026-09-24 18:00:00"):
    return worklist.maintenance_worklist(load(spark, data_dir, "telemetry_raw"), load(spark, data_dir, "health_store"), now)


def run_battery_capacity(spark, data_dir):
    return capacity.battery_capacity(load(spark, data_dir, "telemetry_raw"))


def run_battery_heat_excess(spark, data_dir):
    return heat.battery_heat_excess(load(spark, data_dir, "telemetry_raw"))


def run_alert_incidents(spark, data_dir, as_of="2026-09-30 12:00:00"):
    samples, runs, readings = (load(spark, data_dir, t) for t in ("backlog_samples", "job_runs", "telemetry_raw"))
    return incidents.alert_incidents(samples, runs, readings, as_of)


# Lake and warehouse writes


def run_curate_lake(spark, data_dir):
    return curation.curate_lake(load(spark, data_dir, "telemetry_raw"), scratch_path(spark, "lake"))


def run_write_lake(spark, data_dir):
    root = scratch_path(spark, "lake")
    lake.write_lake(load(spark, data_dir, "telemetry_raw"), root)
    return lake.read_lake(spark, root)


def run_replace_clustered(spark, data_dir):
    path = scratch_path(spark, "raw")
    tables.replace_clustered(raw_from(spark, data_dir), path)
    return spark.read.schema(S.RAW_SCHEMA).parquet(path)


# Streams


def run_read_messages(spark, data_dir):
    out = scratch_path(spark, "messages")
    stream = streams.read_messages(spark, **message_source(data_dir))

    def sink(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = streams.start_batches(stream, sink, scratch_path(spark, "checkpoint"), None, None)
    streams.drain([q])
    return spark.read.schema("value binary, publish_time timestamp, batch long").parquet(out).select(
        "value", "publish_time"
    )


def run_stream_enrich(spark, data_dir):
    wh = scratch_path(spark, "warehouse")
    tables.provision_table(spark, wh, "telemetry_enriched")
    q = streams.stream_enrich(
        streams.read_messages(spark, **message_source(data_dir)), wh, scratch_path(spark, "checkpoint")
    )
    streams.drain([q])
    return tables.read_table(spark, wh, "telemetry_enriched")


def run_stream_land_raw(spark, data_dir):
    wh = scratch_path(spark, "warehouse")
    q = streams.stream_land_raw(
        streams.read_messages(spark, **message_source(data_dir)), wh, scratch_path(spark, "checkpoint")
    )
    streams.drain([q])
    return tables.read_table(spark, wh, "telemetry_stream")


def run_stream_fan_out(spark, data_dir):
    wh = scratch_path(spark, "warehouse")
    tables.provision_table(spark, wh, "telemetry_enriched")
    checkpoints = {"enriched": scratch_path(spark, "checkpoint"), "raw": scratch_path(spark, "checkpoint")}
    queries = streams.stream_fan_out(spark, message_source(data_dir), wh, checkpoints)
    streams.drain(queries.values())
    enriched = tables.read_table(spark, wh, "telemetry_enriched").agg(F.count("*").alias("rows"))
    raw = tables.read_table(spark, wh, "telemetry_stream").agg(F.count("*").alias("rows"))
    return enriched.select(F.lit("enriched").alias("sink"), "rows").unionByName(
        raw.select(F.lit("raw").alias("sink"), "rows")
    )


def run_live_vehicle_state(spark, data_dir):
    table = scratch_path(spark, "live")
    source = streams.read_messages(spark, **message_source(data_dir), message_id="message_id")
    streams.drain([live.live_vehicle_state(source, table, scratch_path(spark, "checkpoint"))])
    return live.read_live_state(spark, table)


def run_stream_dead_letters(spark, data_dir):
    table = scratch_path(spark, "dead-letters")
    source = streams.read_messages(spark, **message_source(data_dir), message_id="message_id")
    streams.drain([dead_letters.stream_dead_letters(source, table, scratch_path(spark, "checkpoint"))])
    return dead_letters.read_dead_letters(spark, table)


def run_stream_anomaly_episodes(spark, data_dir):
    table = scratch_path(spark, "episodes")
    source = load_stream(spark, data_dir, "telemetry_raw")
    streams.drain([episodes.stream_anomaly_episodes(source, table, scratch_path(spark, "checkpoint"))])
    return episodes.read_anomaly_episodes(spark, table)


def run_sustained_threshold_stream(spark, data_dir):
    out = scratch_path(spark, "alerts")
    q = streams.sustained_threshold_stream(
        load_stream(spark, data_dir, "backlog_samples"), out, scratch_path(spark, "checkpoint")
    )
    streams.drain([q])
    return streams.read_alerts(spark, out, streams.SUSTAINED_ALERT_SCHEMA)


def run_failure_windows_stream(spark, data_dir):
    out = scratch_path(spark, "alerts")
    q = streams.failure_windows_stream(load_stream(spark, data_dir, "job_runs"), out, scratch_path(spark, "checkpoint"))
    streams.drain([q])
    return streams.read_alerts(spark, out, streams.FAILURE_ALERT_SCHEMA)
