"""Streams equal their batch forms, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import rows_of
from voltlake.operators import quality
from voltlake.operators.rules import enrich_readings
from voltlake.schemas import BACKLOG_SCHEMA, JOB_RUNS_SCHEMA, MESSAGE_SCHEMA
from voltlake.sources import tables
from voltlake.sources.messages import parse_messages
from voltlake.streaming import jobs


def _messages(spark, data_root):
    return spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(data_root, "sf0.001", "stream_messages.parquet"))


def _land(df, folder, name):
    df.write.mode("append").parquet(os.path.join(folder, name))


def _without_time(df, col):
    return df.drop(col)


def test_stream_enrich_equals_batch_and_restart_adds_nothing(spark, data_root, tmp_dir):
    src, wh, ck = (os.path.join(tmp_dir, d) for d in ("src", "wh", "ck"))
    msgs = _messages(spark, data_root)
    first = msgs.where(F.col("publish_time") < F.lit("2026-09-15").cast("timestamp"))
    rest = msgs.where(~(F.col("publish_time") < F.lit("2026-09-15").cast("timestamp")))
    _land(first, src, "part1")
    tables.provision_table(spark, wh, "telemetry_enriched")

    def run():
        q = jobs.stream_enrich(jobs.read_messages(spark, src, options={"recursiveFileLookup": "true"}), wh, ck)
        jobs.drain([q])
        return tables.read_table(spark, wh, "telemetry_enriched")

    after_first = run().count()
    assert after_first == run().count()
    _land(rest, src, "part2")
    out = run()
    batch = enrich_readings(parse_messages(msgs.withColumnRenamed("body", "value")))
    assert rows_of(_without_time(out, "processed_at")) == rows_of(_without_time(batch, "processed_at"))
    assert out.where("processed_at IS NULL").count() == 0


def test_stream_enrich_needs_an_existing_table(spark, data_root, tmp_dir):
    import pytest

    src = os.path.join(tmp_dir, "src")
    _land(_messages(spark, data_root), src, "p")
    with pytest.raises(ValueError):
        jobs.stream_enrich(jobs.read_messages(spark, os.path.join(src, "p")), os.path.join(tmp_dir, "wh"), tmp_dir)


def test_fan_out_consumers_are_independent(spark, data_root, tmp_dir):
    src, wh = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "wh")
    msgs = _messages(spark, data_root)
    _land(msgs, src, "p")
    tables.provision_table(spark, wh, "telemetry_enriched")
    cks = {"enriched": os.path.join(tmp_dir, "ck1"), "raw": os.path.join(tmp_dir, "ck2")}
    source = {"path": os.path.join(src, "p")}
    jobs.drain(jobs.stream_fan_out(spark, source, wh, cks).values())
    enriched = tables.read_table(spark, wh, "telemetry_enriched").count()
    raw = tables.read_table(spark, wh, "telemetry_stream").count()
    assert enriched == parse_messages(msgs.withColumnRenamed("body", "value")).count()
    assert raw >= enriched
    jobs.drain([jobs.stream_land_raw(jobs.read_messages(spark, **source), wh, cks["raw"])])
    assert tables.read_table(spark, wh, "telemetry_stream").count() == raw
    assert tables.read_table(spark, wh, "telemetry_enriched").count() == enriched


def test_sustained_threshold_stream_equals_batch(spark, data_root, tmp_dir):
    samples = spark.read.schema(BACKLOG_SCHEMA).parquet(os.path.join(data_root, "sf0.01", "backlog_samples.parquet"))
    src, out, ck = (os.path.join(tmp_dir, d) for d in ("src", "out", "ck"))
    late = F.hash("sample_time") % 3 == 0
    _land(samples.where(~late), src, "a")

    def run():
        stream = spark.readStream.schema(BACKLOG_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        jobs.drain([jobs.sustained_threshold_stream(stream, out, ck)])
        return jobs.read_alerts(spark, out, jobs.SUSTAINED_ALERT_SCHEMA)

    run()
    _land(samples.where(late), src, "b")
    assert rows_of(run()) == rows_of(quality.sustained_threshold(samples))
    assert rows_of(run()) == rows_of(quality.sustained_threshold(samples))


def test_failure_windows_stream_equals_batch(spark, data_root, tmp_dir):
    runs = spark.read.schema(JOB_RUNS_SCHEMA).parquet(os.path.join(data_root, "sf0.1", "job_runs.parquet"))
    src, out, ck = (os.path.join(tmp_dir, d) for d in ("src", "out", "ck"))
    late = F.col("run_id") % 2 == 0
    _land(runs.where(late), src, "a")

    def run():
        stream = spark.readStream.schema(JOB_RUNS_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        jobs.drain([jobs.failure_windows_stream(stream, out, ck)])
        return jobs.read_alerts(spark, out, jobs.FAILURE_ALERT_SCHEMA)

    run()
    _land(runs.where(~late), src, "b")
    assert rows_of(run()) == rows_of(quality.failure_windows(runs, period="3600 seconds"))


def test_read_messages_passes_bodies_through(spark, data_root, tmp_dir):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    msgs = _messages(spark, data_root)
    _land(msgs, src, "p")

    def sink(batch, batch_id):
        batch.write.mode("append").parquet(out)

    q = jobs.start_batches(jobs.read_messages(spark, os.path.join(src, "p")), sink, os.path.join(tmp_dir, "ck"), None, None)
    jobs.drain([q])
    got = spark.read.parquet(out)
    assert rows_of(got) == rows_of(msgs.select(F.col("body").alias("value"), "publish_time"))


def test_late_sample_can_withdraw_an_alert(spark, tmp_dir):
    import datetime as dt

    base = dt.datetime(2026, 9, 1, 23, 57)
    # Made-up backlog samples: six breaching minutes across midnight, then a late low one.
    high = [("sub-a", base + dt.timedelta(minutes=i), 20000.0) for i in range(6)]
    low = [("sub-a", base + dt.timedelta(minutes=2, seconds=30), 0.0)]
    src, out, ck = (os.path.join(tmp_dir, d) for d in ("src", "out", "ck"))
    spark.createDataFrame(high, BACKLOG_SCHEMA).write.parquet(os.path.join(src, "a"))

    def run():
        stream = spark.readStream.schema(BACKLOG_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        jobs.drain([jobs.sustained_threshold_stream(stream, out, ck)])
        return jobs.read_alerts(spark, out, jobs.SUSTAINED_ALERT_SCHEMA)

    assert run().count() == 2
    spark.createDataFrame(low, BACKLOG_SCHEMA).write.parquet(os.path.join(src, "b"))
    assert run().count() == 0
