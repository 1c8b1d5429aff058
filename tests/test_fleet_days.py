"""Trips over chunk borders, streamed readings in the lake, and empty inputs."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from helpers import rows_of
from voltlake.operators.regular import regular_readings
from voltlake.operators.trips import trips
from voltlake.operators.worklist import maintenance_worklist
from voltlake.plans import runs
from voltlake.sources import lake
from voltlake.sources.messages import parse_messages


def test_trips_do_not_depend_on_the_chunk(spark, data_root):
    readings = runs.load(spark, os.path.join(data_root, "sf0.001"), "telemetry_raw")
    want = rows_of(trips(readings))
    assert len(want) > 100
    assert rows_of(trips(readings, chunk="15 minutes")) == want


def test_nothing_comes_of_no_readings(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    none = runs.load(spark, folder, "telemetry_raw").limit(0)
    health = runs.load(spark, folder, "health_store")
    assert [f.count() for f in (trips(none), regular_readings(none), maintenance_worklist(none, health, "2026-09-24 18:00:00"))] == [0, 0, 0]


def test_streamed_readings_join_the_lake_once(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.001")
    raw = runs.load(spark, folder, "telemetry_raw").where("date < '2026-09-15'")
    raw.write.partitionBy("date").parquet(lake.lake_path(tmp_dir))
    before = set(glob.glob(f"{lake.lake_path(tmp_dir)}/*/*.parquet"))
    messages = runs.load(spark, folder, "stream_messages").withColumnRenamed("body", "value")
    have = {(r.vehicle_id, r.timestamp) for r in raw.select("vehicle_id", "timestamp").collect()}
    newest = {}
    for r in parse_messages(messages, keep_columns=("publish_time", "message_id")).collect():
        key = (r.vehicle_id, r.timestamp)
        if key not in have and (key not in newest or (r.publish_time, r.message_id) > (newest[key].publish_time, newest[key].message_id)):
            newest[key] = r
    for _ in range(2):
        lake.merge_stream_into_lake(messages, tmp_dir)
        found = lake.read_lake(spark, tmp_dir)
        assert found.count() == raw.count() + len(newest) > raw.count()
        assert before <= set(glob.glob(f"{lake.lake_path(tmp_dir)}/*/*.parquet"))
    added = found.where(F.input_file_name().isNotNull()).exceptAll(raw)
    assert {(r.vehicle_id, r.timestamp): r.speed for r in added.collect()} == {k: r.speed for k, r in newest.items()}
    assert added.where(F.to_date("timestamp") != F.col("date")).count() == 0
