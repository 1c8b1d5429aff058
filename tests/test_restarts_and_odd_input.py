"""Fresh checkpoints, long alert durations, overwrite modes and unusual ids and messages."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from helpers import rows_of
from voltlake.operators import analytics, curation, incidents, quality
from voltlake.operators.warehouse import dim_vehicle
from voltlake.schemas import BACKLOG_SCHEMA, JOB_RUNS_SCHEMA, LAKE_SCHEMA, MESSAGE_SCHEMA
from voltlake.sources import tables
from voltlake.sources.messages import parse_messages
from voltlake.streaming import jobs

READING = '{"vehicle_id":"EV-1","timestamp":"2026-09-01T10:00:00+00:00","speed":%s}'


def _messages(spark, bodies):
    """Made-up deliveries, one per body."""
    at = dt.datetime(2026, 9, 1, 10)
    return spark.createDataFrame([(str(k), at, bytearray(b.encode())) for k, b in enumerate(bodies)], MESSAGE_SCHEMA)


def test_a_fresh_checkpoint_adds_to_the_table(spark, tmp_dir):
    wh = os.path.join(tmp_dir, "wh")
    tables.provision_table(spark, wh, "telemetry_enriched")
    for turn, bodies in enumerate([[READING % 1, READING % 2], [READING % 3]]):
        src = os.path.join(tmp_dir, f"src{turn}")
        _messages(spark, bodies).write.parquet(src)
        # The second checkpoint is as new as one made again at the first one's path.
        jobs.drain([jobs.stream_enrich(jobs.read_messages(spark, src), wh, os.path.join(tmp_dir, f"ck{turn}"))])
    files = {r[0].split("write_id=")[1].split("/")[0] for r in spark.read.parquet(os.path.join(wh, "telemetry_enriched")).selectExpr("_metadata.file_path").collect()}
    assert sorted(r.speed for r in tables.read_table(spark, wh, "telemetry_enriched").collect()) == [1.0, 2.0, 3.0]
    assert len(files) == 2 and not any("None" in f for f in files)


def test_backlog_alert_longer_than_a_day_in_two_drops(spark, tmp_dir):
    start = dt.datetime(2026, 9, 1)
    # Made-up samples: 60 hours above the threshold, every half hour.
    rows = [("sub", start + dt.timedelta(minutes=30 * k), 20000.0) for k in range(120)]
    src, out, ck = (os.path.join(tmp_dir, d) for d in ("src", "out", "ck"))
    spark.createDataFrame(rows[::2], BACKLOG_SCHEMA).write.parquet(os.path.join(src, "a"))
    args = {"period": "1800 seconds", "duration": "180000 seconds"}

    def run():
        stream = spark.readStream.schema(BACKLOG_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        jobs.drain([jobs.sustained_threshold_stream(stream, out, ck, **args)])
        return rows_of(jobs.read_alerts(spark, out, jobs.SUSTAINED_ALERT_SCHEMA))

    assert run() == []
    spark.createDataFrame(rows[1::2], BACKLOG_SCHEMA).write.parquet(os.path.join(src, "b"))
    want = rows_of(quality.sustained_threshold(spark.createDataFrame(rows, BACKLOG_SCHEMA), **args))
    assert len(want) == 21 and run() == want


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_day_empties_the_day_in_either_overwrite_mode(spark, tmp_dir, mode):
    path = os.path.join(tmp_dir, "t")
    old = spark.createDataFrame([(1, "a")], "x int, write_id string")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        tables.replace_day(old, path, "2026-09-01", subpartitions=("write_id",))
        tables.replace_day(old, path, "2026-09-02", subpartitions=("write_id",))
        tables.replace_day(old.limit(0), path, "2026-09-01", subpartitions=("write_id",))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert [str(r.event_date) for r in spark.read.parquet(path).collect()] == ["2026-09-02"]


def test_ids_with_any_number_of_digits(spark):
    ids = ["EV-7", "EV-" + "9" * 60, "x" + "1234567890" * 7, "EV-00", "EV-X", "12a"]
    got = {r.vehicle_id: r for r in dim_vehicle(spark.createDataFrame([(i,) for i in ids], "vehicle_id string")).collect()}
    for i in ids[:4]:
        n = int(i.lstrip("EVx-"))
        assert got[i].manufacture_year == 2019 + n % 6 and got[i].model == "Model " + "ABCD"[n % 4]
    assert got["EV-X"].model is None and got["12a"].manufacture_year is None


def test_strict_messages(spark):
    good = [READING % "NaN", READING % "null", READING % "-1.5e3", " " + READING % 1 + "\n", READING % '1,"other":{"a":1}']
    bad = [
        READING % 1 + "] x}", READING % 1 + "]}", READING % 1 + "," + READING % 2, READING % "Infinity", READING % "-Infinity",
        READING % '{"a":1,"a":2}', READING % '"3"', READING % "[1]", "[" + READING % 1 + "]", READING % 1 + "x",
    ]
    for body in good:
        assert parse_messages(_messages(spark, [body]).withColumnRenamed("body", "value")).count() == 1, body
    for body in bad:
        assert parse_messages(_messages(spark, [body]).withColumnRenamed("body", "value")).count() == 0, body


def _lake(spark, rows):
    """Made-up readings from (id, minute, speed, power, odometer)."""
    names = [f.name for f in LAKE_SCHEMA.fields]
    out = []
    for vehicle, minute, speed, power, odometer in rows:
        known = {"vehicle_id": vehicle, "timestamp": None if minute is None else dt.datetime(2026, 9, 1) + dt.timedelta(minutes=minute), "speed": speed, "power_consumption": power, "odometer": odometer, "date": dt.date(2026, 9, 2)}
        out.append(tuple(known.get(n) for n in names))
    return spark.createDataFrame(out, LAKE_SCHEMA)


def test_curated_lake_sets_doubtful_readings_apart(spark, tmp_dir):
    nan = float("nan")
    lake = _lake(spark, [("a", 0, 1.0, None, 5.0)] * 2 + [("a", 1, 1.0, None, 5.0), ("a", 1, 2.0, None, 5.0), ("a", 2, -1.0, None, nan), ("a", 2, 3.0, None, 5.0), ("", None, 1.0, None, None)])
    for _ in range(2):
        got = curation.curate_lake(lake, tmp_dir)
        assert sorted((r.vehicle_id, r.speed, r.problems) for r in got.collect()) == [
            ("", 1.0, ["missing_id", "missing_timestamp"]), ("a", -1.0, ["speed_non_negative", "odometer_non_negative"]),
            ("a", 1.0, []), ("a", 1.0, ["conflicting"]), ("a", 2.0, ["conflicting"]), ("a", 3.0, []),
        ]


def test_efficiency_against_the_models_median(spark):
    rows = [("EV-0", 0, 50.0, 10.0, None), ("EV-4", 0, 50.0, 20.0, None), ("EV-8", 0, 50.0, 30.0, None), ("x", 0, 10.0, 1.0, None), ("EV-0", 1, 0.0, 99.0, None)]
    got = {r.vehicle_id: r for r in analytics.efficiency_vs_peers(_lake(spark, rows)).collect()}
    assert [round(got[i].ratio, 9) for i in ("EV-0", "EV-4", "EV-8")] == [0.5, 1.0, 1.5] and got["EV-0"].model_median == pytest.approx(40)
    assert got["x"].model_median is None and got["x"].kwh_per_100km == pytest.approx(10)


def test_incidents_join_touching_windows(spark):
    start = dt.datetime(2026, 9, 1)
    samples = spark.createDataFrame([("s", start + dt.timedelta(minutes=k), 20000.0 + k) for k in [*range(7), *range(20, 25)]], BACKLOG_SCHEMA)
    readings = _lake(spark, [("a", 0, 1.0, None, None), ("a", 26 * 60, 1.0, None, None)])
    got = incidents.alert_incidents(samples, spark.createDataFrame([], JOB_RUNS_SCHEMA), readings, "2026-09-05 00:00:00")
    minute = lambda k: start + dt.timedelta(minutes=k)
    assert sorted(tuple(r) for r in got.collect() if r.closed_at) == [
        ("backlog", "s", minute(4), minute(7), 3, 20006.0), ("backlog", "s", minute(24), minute(25), 1, 20024.0), ("telemetry_gap", "fleet", minute(0), minute(1560), 1, 26.0),
    ]
    assert [(r.opened_at, r.peak) for r in got.collect() if not r.closed_at] == [(minute(1560), 70.0)]
