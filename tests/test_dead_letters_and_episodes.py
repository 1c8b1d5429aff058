"""Two streams whose stored tables don't depend on how their input arrives."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import duck_rows, rows_of
from voltlake.operators import reference_sql
from voltlake.schemas import LAKE_SCHEMA, MESSAGE_SCHEMA
from voltlake.sources.messages import parse_messages
from voltlake.streaming.dead_letters import read_dead_letters, stream_dead_letters
from voltlake.streaming.episodes import read_anomaly_episodes, stream_anomaly_episodes
from voltlake.streaming.jobs import drain, read_messages

# Message bodies made up for the test, with the reason each is dropped for.
BODIES = {
    b"\xff{}": "invalid_utf8",
    b"": "invalid_json",
    b"[1]": "invalid_json",
    b"{'vehicle_id': 'a'}": "invalid_json",
    b'{"vehicle_id": "a"} x': "invalid_json",
    b'{"vehicle_id": "", "timestamp": "never"}': "bad_id",
    b'{"vehicle_id": 5, "timestamp": "2026-09-15T10:00:00Z"}': "bad_id",
    b'{"timestamp": "2026-09-15T10:00:00Z"}': "bad_id",
    b'{"vehicle_id": "a", "speed": "hot"}': "bad_timestamp",
    b'{"vehicle_id": "a", "timestamp": "2026-09-15"}': "bad_timestamp",
    b'{"vehicle_id": "a", "timestamp": "2026-09-15T10:00:00Z", "speed": "hot"}': "bad_value",
    b'{"vehicle_id": "a", "timestamp": "2026-09-15T10:00:00Z", "charging_status": 1}': "bad_value",
    b'{"vehicle_id": "a", "timestamp": "2026-09-15T10:00:00Z", "speed": NaN}': None,
}


def _dead(spark, src, table, checkpoint):
    source = read_messages(spark, src, options={"recursiveFileLookup": "true"}, message_id="message_id")
    drain([stream_dead_letters(source, table, checkpoint)])
    return read_dead_letters(spark, table)


def test_reasons(spark, tmp_dir):
    src, table = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "dead")
    assert read_dead_letters(spark, table).count() == 0
    rows = [(str(k), None, bytearray(body)) for k, body in enumerate(BODIES)]
    sent = spark.createDataFrame(rows, "message_id string, publish_time timestamp, body binary")
    sent.select(*[F.col(f.name) if f.name in sent.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields]).write.parquet(src)
    got = {bytes(r.body): r.reason for r in _dead(spark, src, table, os.path.join(tmp_dir, "ck")).collect()}
    assert got == {body: reason for body, reason in BODIES.items() if reason}


def test_each_message_is_either_kept_or_dead_and_redeliveries_add_nothing(spark, data_root, tmp_dir):
    src, table = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "dead")
    sent = spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(data_root, "odd", "stream_messages.parquet"))
    kept = parse_messages(sent.withColumnRenamed("body", "value"), keep_columns=("message_id",)).select("message_id").distinct()
    want = rows_of(sent.select("message_id", "publish_time", "body").distinct().join(kept, "message_id", "left_anti"))
    newer = F.col("publish_time") >= F.lit("2026-09-15 12:00:00").cast("timestamp")
    sent.where(newer).write.parquet(os.path.join(src, "a"))
    _dead(spark, src, table, os.path.join(tmp_dir, "first"))
    sent.write.parquet(os.path.join(src, "b"))
    for checkpoint in ("first", "second"):
        got = _dead(spark, src, table, os.path.join(tmp_dir, checkpoint))
        assert rows_of(got.drop("reason")) == want


def test_episodes_in_any_order_and_twice(spark, data_root, tmp_dir):
    src, table, folder = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "episodes"), os.path.join(data_root, "odd")
    assert read_anomaly_episodes(spark, table).count() == 0
    lake = spark.read.schema(LAKE_SCHEMA).parquet(os.path.join(folder, "telemetry_raw.parquet"))
    # Every other minute first, so that the later ones extend and join episodes.
    part = F.coalesce(F.minute("timestamp") % 10 < 5, F.lit(True))

    def run(checkpoint):
        source = spark.readStream.schema(LAKE_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        drain([stream_anomaly_episodes(source, table, os.path.join(tmp_dir, checkpoint))])
        return rows_of(read_anomaly_episodes(spark, table))

    want = duck_rows(folder, reference_sql("stream_anomaly_episodes"))
    lake.where(part).write.parquet(os.path.join(src, "a"))
    assert run("first") != want
    lake.where(~part).write.parquet(os.path.join(src, "b"))
    assert run("first") == want
    assert run("second") == want
