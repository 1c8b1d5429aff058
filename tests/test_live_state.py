"""The live fleet view is the latest reading per vehicle, however messages arrive."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import rows_of
from voltlake.operators.rules import enrich_readings
from voltlake.schemas import MESSAGE_SCHEMA, READING_COLUMNS
from voltlake.sources.messages import parse_messages
from voltlake.streaming.jobs import drain, read_messages
from voltlake.streaming.live import live_vehicle_state, read_live_state


def test_live_state_in_any_order_and_twice(spark, data_root, tmp_dir):
    src, table = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "live")
    sent = spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(data_root, "sf0.001", "stream_messages.parquet"))
    assert read_live_state(spark, table).count() == 0

    parsed = parse_messages(sent.withColumnRenamed("body", "value"), keep_columns=("publish_time", "message_id"))
    want: dict[str, tuple] = {}
    for r in parsed.collect():
        rank = (r.timestamp, r.publish_time, r.message_id)
        if r.vehicle_id not in want or rank > want[r.vehicle_id][0]:
            want[r.vehicle_id] = (rank, tuple(r[c] for c in READING_COLUMNS))
    latest = spark.createDataFrame([row for _, row in want.values()], parsed.select(*READING_COLUMNS).schema)
    flags = enrich_readings(latest).select("vehicle_id", "is_anomaly", "anomaly_reason")
    expected = rows_of(latest.join(flags, "vehicle_id"))

    def run(checkpoint):
        source = read_messages(spark, src, options={"recursiveFileLookup": "true"}, message_id="message_id")
        drain([live_vehicle_state(source, table, os.path.join(tmp_dir, checkpoint))])
        return read_live_state(spark, table)

    # The newer half arrives first.
    newer = F.col("publish_time") >= F.lit("2026-09-15").cast("timestamp")
    sent.where(newer).write.parquet(os.path.join(src, "a"))
    assert run("first").count() <= len(expected)
    sent.where(~newer).write.parquet(os.path.join(src, "b"))
    assert rows_of(run("first")) == expected
    assert rows_of(run("second")) == expected
