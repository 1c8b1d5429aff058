"""Replacing survives failed writes, and compaction neither loses nor repeats a row."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from readings import raw_frame, reading
from voltlake.operators.rules import enrich_readings
from voltlake.plans import nightly
from voltlake.schemas import RAW_SCHEMA
from voltlake.sources import tables

NOW = "2026-09-17 12:00:00"


def _raw(spark, days=3, **more):
    return raw_frame(spark, [reading(24 * 60 * d + m, vehicle_id=f"EV-{v:04d}", **more) for d in range(days) for v in range(3) for m in (0, 5)])


def _failing(df):
    """The same rows, but reading the last of them fails."""
    return df.withColumn("speed", F.when(F.col("vehicle_id") == "EV-0002", F.raise_error(F.lit("made to fail")).cast("double")).otherwise(F.col("speed")))


@pytest.mark.parametrize("replace", [
    tables.replace_table,
    tables.replace_clustered,
    lambda df, path: tables.replace_day(df, path, "2026-09-15"),
])
def test_a_failed_write_leaves_the_old_rows(spark, tmp_dir, replace):
    raw = _raw(spark)
    (tables.replace_table if replace is tables.replace_table else tables.replace_clustered)(raw, tmp_dir)
    with pytest.raises(Exception, match="made to fail"):
        replace(_failing(raw), tmp_dir)
    assert rows_of(spark.read.schema(RAW_SCHEMA).parquet(tmp_dir).select(*raw.columns)) == rows_of(raw)


def test_a_failed_day_job_leaves_the_day(spark, tmp_dir, monkeypatch):
    raw = _raw(spark)
    tables.write_table(raw.select(*tables.TABLES["fact_telemetry"].columns), tmp_dir, "fact_telemetry")
    tables.provision_table(spark, tmp_dir, "telemetry_enriched")
    before = rows_of(nightly.enrich_day_job(spark, tmp_dir, "2026-09-15", NOW))
    assert len(before) == 6
    monkeypatch.setattr(nightly, "enrich_batch", lambda fact, *more: _failing(_enriched(spark)))
    with pytest.raises(Exception, match="made to fail"):
        nightly.enrich_day_job(spark, tmp_dir, "2026-09-15", "2026-09-18 00:00:00")
    assert rows_of(tables.read_table(spark, tmp_dir, "telemetry_enriched")) == before


def test_backfill_twice_keeps_late_rows_once(spark, tmp_dir):
    late = raw_frame(spark, [reading(0, vehicle_id="EV-0009", event_date=dt.date(2026, 9, 17))])
    fact = _raw(spark).unionByName(late).select(*tables.TABLES["fact_telemetry"].columns)
    tables.write_table(fact, tmp_dir, "fact_telemetry")
    tables.provision_table(spark, tmp_dir, "telemetry_enriched")
    first = rows_of(nightly.backfill_enrichment(spark, tmp_dir, "2026-09-15", "2026-09-17", NOW))
    assert len(first) == 19
    assert rows_of(nightly.backfill_enrichment(spark, tmp_dir, "2026-09-15", "2026-09-17", NOW)) == first


def _enriched(spark):
    odd = raw_frame(spark, [reading(0, vehicle_id=None), reading(0, vehicle_id=None), reading(0, timestamp=None)])
    return enrich_readings(_raw(spark).unionByName(odd), now=NOW)


def _streamed(spark, warehouse, batches=6):
    """A stream table whose batches each hold a share of every day."""
    rows = _enriched(spark).withColumn("n", F.monotonically_increasing_id()).persist()
    for k in range(batches):
        tables.replace_writer_batch(rows.where(F.col("n") % batches == k), warehouse, "telemetry_enriched", f"stream-q-{k}", salts=2)
    return rows.drop("n")


def _files(warehouse, day):
    return glob.glob(f"{warehouse}/telemetry_enriched/**/event_date={day}/**/*.parquet", recursive=True)


def test_closed_days_become_few_sorted_files(spark, tmp_dir):
    rows = _streamed(spark, tmp_dir)
    open_files = set(_files(tmp_dir, "2026-09-17"))
    assert len(_files(tmp_dir, "2026-09-15")) >= 5
    for want in ([dt.date(2026, 9, 15), dt.date(2026, 9, 16)], []):
        assert tables.compact_stream_table(spark, tmp_dir, "telemetry_enriched", NOW) == want
        assert rows_of(tables.read_table(spark, tmp_dir, "telemetry_enriched")) == rows_of(rows)
        assert set(_files(tmp_dir, "2026-09-17")) == open_files
        settled = glob.glob(f"{tmp_dir}/telemetry_enriched/_settled/event_date=2026-09-15/*.parquet")
        assert _files(tmp_dir, "2026-09-15") == settled and len(settled) == 1
        ids = [v or "" for v in pq.read_table(settled[0], columns=["vehicle_id"]).column(0).to_pylist()]
        assert ids == sorted(ids)
    # A late row is taken up by the next run; a batch that the stream repeats adds nothing.
    late = rows.where("vehicle_id = 'EV-0001'").limit(1)
    tables.replace_writer_batch(late, tmp_dir, "telemetry_enriched", "stream-q-99", salts=2)
    assert tables.read_table(spark, tmp_dir, "telemetry_enriched").count() == rows.count() + 1
    tables.compact_stream_table(spark, tmp_dir, "telemetry_enriched", "2026-09-19 00:00:00")
    tables.replace_writer_batch(late, tmp_dir, "telemetry_enriched", "stream-q-99", salts=2)
    assert rows_of(tables.read_table(spark, tmp_dir, "telemetry_enriched")) == rows_of(rows.unionByName(late))


@pytest.mark.parametrize("step", ["settle_days", "_empty_taken"])
def test_compaction_stopped_midway_goes_on(spark, tmp_dir, monkeypatch, step):
    want = rows_of(_streamed(spark, tmp_dir))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(tables, step, stop)
        with pytest.raises(RuntimeError):
            tables.compact_stream_table(spark, tmp_dir, "telemetry_enriched", NOW)
    assert rows_of(tables.read_table(spark, tmp_dir, "telemetry_enriched")) == want
    tables.compact_stream_table(spark, tmp_dir, "telemetry_enriched", NOW)
    assert rows_of(tables.read_table(spark, tmp_dir, "telemetry_enriched")) == want
    assert len(_files(tmp_dir, "2026-09-15")) == 1


def test_raw_stream_table_is_compacted_too(spark, tmp_dir):
    rows = _raw(spark).drop("event_date").withColumn("ingest_time", F.lit(NOW).cast("timestamp"))
    for k in range(3):
        tables.replace_writer_batch(rows, tmp_dir, "telemetry_stream", f"stream-r-{k}", salts=2)
    before = rows_of(tables.read_table(spark, tmp_dir, "telemetry_stream"))
    tables.compact_stream_table(spark, tmp_dir, "telemetry_stream", NOW)
    assert len(before) == 54 and rows_of(tables.read_table(spark, tmp_dir, "telemetry_stream")) == before


def test_fact_table_is_written_without_an_exchange(spark, tmp_dir, monkeypatch):
    from voltlake.sources import lake

    _raw(spark).withColumnRenamed("event_date", "date").write.partitionBy("date").parquet(lake.lake_path(tmp_dir))
    plans, swap = {}, tables.swap_in

    def keep_plan(df, path, *more):
        plans[path.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        return swap(df, path, *more)

    monkeypatch.setattr(tables, "swap_in", keep_plan)
    nightly.warehouse_rebuild(spark, tmp_dir, f"{tmp_dir}/wh")
    assert "Exchange" in plans["telemetry"] and "Exchange" not in plans["fact_telemetry"]
