"""Lake and warehouse tables: round trips, replacement semantics and pruning."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq

from helpers import rows_of
from readings import raw_frame, reading
from voltlake.schemas import ENRICHED_COLUMNS, READING_COLUMNS, RAW_SCHEMA
from voltlake.sources import lake, tables


def _two_days(spark):
    rows = [reading(60 * h, vehicle_id=f"EV-{v:04d}") for v in range(4) for h in (0, 4, 8, 24, 28, 32)]
    return raw_frame(spark, rows)


def test_lake_round_trip(spark, tmp_dir):
    raw = _two_days(spark)
    lake.write_lake(raw, tmp_dir)
    days = sorted(os.path.basename(p) for p in glob.glob(f"{lake.lake_path(tmp_dir)}/date=*"))
    assert days == ["date=2026-09-15", "date=2026-09-16"]
    back = lake.read_lake(spark, tmp_dir)
    assert back.columns == READING_COLUMNS + ["date"]
    assert back.count() == raw.count()
    one_file = glob.glob(f"{lake.lake_path(tmp_dir)}/date=2026-09-15/*.parquet")[0]
    assert pq.read_schema(one_file).names == READING_COLUMNS
    assert lake.read_lake(spark, tmp_dir, day="2026-09-16").count() == raw.count() // 2
    assert lake.read_lake_files(spark, lake.lake_path(tmp_dir)).columns == READING_COLUMNS


def test_write_lake_moves_late_rows_and_replaces_only_days_written(spark, tmp_dir):
    late = reading(0, event_date=dt.date(2026, 9, 17))
    lake.write_lake(raw_frame(spark, [reading(0), late, reading(24 * 60)]), tmp_dir)
    assert lake.read_lake(spark, tmp_dir, day="2026-09-15").count() == 2
    lake.write_lake(raw_frame(spark, [reading(24 * 60 + 5, battery_soc=1.0)]), tmp_dir)
    assert lake.read_lake(spark, tmp_dir, day="2026-09-15").count() == 2
    day16 = lake.read_lake(spark, tmp_dir, day="2026-09-16").collect()
    assert [r.battery_soc for r in day16] == [1.0]


def test_read_lake_day_prunes_partitions(spark, tmp_dir):
    lake.write_lake(_two_days(spark), tmp_dir)
    plan = lake.read_lake(spark, tmp_dir, day="2026-09-16")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_conform_rejects_missing_columns(spark):
    import pytest

    raw = _two_days(spark)
    assert lake.conform_telemetry(raw.select(*reversed(raw.columns))).columns == READING_COLUMNS
    with pytest.raises(ValueError):
        lake.conform_telemetry(raw.drop("speed"))


def test_replace_clustered_removes_old_days_and_sorts(spark, tmp_dir):
    old = raw_frame(spark, [reading(0, event_date=dt.date(2026, 9, 1))])
    tables.replace_clustered(old, tmp_dir)
    raw = _two_days(spark)
    tables.replace_clustered(raw, tmp_dir)
    back = spark.read.schema(RAW_SCHEMA).parquet(tmp_dir)
    assert rows_of(back) == rows_of(raw)
    for part in glob.glob(f"{tmp_dir}/event_date=*/*.parquet"):
        t = pq.read_table(part, columns=["vehicle_id", "timestamp"]).to_pylist()
        assert t == sorted(t, key=lambda r: (r["vehicle_id"], r["timestamp"]))


def test_replace_day_is_idempotent_and_empties_day(spark, tmp_dir):
    raw = _two_days(spark)
    tables.replace_clustered(raw, tmp_dir)
    day = raw.where("event_date = DATE'2026-09-15'")
    tables.replace_day(day.union(day), tmp_dir, "2026-09-15")
    tables.replace_day(day, tmp_dir, "2026-09-15")
    back = spark.read.schema(RAW_SCHEMA).parquet(tmp_dir)
    assert rows_of(back) == rows_of(raw)
    tables.replace_day(day.limit(0), tmp_dir, "2026-09-15")
    back = spark.read.schema(RAW_SCHEMA).parquet(tmp_dir)
    assert back.where("event_date = DATE'2026-09-15'").count() == 0
    assert back.count() == raw.count() // 2


def test_read_table_never_written_is_empty_with_schema(spark, tmp_dir):
    empty = tables.read_table(spark, tmp_dir, "telemetry_enriched")
    assert empty.count() == 0 and empty.columns == ENRICHED_COLUMNS


def test_replace_table_overwrites(spark, tmp_dir):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    tables.replace_table(a, tmp_dir)
    tables.replace_table(spark.createDataFrame([(3,)], "x int"), tmp_dir)
    assert [r.x for r in spark.read.parquet(tmp_dir).collect()] == [3]


def test_writer_batches_replace_themselves(spark, tmp_dir):
    tables.provision_table(spark, tmp_dir, "telemetry_enriched")
    from voltlake.operators.rules import enrich_readings

    batch = enrich_readings(_two_days(spark), now="2026-09-29 00:00:00")
    tables.replace_writer_batch(batch, tmp_dir, "telemetry_enriched", "stream-a-1")
    tables.replace_writer_batch(batch, tmp_dir, "telemetry_enriched", "stream-a-1")
    tables.replace_writer_batch(batch.limit(3), tmp_dir, "telemetry_enriched", "stream-a-2")
    out = tables.read_table(spark, tmp_dir, "telemetry_enriched")
    assert out.count() == batch.count() + 3
    assert tables.read_table(spark, tmp_dir, "telemetry_enriched", run_date="2026-09-16").count() > 0


def test_lake_files_are_compressed(spark, tmp_dir):
    lake.write_lake(_two_days(spark), tmp_dir, compression="snappy")
    one_file = glob.glob(f"{lake.lake_path(tmp_dir)}/date=*/*.parquet")[0]
    meta = pq.ParquetFile(one_file).metadata
    assert meta.row_group(0).column(0).compression == "SNAPPY"


def test_read_lake_applies_declared_schema(spark, tmp_dir):
    from pyspark.sql import functions as F

    raw = _two_days(spark)
    shuffled = raw.withColumnRenamed("event_date", "date").select(
        F.lit("extra").alias("unknown"), *reversed(READING_COLUMNS), "date"
    )
    shuffled.write.partitionBy("date").parquet(lake.lake_path(tmp_dir))
    back = lake.read_lake(spark, tmp_dir)
    assert back.columns == READING_COLUMNS + ["date"]
    assert rows_of(back.drop("date")) == rows_of(raw.select(*READING_COLUMNS))
