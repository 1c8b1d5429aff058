"""The nightly jobs on a small hand-built lake: replacement and idempotence."""

from __future__ import annotations

import datetime as dt
import os

from helpers import rows_of
from readings import raw_frame, reading
from voltlake.plans import nightly
from voltlake.plans.health_job import battery_health_job, read_health_table
from voltlake.sources import lake, tables

NOW = "2026-09-29 00:00:00"


def _lake(spark, root):
    rows = [reading(60 * h, vehicle_id=f"EV-{v:04d}", battery_temperature=30.0 + v * 3) for v in range(5)
            for h in range(0, 72, 3)]
    rows.append(reading(0, event_date=dt.date(2026, 9, 17), vehicle_id="EV-0001"))
    raw = raw_frame(spark, rows)
    raw.withColumnRenamed("event_date", "date").write.partitionBy("date").parquet(lake.lake_path(root))
    return raw


def test_warehouse_rebuild_is_idempotent(spark, tmp_dir):
    root, wh = os.path.join(tmp_dir, "lake"), os.path.join(tmp_dir, "wh")
    raw = _lake(spark, root)
    first = rows_of(nightly.warehouse_rebuild(spark, root, wh))
    second = rows_of(nightly.warehouse_rebuild(spark, root, wh))
    assert first == second and len(first) == raw.count()
    assert tables.read_table(spark, wh, "dim_vehicle").count() == 5


def test_enrich_day_replaces_the_day_and_keeps_late_rows(spark, tmp_dir):
    root, wh = os.path.join(tmp_dir, "lake"), os.path.join(tmp_dir, "wh")
    _lake(spark, root)
    nightly.warehouse_rebuild(spark, root, wh)
    nightly.enrich_day_job(spark, wh, "2026-09-15", NOW)
    day15 = tables.read_table(spark, wh, "telemetry_enriched", run_date="2026-09-15").count()
    assert day15 == 5 * 5
    nightly.enrich_day_job(spark, wh, "2026-09-15", NOW)
    assert tables.read_table(spark, wh, "telemetry_enriched", run_date="2026-09-15").count() == day15
    nightly.enrich_day_job(spark, wh, "2026-09-17", NOW)
    # The late reading of lake day 17 belongs to the 15th and is kept there.
    assert tables.read_table(spark, wh, "telemetry_enriched", run_date="2026-09-15").count() == day15 + 1
    nightly.enrich_day_job(spark, wh, "2026-09-17", NOW)
    assert tables.read_table(spark, wh, "telemetry_enriched", run_date="2026-09-15").count() == day15 + 1
    nightly.enrich_day_job(spark, wh, "2026-09-20", NOW)
    assert tables.read_table(spark, wh, "telemetry_enriched", run_date="2026-09-20").count() == 0


def test_backfill_runs_every_day(spark, tmp_dir):
    root, wh = os.path.join(tmp_dir, "lake"), os.path.join(tmp_dir, "wh")
    raw = _lake(spark, root)
    nightly.warehouse_rebuild(spark, root, wh)
    out = nightly.backfill_enrichment(spark, wh, "2026-09-15", "2026-09-18", NOW)
    assert out.count() == raw.count()
    assert out.where("anomaly_reason IS NULL").count() == 0


def test_health_job_reports_counts(spark, tmp_dir):
    root = os.path.join(tmp_dir, "lake")
    raw = _lake(spark, root)
    out = os.path.join(tmp_dir, "health")
    report = battery_health_job(spark, lake.lake_path(root), out)
    assert (report.rows_read, report.rows_written) == (raw.count(), 5)
    assert read_health_table(spark, out).where("health_score IS NULL").count() == 0


def test_retrain_and_score_rescores_every_vehicle_day(spark, data_root):
    from voltlake.plans import runs

    folder = os.path.join(data_root, "sf0.001")
    predictions = runs.run_retrain_and_score(spark, folder).collect()
    features = runs.run_ml_features_filled(spark, folder)
    assert len(predictions) == features.count()
    assert {(p.vehicle_id, p.event_date) for p in predictions} == {
        (r.vehicle_id, r.event_date) for r in features.select("vehicle_id", "event_date").collect()
    }
    assert all(0.0 <= p.anomaly_probability <= 1.0 for p in predictions)
    assert {p.refreshed_at for p in predictions} == {dt.datetime(2026, 9, 29)}
