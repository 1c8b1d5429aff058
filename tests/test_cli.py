"""The command line runs the jobs end to end."""

from __future__ import annotations

import os

from readings import raw_frame, reading
from voltlake.__main__ import main
from voltlake.plans.health_job import read_health_table
from voltlake.sources import lake, tables


def test_health_rebuild_and_day_from_the_command_line(spark, tmp_dir, capsys):
    root, wh, out = (os.path.join(tmp_dir, d) for d in ("lake", "wh", "health"))
    rows = [reading(60 * h, vehicle_id=f"EV-{v:04d}") for v in range(3) for h in range(0, 30, 2)]
    lake.write_lake(raw_frame(spark, rows), root)
    main(["battery-health", "--lake", lake.lake_path(root), "--output", out])
    assert "rows read 45, rows written 3" in capsys.readouterr().out
    assert read_health_table(spark, out).count() == 3
    main(["rebuild", "--lake", root, "--warehouse", wh])
    main(["enrich-day", "--warehouse", wh, "--run-date", "2026-09-15", "--now", "2026-09-16 02:00:00"])
    assert tables.read_table(spark, wh, "telemetry_enriched").count() == 3 * 7
    # Without a run date it is the local one: 20:00 UTC on the 15th is the 16th in Kolkata.
    main(["enrich-day", "--warehouse", wh, "--time-zone", "Asia/Kolkata", "--now", "2026-09-15 20:00:00"])
    assert tables.read_table(spark, wh, "telemetry_enriched").count() > 3 * 7


def test_stream_from_the_command_line(spark, data_root, tmp_dir):
    src, wh, ck = (os.path.join(tmp_dir, d) for d in ("src", "wh", "ck"))
    spark.read.parquet(os.path.join(data_root, "sf0.001", "stream_messages.parquet")).write.parquet(src)
    main(["land-raw", "--source", src, "--warehouse", wh, "--checkpoint", ck, "--once"])
    count = tables.read_table(spark, wh, "telemetry_stream").count()
    main(["compact", "--warehouse", wh, "--now", "2026-09-28 00:00:00"])
    assert tables.read_table(spark, wh, "telemetry_stream").count() == count > 0
