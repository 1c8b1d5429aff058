"""Physical plans: pruned scans, partition filters, no Python evaluation."""

from __future__ import annotations

import os

from voltlake.operators import analytics, health
from voltlake.plans import runs
from voltlake.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_hot_paths(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for fn in (runs.run_top_energy_consumers, runs.run_parse_messages, runs.run_enrich_readings,
               runs.run_charging_session_starts, runs.run_daily_rollup, runs.run_plausibility_report):
        plan = _plan(fn(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(health.battery_health(runs.load(spark, folder, "telemetry_raw")))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "latitude" not in read_schema and "odometer" not in read_schema
    plan = _plan(analytics.charging_behavior(runs.fact_from(spark, folder)))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "battery_soc" not in read_schema


def test_aggregate_before_join(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for fn in (runs.run_top_energy_consumers, runs.run_battery_metrics_by_model, runs.run_daily_energy_by_region):
        plan = fn(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        join_at = plan.index("Join")
        assert "Aggregate" in plan[join_at:]


def test_day_reads_prune_partitions(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.001")
    tables.write_table(runs.fact_from(spark, folder), tmp_dir, "fact_telemetry")
    fact_day = tables.read_table(spark, tmp_dir, "fact_telemetry", run_date="2026-09-15")
    assert "PartitionFilters: [isnotnull(event_date" in _plan(fact_day)
    tables.write_table(runs.load(spark, folder, "enriched_store"), tmp_dir, "telemetry_enriched")
    enriched_day = tables.read_table(spark, tmp_dir, "telemetry_enriched", run_date="2026-09-15")
    assert "PartitionFilters: [isnotnull(event_date" in _plan(enriched_day)
